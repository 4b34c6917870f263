"""JVM-only JSON parsing that is stricter and less lossy than `from_json` alone.

`from_json` ignores trailing content, accepts an object where an array is declared, reformats numbers read as
strings (`12.50` becomes `12.5`) and cannot distinguish `"5"` from `5`. These helpers work around those limitations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Possessive quantifiers keep matching linear and non-recursive for input of any length.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT}")*+)({_NUMBER})(?=\s*[,\]}}])'
)

_MARKER_LENGTH = 20

STRING_TAG = "s"


def parse_strict(text: Column | str, schema: str) -> Column:
    """Call `from_json` with non-standard JSON extensions disabled. Maps preserve duplicate keys in order."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_single_value(text: Column | str, schema: str, marker: Column) -> Column:
    """Parse `text` as exactly one complete JSON value matching `schema`, or return null.

    The text is wrapped in an envelope with two keys named `marker`, which must come from `make_unique_marker`.
    They parse as the sole keys of one object only if the text is balanced and does not close the envelope early.
    """
    wrapped = F.concat(
        F.lit('{"sealed":{"'),
        marker,
        F.lit('":['),
        text,
        F.lit('],"'),
        marker,
        F.lit('":[]}}'),
    )
    envelope = parse_strict(
        wrapped, f"struct<sealed: map<string, array<{schema}>>, corrupt: string>"
    )

    def extract_single_value(parsed: Column) -> Column:
        keys_match = F.map_keys(parsed["sealed"]) == F.array(marker, marker)
        values = F.get(F.map_values(parsed["sealed"]), 0)
        return F.when(
            keys_match & parsed["corrupt"].isNull() & (F.array_size(values) == 1),
            values[0],
        )

    # Bind the envelope to a lambda variable so that it is parsed once rather than on every reference.
    return F.transform(F.array(envelope), extract_single_value)[0]


def make_unique_marker(text: Column | str) -> Column:
    """Return a prefix of the text's own MD5 digest, which even crafted input cannot feasibly contain."""
    return F.substring(F.md5(text), 1, _MARKER_LENGTH)


def quote_numbers(text: Column | str, marker: Column | None = None) -> Column:
    """Quote each JSON number verbatim, prefixed with `marker` if given. Malformed JSON stays malformed."""
    replacement = (
        '$1"$2"' if marker is None else F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    return F.regexp_replace(text, _UP_TO_NEXT_NUMBER, replacement)


def unquote_numbers(value_col: str, marker_col: str) -> Column:
    """Restore marker-prefixed numbers to their original literals in a string parsed from `quote_numbers` output."""
    return F.expr(f"""
        CASE WHEN NOT contains({value_col}, {marker_col}) THEN {value_col}
             WHEN startswith({value_col}, {marker_col}) THEN substr({value_col}, {_MARKER_LENGTH + 1})
             ELSE regexp_replace({value_col}, '"' || {marker_col} || '([^"]*)"', '$1')
        END""")


def tag_strings(text: Column | str) -> Column:
    """Prefix the content of every JSON string, including keys, with `STRING_TAG`.

    When the result is parsed into string values, the first character of each value identifies its JSON type.
    """
    return F.regexp_replace(text, f'"({_STRING_CONTENT})"', f'"{STRING_TAG}$1"')


def strip_tag(tagged_col: Column | str) -> Column:
    """Remove the tag from a key or string parsed from `tag_strings` output."""
    return F.substr(tagged_col, F.lit(len(STRING_TAG) + 1))


def json_type(tagged_col: str) -> Column:
    """Return the original JSON type of a string value parsed from `tag_strings` output."""
    return F.expr(f"""
        CASE coalesce(left({tagged_col}, 1), 'n')
            WHEN '{STRING_TAG}' THEN 'string'
            WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean'
            WHEN 'f' THEN 'boolean'
            WHEN '[' THEN 'array'
            WHEN '{{' THEN 'object'
            ELSE 'number'
        END""")
