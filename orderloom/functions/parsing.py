r"""Parsers for raw string columns. Malformed, invalid or out-of-range values become null instead of raising.

Spark's casts are more lenient than the source formats (a bare year as a date, `1e3` as a price), so a regex guards
each cast. Patterns end in `\z` because `$` would allow a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.times import EPOCH

# Regex patterns for the value formats used by the order sources.
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = DATE + r"T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"
ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
DAY_FIRST_TIME = r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})"
DIGITS = r"[0-9]+"
DECIMAL = r"[0-9]+(?:\.[0-9]+)?"

MAX_EPOCH_SECONDS = 253402300799
_NOT_YEAR_ZERO = r"(?!0000)"


def detect_timestamp_format(column: str) -> Column:
    """Classify a timestamp string as 'iso', 'day_first', 'epoch' or 'other'. A match may still fail to parse."""
    return F.expr(rf"""
        CASE WHEN {column} RLIKE r'^{DATE}T' THEN 'iso'
             WHEN {column} RLIKE r'^{DAY_FIRST_TIME}\z' THEN 'day_first'
             WHEN {column} RLIKE r'^{DIGITS}\z' THEN 'epoch'
             ELSE 'other'
        END""")


def parse_order_time(column: str) -> Column:
    """Parse an ISO, day-first or UTC epoch-seconds string as TIMESTAMP_NTZ. Any offset is dropped, not applied."""
    return F.expr(rf"""
        CASE WHEN {column} RLIKE r'^{_NOT_YEAR_ZERO}{ISO_TIME}\z'
             THEN try_cast({column} AS TIMESTAMP_NTZ)
             WHEN {column} RLIKE r'^{DAY_FIRST_TIME}\z' AND substr({column}, 7, 4) <> '0000'
             THEN try_cast(regexp_replace({column}, r'{DAY_FIRST_TIME}', '$3-$2-$1T$4') AS TIMESTAMP_NTZ)
             WHEN {column} RLIKE r'^{DIGITS}\z' AND try_cast({column} AS BIGINT) <= {MAX_EPOCH_SECONDS}
             THEN {EPOCH} + INTERVAL '1' SECOND * try_cast({column} AS BIGINT)
             WHEN {column} RLIKE r'^{_NOT_YEAR_ZERO}{ISO_TIME}{ZONE}\z'
             THEN try_cast(regexp_extract({column}, r'^{ISO_TIME}', 0) AS TIMESTAMP_NTZ)
        END""")


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return _cast_if_matches(column, _NOT_YEAR_ZERO + DATE, "date")


def parse_quantity(column: str) -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces."""
    return _cast_if_matches(column, f" *[+-]?{DIGITS} *", "int")


def parse_price(column: str, data_type: str = "decimal(18,4)") -> Column:
    """Parse an optionally signed decimal as `data_type`, rounding half up and ignoring surrounding spaces."""
    return _cast_if_matches(column, f" *[+-]?{DECIMAL} *", data_type)


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'^{pattern}\z' THEN try_cast({column} AS {data_type}) END"
    )
