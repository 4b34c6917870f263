"""Synthetic test documents and plain-Python reference implementations for the operators."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = "an ber co dé el fu ga hi jo ka lü mo ne or pa qui ra so tu ve".split()

# Covers null and empty text, whitespace variants, multi-byte characters, NUL bytes and long repeating sequences.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Éa éa",
    "no\u00a0break\u2003here \x1c \x85",
    "\x00" * 300,
    "😀" * 200,
    "ab " * 400,
    "line\nline\n\n\n \n \nline\r\nline",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words=80):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(words)
    ).strip()


def replace_random_words(text, seed, num_edits):
    """Return `text` with up to `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("row", "odd.name", *names))
    )
