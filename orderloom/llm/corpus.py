"""Corpus table schemas and column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{corpus_dir}/{table}.parquet"
    )


def byte_size(text: Column | str) -> Column:
    """Return the length of `text` in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
