"""High-cardinality aggregation, where there are nearly as many groups as input rows.

Spark sizes tasks by compressed bytes and runs a partial aggregation before the shuffle. With few duplicates, a task
then holds all its input in a hash table, at ten times the compressed size or more. This module repartitions first,
with a partition count based on the row count, so a larger table gets more tasks rather than larger ones.
"""

from collections.abc import Callable, Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.keys import content_hash
from orderloom.sources.files import HadoopFiles

TASK_ROWS_SETTING = "spark.orderloom.rowsPerTask"
COPIES = "_copies"

_DEFAULT_TASK_ROWS = 200_000
# Fewer rows than this do not justify a separate task, even if a core is idle.
_MIN_TASK_ROWS = 5000
# A row is skewed if its duplicates alone would fill this many tasks. About `_SKEW_SAMPLE_HITS` are then sampled.
_SKEW_MIN_TASKS = 2
_SKEW_SAMPLE_HITS = 50


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by `keys` into enough partitions to group `row_count` rows by them without another shuffle."""
    spark = df.sparkSession
    parallelism = min(
        row_count // _MIN_TASK_ROWS, spark.sparkContext.defaultParallelism
    )
    return df.repartition(
        max(ceil(row_count / _get_rows_per_task(spark)), parallelism, 2), *keys
    )


def count_copies(
    df: DataFrame, normalize: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return the distinct rows with their occurrence count in `COPIES`, treating nulls as equal.

    `df` should be cheap to read repeatedly. `normalize` transforms the rows before they are compared. It must work
    row by row and preserve `COPIES`.
    """
    row_count = _estimate_row_count(df)
    normalized = normalize(_preaggregate_skewed_rows(df, row_count))
    columns = [column for column in normalized.columns if column != COPIES]
    return (
        repartition_by_keys(normalized, columns, row_count)
        .groupBy(*columns)
        .agg(F.sum(COPIES).alias(COPIES))
    )


def _preaggregate_skewed_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Add `COPIES`, pre-aggregating heavily duplicated rows map-side to avoid overloading one task. Other rows get 1.

    Sampling only affects where duplicates are aggregated, not the totals.
    """
    unit_counts = df.withColumn(COPIES, F.lit(1))
    skew_threshold = _SKEW_MIN_TASKS * _get_rows_per_task(df.sparkSession)
    if row_count <= skew_threshold:
        return unit_counts
    row_hash = content_hash(df.columns)
    sample_counts = (
        df.sample(min(_SKEW_SAMPLE_HITS / skew_threshold, 1.0), seed=0)
        .groupBy(row_hash)
        .count()
    )
    if not (
        hot_keys := [
            key
            for key, _ in sample_counts.where(
                F.col("count") >= _SKEW_SAMPLE_HITS
            ).collect()
        ]
    ):
        return unit_counts
    preaggregated = (
        df.where(row_hash.isin(hot_keys))
        .groupBy(*df.columns)
        .agg(F.count("*").alias(COPIES))
    )
    return unit_counts.where(~row_hash.isin(hot_keys)).unionByName(preaggregated)


def _estimate_row_count(df: DataFrame) -> int:
    """Count the rows, or skip the scan and assume one per byte if the files cannot fill a task with distinct rows."""
    spark, total_bytes = df.sparkSession, 0
    for path in map(unquote, df.inputFiles()):
        total_bytes += HadoopFiles(spark, path).size(path)
        if total_bytes > _get_rows_per_task(spark):
            return df.count()
    return total_bytes or df.count()


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or _DEFAULT_TASK_ROWS)
