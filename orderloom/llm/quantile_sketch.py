"""Mergeable quantile sketches stored as rows of (keys, `bucket`, `count`).

Bucket widths grow geometrically, as in Masson, Rim and Lee, "DDSketch" (VLDB 2019), so quantile estimates are within
`RELATIVE_ERROR` of the true value and a sketch has at most a few thousand rows regardless of input size. Merging sums
the bucket counts. It is lossless and order-independent, so stored sketches can be updated incrementally.
"""

from collections.abc import Mapping, Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_THRESHOLD = 1e-9
_ZERO_BUCKET = ceil(log(_ZERO_THRESHOLD, _GAMMA))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-negative `value_col` per key. Null values are skipped."""
    bucket = F.ceil(F.log(_GAMMA, F.greatest(value_col, F.lit(_ZERO_THRESHOLD))))
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's `count` and one approximate quantile column per name in `probabilities`.

    A quantile is the smallest value whose cumulative fraction is at least the given probability.
    """
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    estimate = F.when(
        F.col("bucket") > _ZERO_BUCKET, F.pow(_GAMMA, "bucket") * 2 / (_GAMMA + 1)
    ).otherwise(0.0)
    quantiles = [
        F.min(F.when(F.col("reached") >= p, estimate)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantiles)
    )
