"""Approximate aggregations for large tables. Every row is scanned, but only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.conversion import amount_as_double
from orderloom.operators.totals import completed_lines, spend_lines

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_LOG_REGISTERS = 14


def column_cardinalities(raw: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    summaries = [
        F.struct(
            F.count(name).alias("rows"), _distinct_sketch(name).alias("sketch")
        ).alias(name)
        for name in raw.columns
    ]
    per_column = raw.select(summaries).unpivot(
        [], raw.columns, "column_name", "summary"
    )
    return per_column.select(
        "column_name",
        F.col("summary.rows").alias("non_null_rows"),
        _estimate_cardinality("summary.sketch").alias("approx_distinct"),
    )


def line_value_quantiles(
    converted: DataFrame,
    percentiles: Sequence[int] = (1, 50, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles of completed lines' EUR value per country, with relative rank error up to 1 / `accuracy`."""
    amounts = completed_lines(converted).select(
        "country", amount_as_double().alias("amount")
    )
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    per_country = amounts.groupBy("country").agg(
        F.count("amount").alias("lines"), quantiles.alias("amount_eur")
    )
    with_percentiles = per_country.where("lines > 0").withColumn(
        "percentile", F.lit(list(percentiles))
    )
    exploded = with_percentiles.selectExpr(
        "country", "lines", "inline(arrays_zip(percentile, amount_eur))"
    )
    return exploded.select("country", "percentile", "lines", "amount_eur")


def find_heavy_hitters(
    raw: DataFrame,
    columns: Sequence[str] = ("customer_id", "order_id", "sku"),
    share: float = 0.01,
) -> DataFrame:
    """Return the non-null values that occur in at least `share` of all rows, with their row counts.

    A Misra-Gries pass yields at most 2 / `share` candidates per column, with no false negatives. A second pass
    counts only those candidates, so the millions of infrequent values are never shuffled.
    """
    candidates = raw.freqItems(list(columns), share / 2).first()
    candidate_values = raw.select(
        *(
            F.when(
                raw[column].isin([value for value in values if value is not None]),
                raw[column],
            ).alias(column)
            for column, values in zip(columns, candidates)
        )
    )
    counts = (
        candidate_values.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Non-candidate values are grouped under null, so each column's counts sum to the table's row count.
    with_totals = counts.withColumn(
        "all_rows", F.sum("count").over(Window.partitionBy("column_name"))
    )
    heavy_hitters = with_totals.where(
        F.col("value").isNotNull() & (F.col("count") / F.col("all_rows") >= share)
    )
    return heavy_hitters.select(
        "column_name", "value", F.col("count").alias("approx_rows")
    )


def daily_customer_sketches(clean: DataFrame) -> DataFrame:
    """Count known customers' completed lines and build a mergeable HLL `sketch` of their IDs per country and day."""
    grouped = spend_lines(clean).groupBy("country", F.to_date("order_ts").alias("day"))
    return grouped.agg(
        F.count("*").alias("lines"), _distinct_sketch("customer_id").alias("sketch")
    )


def rolling_customers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Merge `daily_customer_sketches` to estimate distinct customers in the `days` calendar days ending on each day."""
    rolling_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    merged = sketches.withColumn(
        "sketch", F.hll_union_agg("sketch").over(rolling_window)
    )
    return merged.select(
        "country",
        "day",
        "lines",
        _estimate_cardinality("sketch").alias("approx_customers"),
    )


def _distinct_sketch(column: str) -> Column:
    """Aggregate a column into an HLL sketch. Values are hashed first because the sketch ignores empty strings."""
    return F.expr(
        f"hll_sketch_agg(if(`{column}` IS NULL, NULL, xxhash64(`{column}`)), {_LOG_REGISTERS})"
    )


def _estimate_cardinality(sketch_column: str) -> Column:
    """Estimate the distinct count of an HLL sketch.

    The self-union forces an estimate from the registers alone, making it independent of row order and partitioning.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column))
