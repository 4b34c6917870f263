"""Revenue reports over lines from `convert_to_eur`. Amounts are summed at full precision and rounded last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import (
    COMPLETED,
    REFUNDED,
    REVENUE_CATEGORIES,
    REVENUE_THRESHOLD,
)
from orderloom.functions.keys import all_non_empty
from orderloom.functions.money import sum_eur, exceeds_threshold, round_to_cents
from orderloom.functions.times import month_start
from orderloom.operators.grouping import repartition_by_keys
from orderloom.operators.totals import completed_lines, revenue_lines, spend_lines
from orderloom.sources.scratch import materialize


def order_totals(converted: DataFrame) -> DataFrame:
    """Aggregate lines per order: earliest timestamp, customer (if unique), line and unit counts, and EUR by status."""
    return (
        converted.where(all_non_empty("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("order_ts").alias("order_ts"),
            F.expr(
                "if(min(customer_id) = max(customer_id), min(customer_id), NULL) AS customer_id"
            ),
            F.count("*").alias("lines"),
            F.sum("qty").alias("units"),
            F.expr("count_if(amount_eur IS NULL) AS unconverted_lines"),
            *_totals_by_status(),
        )
    )


def revenue_cube(converted: DataFrame) -> DataFrame:
    """Build a cube of line counts, exact distinct customers and revenue over month, country, category and channel.

    `rolled_up` is a bitmask of the rolled-up dimensions, with month as the highest bit. Distinct counts are not
    additive, so the base aggregates are repartitioned by customer and month (null for all months). Even the busiest
    customer has few such rows, which limits skew. Their eight rollups are deduplicated within each partition, so the
    final shuffle carries only partial aggregates. The base aggregates are materialized and counted first to size the
    partitions for the rollups.
    """
    dimensions = ("month", "country", "category", "channel")
    bits = {"country": 4, "category": 2, "channel": 1}
    base_aggregates = materialize(
        completed_lines(converted)
        .withColumn("month", F.explode(F.array(month_start("order_ts"), F.lit(None))))
        .groupBy("customer_id", *dimensions)
        .agg(F.count("*").alias("lines"), F.sum("amount_eur").alias("amount_eur"))
    )
    partitioned = repartition_by_keys(
        base_aggregates,
        ["customer_id", "month"],
        base_aggregates.count() * 2 ** len(bits),
    )
    grouping_ids = F.expr("explode(if(month IS NULL, sequence(8, 15), sequence(0, 7)))")
    rollups = partitioned.withColumn("rolled_up", grouping_ids).withColumns(
        {
            dimension: F.expr(f"if((rolled_up & {bit}) = 0, {dimension}, NULL)")
            for dimension, bit in bits.items()
        }
    )
    per_customer = rollups.groupBy("customer_id", "rolled_up", *dimensions).agg(
        F.sum("lines").alias("lines"), F.sum("amount_eur").alias("amount_eur")
    )
    return per_customer.groupBy("rolled_up", *dimensions).agg(
        F.sum("lines").alias("lines"),
        F.count("customer_id").alias("customers"),
        sum_eur().alias("revenue_eur"),
    )


def running_revenue(
    converted: DataFrame,
    categories: Sequence[str] = REVENUE_CATEGORIES,
    threshold: int = REVENUE_THRESHOLD,
) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative revenue for each country and day with sales.

    `crossed` flags the days on which cumulative revenue rises above the threshold. The windows run over daily
    aggregates, so each country's partition has at most one row per calendar day.
    """
    daily_revenue = (
        revenue_lines(converted, categories)
        .groupBy("country", F.to_date("order_ts").alias("day"))
        .agg(F.sum("amount_eur").alias("amount"))
    )
    country_window = Window.partitionBy("country").orderBy(F.unix_date("day"))
    rolling_7d_total = F.sum("amount").over(country_window.rangeBetween(-6, 0))
    running_total = F.sum("amount").over(
        country_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    previous_total = F.sum("amount").over(
        country_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return daily_revenue.select(
        "country",
        "day",
        round_to_cents("amount").alias("day_eur"),
        round_to_cents(rolling_7d_total).alias("week_eur"),
        round_to_cents(running_total).alias("running_eur"),
        (
            exceeds_threshold(running_total, threshold)
            & ~exceeds_threshold(previous_total, threshold)
        ).alias("crossed"),
    )


def top_products(converted: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top SKUs by revenue per country and category. For ranking, each task shuffles only its local top N."""
    products = (
        completed_lines(converted)
        .where(all_non_empty("sku"))
        .groupBy("country", "category", "sku")
        .agg(
            F.expr("sum(qty) FILTER (WHERE amount_eur IS NOT NULL) AS units"),
            sum_eur().alias("revenue_eur"),
        )
        .where("revenue_eur IS NOT NULL")
    )
    position = F.row_number().over(
        Window.partitionBy("country", "category").orderBy(F.desc("revenue_eur"), "sku")
    )
    ranked = products.select(
        "country", "category", position.alias("position"), "sku", "units", "revenue_eur"
    )
    return ranked.where(F.col("position") <= top_n)


def refund_rates(converted: DataFrame) -> DataFrame:
    """Compute the share of refunded lines and the completed and refunded EUR totals per month, category and channel."""
    refunded_count = F.count_if(F.col("status") == REFUNDED)
    return (
        converted.where(F.col("status").isin(COMPLETED, REFUNDED))
        .groupBy(month_start("order_ts").alias("month"), "category", "channel")
        .agg(
            F.count("*").alias("lines"),
            refunded_count.alias("refunded_lines"),
            (refunded_count / F.count("*")).alias("refund_share"),
            *_totals_by_status(),
        )
    )


def cohort_revenue(converted: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue per cohort (month of first purchase) and month offset.

    The windows run over monthly aggregates, so even the busiest customer has at most one row per calendar month.
    """
    monthly_spend = (
        spend_lines(converted)
        .groupBy("customer_id", month_start("order_ts").alias("month"))
        .agg(F.sum("amount_eur").alias("amount_eur"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    offset = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS month_offset"
    )
    cohorts = monthly_spend.groupBy("cohort_month", offset).agg(
        F.count("*").alias("customers"), sum_eur().alias("revenue_eur")
    )
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    retention = (F.col("customers") / cohort_size).alias("retention")
    return cohorts.select(
        "cohort_month", "month_offset", "customers", retention, "revenue_eur"
    )


def _totals_by_status() -> list[Column]:
    return [
        sum_eur(F.when(F.col("status") == status, F.col("amount_eur"))).alias(
            f"{status}_eur"
        )
        for status in (COMPLETED, REFUNDED)
    ]
