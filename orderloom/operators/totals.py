"""The two published totals, customer spend and country revenue, with their control counts and reconciliation.

All are derived from the output of `convert_to_eur`. Sums are partially aggregated before the shuffle, so skewed
customer or country keys add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import (
    BASE_CURRENCY,
    COMPLETED,
    REFUNDED,
    REVENUE_CATEGORIES,
    REVENUE_THRESHOLD,
)
from orderloom.functions.money import sum_eur, exceeds_threshold, round_to_cents
from orderloom.operators.ordering import ordered_groups


def completed_lines(lines: DataFrame) -> DataFrame:
    """Filter to completed lines. Refunds are excluded, not subtracted."""
    return lines.where(f"status = '{COMPLETED}'")


def spend_lines(lines: DataFrame) -> DataFrame:
    """Filter to completed lines with a customer ID, which count towards customer spend."""
    return completed_lines(lines).where("customer_id IS NOT NULL")


def revenue_lines(
    lines: DataFrame, categories: Sequence[str] = REVENUE_CATEGORIES
) -> DataFrame:
    """Filter to completed lines in `categories`, which count towards country revenue even without a customer ID."""
    return completed_lines(lines).where(F.col("category").isin(*categories))


def customer_spend(converted: DataFrame) -> DataFrame:
    """Sum EUR spend per customer. The total is null if none of the customer's lines has a rate."""
    return (
        spend_lines(converted)
        .groupBy("customer_id")
        .agg(sum_eur().alias("total_spend_eur"))
    )


def revenue_threshold_aggregates(threshold: int = REVENUE_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for total revenue and whether it exceeds the threshold before rounding."""
    total = F.sum("amount_eur")
    return [
        round_to_cents(total).alias("total_revenue_eur"),
        exceeds_threshold(total, threshold).alias("above_threshold"),
    ]


def country_revenue(
    converted: DataFrame,
    categories: Sequence[str] = REVENUE_CATEGORIES,
    threshold: int = REVENUE_THRESHOLD,
) -> DataFrame:
    """Sum revenue per country across `categories` and flag the totals that exceed the threshold."""
    return (
        revenue_lines(converted, categories)
        .groupBy("country")
        .agg(*revenue_threshold_aggregates(threshold))
    )


def countries_above_threshold(revenue: DataFrame) -> DataFrame:
    """Filter `country_revenue` to the countries above the threshold, for publishing."""
    return revenue.where("above_threshold").select("country", "total_revenue_eur")


def descending_total_order(total_column: str, key_column: str) -> list[Column]:
    """Return sort expressions for descending totals, with ties broken by key. Nulls sort first for visibility."""
    return [F.desc_nulls_first(total_column), F.asc_nulls_last(key_column)]


def ranked_countries(revenue: DataFrame) -> DataFrame:
    """Rank the output of `country_revenue` by descending total."""
    sorted_countries = ordered_groups(
        revenue, [], descending_total_order("total_revenue_eur", "country")
    )
    ranked = sorted_countries.with_sums_before(ahead=F.lit(1)).rows
    return ranked.selectExpr("int(ahead + 1) AS position", *revenue.columns)


def top_customers(spend: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers from `customer_spend`, excluding null totals."""
    ordering = descending_total_order("total_spend_eur", "customer_id")
    top = spend.where("total_spend_eur IS NOT NULL").orderBy(*ordering).limit(top_n)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).alias("position"),
        "customer_id",
        "total_spend_eur",
    )


def spend_concentration(spend: DataFrame) -> DataFrame:
    """Rank all customers from `customer_spend` and compute the cumulative share of total spend."""
    sorted_customers = ordered_groups(
        spend, [], descending_total_order("total_spend_eur", "customer_id")
    )
    grand_total = sorted_customers.rows.agg(
        F.sum("total_spend_eur").cast("double")
    ).scalar()
    ranked = sorted_customers.with_sums_before(
        ahead=F.lit(1), spend_ahead=F.col("total_spend_eur")
    ).rows.selectExpr(
        "ahead + 1 AS position",
        "customer_id",
        "total_spend_eur",
        "cast(spend_ahead + total_spend_eur AS DECIMAL(35,2)) AS cumulative_eur",
    )
    return ranked.withColumn(
        "cumulative_share",
        F.try_divide(F.col("cumulative_eur").cast("double"), grand_total),
    )


def control_counts(
    converted: DataFrame,
    categories: Sequence[str] = REVENUE_CATEGORIES,
    threshold: int = REVENUE_THRESHOLD,
) -> DataFrame:
    """Return one row with the row counts of both totals and the numbers of foreign-currency and unconverted lines.

    Grouping sets aggregate by customer and by country in a single scan and shuffle.
    """
    is_completed = F.col("status") == COMPLETED
    lines = converted.select(
        F.when(is_completed, F.col("customer_id")).alias("spender"),
        "country",
        "currency",
        "amount_eur",
        F.when(
            is_completed & F.col("category").isin(*categories), F.col("amount_eur")
        ).alias("revenue"),
    )
    aggregated = lines.groupingSets(
        [["spender"], ["country"]], "spender", "country"
    ).agg(
        F.expr("grouping(spender) = 1 AS is_country"),
        exceeds_threshold(F.sum("revenue"), threshold).alias("above_threshold"),
        F.expr("count(amount_eur) AS converted"),
        F.expr("count_if(amount_eur IS NULL) AS unconverted"),
        F.expr(f"count_if(currency <> '{BASE_CURRENCY}') AS in_other_currency"),
    )
    return aggregated.selectExpr(
        "count(spender) AS customers",
        "count_if(spender IS NOT NULL AND converted = 0) AS customers_without_total",
        "count_if(is_country AND above_threshold) AS countries",
        "coalesce(sum(in_other_currency) FILTER (WHERE is_country), 0) AS foreign_lines",
        "coalesce(sum(unconverted) FILTER (WHERE is_country), 0) AS unconverted_lines",
    )


def reconciliation(
    converted: DataFrame, categories: Sequence[str] = REVENUE_CATEGORIES
) -> DataFrame:
    """Break down all order value per country by the reason it is included in or excluded from each total."""
    bucket = F.expr(f"""
        CASE status WHEN '{COMPLETED}' THEN if(customer_id IS NULL, 'no_customer', 'customer')
                    WHEN '{REFUNDED}' THEN 'refunded'
                    ELSE 'other_status'
        END""")
    in_scope = F.col("category").isin(*categories)
    return converted.groupBy(
        "country", bucket.alias("bucket"), in_scope.alias("in_scope")
    ).agg(
        F.count("*").alias("lines"),
        F.expr("count_if(amount_eur IS NULL) AS unconverted_lines"),
        sum_eur().alias("amount_eur"),
    )
