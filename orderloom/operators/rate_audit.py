"""Audit exchange-rate coverage of the orders: required rates, matched rates and the amounts that depend on them."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import BASE_CURRENCY, REVENUE_CATEGORIES, REVENUE_THRESHOLD
from orderloom.functions.keys import content_hash
from orderloom.functions.money import exceeds_threshold, round_to_cents
from orderloom.functions.times import month_start
from orderloom.operators.conversion import (
    amount_as_double,
    convert_to_eur,
    rate_age,
    with_eur_amount,
)
from orderloom.operators.rates import usable_rates
from orderloom.operators.totals import completed_lines, revenue_lines
from orderloom.schemas import ORDER_COLUMNS


def date_coverage(clean: DataFrame, today: date) -> DataFrame:
    """Summarize reference dates overall and per currency, including the number of lines dated after `today`."""
    daily_counts = clean.groupBy(
        "currency", F.col("fx_reference_date").alias("day")
    ).count()
    scopes = daily_counts.selectExpr(
        "stack(2, 'all', NULL, 'currency', currency) AS (scope, currency)",
        "day",
        "count",
    )
    # The overall row must exist even when the input is empty.
    scopes = scopes.unionByName(
        clean.sparkSession.sql("SELECT 'all' AS scope, 0 AS count"),
        allowMissingColumns=True,
    )
    return scopes.groupBy("scope", "currency").agg(
        F.sum("count").alias("lines"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count_distinct("day").alias("distinct_dates"),
        F.coalesce(F.sum(F.when(F.col("day") > today, F.col("count"))), F.lit(0)).alias(
            "future_lines"
        ),
    )


def required_rate_dates(clean: DataFrame, today: date) -> DataFrame:
    """Return each foreign currency's dated line count and reference date range, with both ends capped at `today`."""
    return (
        clean.where(f"currency <> '{BASE_CURRENCY}' AND fx_reference_date IS NOT NULL")
        .groupBy("currency")
        .agg(
            F.count("*").alias("lines"),
            F.least(F.min("fx_reference_date"), F.lit(today)).alias("start_date"),
            F.least(F.max("fx_reference_date"), F.lit(today)).alias("end_date"),
        )
    )


def required_rate_windows(clean: DataFrame, rates: DataFrame, today: date) -> DataFrame:
    """Return `required_rate_dates` with a flag for whether a stored rate already covers the start date."""
    date_ranges = required_rate_dates(clean, today)
    first_rates = (
        usable_rates(rates)
        .groupBy("currency")
        .agg(F.min("rate_date").alias("first_rate_date"))
    )
    return date_ranges.join(first_rates, "currency", "left").selectExpr(
        *date_ranges.columns, "(first_rate_date <= start_date) IS TRUE AS start_covered"
    )


def converted_lines(converted: DataFrame) -> DataFrame:
    """Return each line from `convert_to_eur` with its applied rate, rate age and EUR amount."""
    return converted.select(
        "order_id",
        "sku",
        "customer_id",
        "status",
        "currency",
        "fx_reference_date",
        "line_total",
        "rate_date",
        "rate_to_eur",
        rate_age().alias("rate_age_days"),
        amount_as_double().alias("line_total_eur"),
    )


def match_kind(today: date) -> Column:
    """Classify how a line from `convert_to_eur` was matched to a rate, or why it has none."""
    return F.expr(f"""
        CASE WHEN currency = '{BASE_CURRENCY}' THEN 'base'
             WHEN currency IS NULL THEN 'no_currency'
             WHEN fx_reference_date IS NULL THEN 'no_date'
             WHEN rate_date IS NULL THEN 'no_rate'
             WHEN rate_date = fx_reference_date THEN 'same_day'
             WHEN fx_reference_date > DATE '{today.isoformat()}' THEN 'future'
             ELSE 'carried'
        END""")


def fallback_audit(converted: DataFrame, today: date) -> DataFrame:
    """Return the line count, original-currency amount and maximum rate age per currency and `match_kind`."""
    return converted.groupBy("currency", match_kind(today).alias("match_kind")).agg(
        F.count("*").alias("lines"),
        F.sum("line_total").alias("amount"),
        F.max(rate_age()).alias("max_age_days"),
    )


def audit_sample(
    converted: DataFrame, today: date, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of non-EUR lines for manual review, stratified by currency and `match_kind`.

    Lines are ranked by a seeded content hash. Each task emits only its first `size` lines per stratum, which avoids
    shuffling an entire stratum to one partition.
    """
    output_columns = (
        "order_id",
        "sku",
        "fx_reference_date",
        "line_total",
        "rate_date",
        "rate_to_eur",
    )
    lines = converted.where(f"currency IS DISTINCT FROM '{BASE_CURRENCY}'").select(
        F.struct("currency", match_kind(today).alias("match_kind")).alias("stratum"),
        content_hash(ORDER_COLUMNS, seed).alias("lot"),
        *output_columns,
        amount_as_double().alias("line_total_eur"),
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy("lot", *output_columns)
    )
    sampled = lines.withColumn("draw_no", sample_rank).where(F.col("draw_no") <= size)
    stratum_sizes = lines.groupBy("stratum").agg(F.count("*").alias("stratum_lines"))
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.*", "draw_no", "stratum_lines", *output_columns, "line_total_eur"
    )


def provisional_exposure(
    clean: DataFrame,
    rates: DataFrame,
    today: date,
    rate_move: Decimal = Decimal("0.05"),
    categories: Sequence[str] = REVENUE_CATEGORIES,
    threshold: int = REVENUE_THRESHOLD,
) -> DataFrame:
    """Report revenue awaiting a future rate per country, and whether a rate move could change the threshold result."""
    converted = convert_to_eur(revenue_lines(clean, categories), rates)
    is_provisional = (F.col("currency") != BASE_CURRENCY) & (
        F.col("fx_reference_date") > today
    )
    country_totals = converted.groupBy("country").agg(
        F.sum(F.when(~is_provisional, F.col("amount_eur"))).alias("settled"),
        F.sum(F.when(is_provisional, F.col("amount_eur"))).alias("provisional"),
    )
    settled = F.coalesce("settled", F.lit(0))
    provisional = F.coalesce("provisional", F.lit(0))
    low = settled + provisional / (1 + rate_move)
    high = settled + provisional / (1 - rate_move)
    return country_totals.where(
        "settled IS NOT NULL OR provisional IS NOT NULL"
    ).select(
        "country",
        round_to_cents(settled).alias("settled_eur"),
        round_to_cents(provisional).alias("provisional_eur"),
        round_to_cents(low).alias("low_eur"),
        round_to_cents(high).alias("high_eur"),
        (~exceeds_threshold(low, threshold) & exceeds_threshold(high, threshold)).alias(
            "undecided"
        ),
    )


def rate_date_effect(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the FX gain or loss per month and currency from using the reference date instead of the order date."""
    foreign_lines = (
        completed_lines(clean)
        .where(f"currency <> '{BASE_CURRENCY}'")
        .withColumn("day", F.to_date("order_ts"))
    )
    converted = with_eur_amount(
        with_eur_amount(foreign_lines, rates, "at_reference"),
        rates,
        "at_order",
        on="day",
    )
    reference_date_total = F.sum("at_reference")
    order_date_total = F.sum("at_order")
    return (
        converted.where("at_reference IS NOT NULL AND at_order IS NOT NULL")
        .groupBy(month_start("day").alias("month"), "currency")
        .agg(
            F.count("*").alias("lines"),
            round_to_cents(reference_date_total).alias("at_reference_eur"),
            round_to_cents(order_date_total).alias("at_order_eur"),
            round_to_cents(reference_date_total - order_date_total).alias("effect_eur"),
        )
    )
