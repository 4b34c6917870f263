"""Measure how exchange-rate changes affect the totals of unchanged orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import BASE_CURRENCY, REVENUE_CATEGORIES, REVENUE_THRESHOLD
from orderloom.functions.money import sum_eur
from orderloom.operators.conversion import amount_in_eur, with_eur_amount, with_rate
from orderloom.operators.totals import (
    revenue_threshold_aggregates,
    revenue_lines,
    spend_lines,
)
from orderloom.sources.scratch import materialize


def spend_revaluation(
    clean: DataFrame, old_rates: DataFrame, new_rates: DataFrame
) -> DataFrame:
    """Return customers whose published spend differs between two rate tables, computing both totals in one pass."""
    converted = with_eur_amount(
        with_eur_amount(spend_lines(clean), old_rates, "old"), new_rates, "new"
    )
    totals = converted.groupBy("customer_id").agg(
        sum_eur("old").alias("old_total_eur"), sum_eur("new").alias("new_total_eur")
    )
    return totals.where("old_total_eur IS DISTINCT FROM new_total_eur").selectExpr(
        "*", "cast(new_total_eur - old_total_eur AS DECIMAL(25,2)) AS change_eur"
    )


def revenue_by_payload(
    clean: DataFrame,
    quotes: DataFrame,
    categories: Sequence[str] = REVENUE_CATEGORIES,
    threshold: int = REVENUE_THRESHOLD,
) -> DataFrame:
    """Compute country revenue as it would have been published under each payload in the materialized `quotes`.

    Lines are read once and pre-aggregated by country, currency and reference date. Only those aggregates, whose count
    does not grow with order volume, are converted once per payload.
    """
    payload_key = ("payload_id", "fetched_at")
    daily_totals = materialize(
        revenue_lines(clean, categories)
        .groupBy("country", "currency", "fx_reference_date")
        .agg(F.sum("line_total").cast("decimal(24,4)").alias("line_total"))
    )
    foreign_totals = with_rate(
        daily_totals.where(f"currency <> '{BASE_CURRENCY}'"), quotes, by=payload_key
    )
    converted = foreign_totals.where("payload_id IS NOT NULL").select(
        *payload_key, "country", amount_in_eur().alias("amount_eur")
    )

    # Repeat each country's EUR total, even if null, for every payload, so it has a row even when nothing converts.
    base_totals = daily_totals.groupBy("country").agg(
        F.expr(f"sum(line_total) FILTER (WHERE currency = '{BASE_CURRENCY}')")
        .cast("decimal(24,4)")
        .alias("amount_eur")
    )
    payloads = (
        quotes.select(F.struct(*payload_key).alias("payload"))
        .distinct()
        .agg(F.collect_list("payload"))
        .scalar()
    )
    base_by_payload = base_totals.withColumn("payloads", payloads).select(
        F.inline("payloads"), "country", "amount_eur"
    )
    return (
        converted.unionByName(base_by_payload)
        .groupBy(*payload_key, "country")
        .agg(*revenue_threshold_aggregates(threshold))
    )
