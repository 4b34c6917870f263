"""Plans for EUR conversion and exchange rate sensitivity analysis."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import TODAY
from orderloom.operators import rate_audit, revaluation, spikes
from orderloom.plans.inputs import read_clean, read_converted
from orderloom.sources.payloads import latest_valid_rates, valid_quotes
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import read_table


def convert_lines_eur(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each clean line with the latest rate as of its reference date, the rate's age and the EUR amount."""
    return rate_audit.converted_lines(read_converted(spark, input_dir))


def fx_date_coverage(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Report the reference dates and currencies in the clean orders, before any rates are fetched."""
    return rate_audit.date_coverage(read_clean(spark, input_dir), today)


def required_rate_window(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Compute the date range of rates to fetch for each currency in the orders."""
    return rate_audit.required_rate_windows(
        read_clean(spark, input_dir), _read_rates(spark, input_dir), today
    )


def rate_fallback_audit(
    spark: SparkSession, input_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Report lines with exact, forward-filled or missing rates per currency, and the amount excluded from totals."""
    return rate_audit.fallback_audit(read_converted(spark, input_dir), today)


def conversion_audit_sample(
    spark: SparkSession,
    input_dir: str,
    *,
    today: date = TODAY,
    size: int = 20,
    seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample, stratified by rate match type, for checking conversions manually."""
    return rate_audit.audit_sample(read_converted(spark, input_dir), today, size, seed)


def provisional_revenue_exposure(
    spark: SparkSession,
    input_dir: str,
    *,
    today: date = TODAY,
    rate_move: Decimal = Decimal("0.05")
) -> DataFrame:
    """Report country revenue exposed to future rates, and whether a rate move could take it across the threshold."""
    return rate_audit.provisional_exposure(
        read_clean(spark, input_dir), _read_rates(spark, input_dir), today, rate_move
    )


def rate_date_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the FX gain or loss from converting at the reference date instead of the order date."""
    return rate_audit.rate_date_effect(
        read_clean(spark, input_dir), _read_rates(spark, input_dir)
    )


def rate_spike_exposure(
    spark: SparkSession, input_dir: str, *, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Detect exchange rate spikes and report the EUR revenue converted at those rates."""
    detected_spikes = spikes.rate_spikes(_read_rates(spark, input_dir), tolerance)
    return spikes.spike_exposure(detected_spikes, read_converted(spark, input_dir))


def revalue_customer_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how customer spend would change if the latest valid payload replaced the stored rates."""
    fetched_rates = materialize(
        latest_valid_rates(read_table(spark, input_dir, "rate_payloads"))
    )
    return revaluation.spend_revaluation(
        read_clean(spark, input_dir), _read_rates(spark, input_dir), fetched_rates
    )


def country_revenue_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute country revenue as of each historical rate fetch."""
    quotes = materialize(valid_quotes(read_table(spark, input_dir, "rate_payloads")))
    return revaluation.revenue_by_payload(read_clean(spark, input_dir), quotes)


def _read_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "fx_rates")
