"""Plans for loading exchange rates from provider payloads and reporting on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import PERIOD_END, PERIOD_START, REQUIRED_CURRENCY, TODAY
from orderloom.jobs.rates import load_rates, upsert_rates
from orderloom.operators import rates
from orderloom.schemas import TABLES
from orderloom.sources import payloads
from orderloom.sources.tables import empty_table, read_table
from orderloom.sources.warehouse import Warehouse


def load_fx_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the rate table with the latest valid payload. Rejected payloads are reported but not applied."""
    with Warehouse(spark, output_dir).release() as release:
        load_rates(release, _read_payloads(spark, input_dir))
    return (
        release.read("fx_rates")
        if release.has("fx_rates")
        else empty_table(spark, TABLES["fx_rates"])
    )


def upsert_fx_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid payload into the rate table, retaining rates that the provider no longer sends."""
    with Warehouse(spark, output_dir).release() as release:
        stored_rates = (
            release.read("fx_rates")
            if release.has("fx_rates")
            else read_table(spark, input_dir, "fx_rates")
        )
        upsert_rates(release, stored_rates, _read_payloads(spark, input_dir))
    return release.read("fx_rate_merge")


def rate_payload_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the validation result of each provider payload, so operators can see why a load was rejected."""
    return payloads.validate_payloads(_read_payloads(spark, input_dir)).drop(
        "fetched_at"
    )


def rates_window(
    spark: SparkSession,
    input_dir: str,
    *,
    currency: str = REQUIRED_CURRENCY,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    today: date = TODAY,
) -> DataFrame:
    """List a currency's latest fetched rates for a date range capped at `today`, including the rate as of `start`."""
    fetched_rates = payloads.latest_valid_rates(_read_payloads(spark, input_dir))
    return rates.rates_between(fetched_rates, currency, start, min(end, today))


def rate_revision_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each day's originally published rate and the provider's later revisions."""
    return rates.rate_revisions(payloads.valid_quotes(_read_payloads(spark, input_dir)))


def daily_rate_calendar(
    spark: SparkSession, input_dir: str, *, end: date = PERIOD_END
) -> DataFrame:
    """Return a rate for every calendar day, forward-filling weekends, holidays and future dates."""
    return rates.rate_calendar(read_table(spark, input_dir, "fx_rates"), end)


def _read_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "rate_payloads")
