"""Load the rate provider's responses into the FX rate table."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.errors import InvalidRatePayloadError
from orderloom.jobs.updates import next_id
from orderloom.operators.rate_audit import required_rate_dates
from orderloom.operators.rates import merge_rates
from orderloom.schemas import RATE_COLUMNS, TABLES
from orderloom.sources.payloads import (
    VALIDATION_ERRORS,
    OK,
    validate_payloads,
    valid_quotes,
)
from orderloom.sources.provider import Provider, fetch_provider_responses
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import empty_table
from orderloom.sources.warehouse import Release

logger = logging.getLogger(__name__)


def fetch_payload(
    release: Release,
    clean_df: DataFrame,
    request_rates: Callable[[date, date], tuple[int, str]],
    today: date,
) -> DataFrame:
    """Request rates for the dates that foreign-currency lines need and append the response to `rate_payloads`.

    Error responses and connection failures are stored too; validation happens at load time. Returns the new row.
    """
    start_date, end_date = (
        required_rate_dates(clean_df, today)
        .agg(F.min("start_date"), F.max("end_date"))
        .first()
    )
    try:
        status, body = request_rates(start_date or today, end_date or today)
    except OSError as error:
        logger.warning("the rate provider did not answer: %s", error)
        status, body = None, None
    response_df = release.spark.range(1, numPartitions=1).select(
        F.lit(next_id(release, "rate_payloads", "payload_id"))
        .cast("bigint")
        .alias("payload_id"),
        F.current_timestamp().alias("fetched_at"),
        F.lit(status).cast("int").alias("http_status"),
        F.lit(body).cast("string").alias("body"),
    )
    return release.append("rate_payloads", response_df)


def fetch_needed_rates(
    release: Release, clean_df: DataFrame, provider: Provider, today: date
) -> None:
    """Fetch rates for the currencies and dates that the order lines need and overwrite `fx_rates`.

    Raises `InvalidRatePayloadError` if any request fails or any response is invalid. Earlier fetches are never reused.
    """
    responses_df = materialize(
        fetch_provider_responses(required_rate_dates(clean_df, today), provider)
    )
    invalid_df = (
        validate_payloads(responses_df, None)
        .where(F.col("verdict") != OK)
        .join(responses_df, "payload_id")
    )
    if failure := invalid_df.select("currency", "verdict").orderBy("currency").first():
        raise InvalidRatePayloadError(
            f"rates of {failure.currency!r}: {VALIDATION_ERRORS[failure.verdict]}"
        )
    requested_rates_df = (
        valid_quotes(responses_df, None)
        .join(responses_df, ["payload_id", "currency"])
        .where("rate_date <= end_date")
    )
    release.replace("fx_rates", requested_rates_df.select(*RATE_COLUMNS))


def load_rates(release: Release, payloads_df: DataFrame) -> bool:
    """Overwrite `fx_rates` from the latest valid payload. If none is valid, leave it unchanged and return False."""
    latest_payload = select_latest_valid_payload(release, payloads_df)
    if latest_payload:
        release.replace(
            "fx_rates", extract_payload_rates(payloads_df, latest_payload.payload_id)
        )
    return latest_payload is not None


def upsert_rates(
    release: Release, existing_df: DataFrame, payloads_df: DataFrame
) -> None:
    """Upsert the latest valid payload into `existing_df` and write `fx_rates`. `fx_rate_merge` records the changes."""
    latest_payload = select_latest_valid_payload(release, payloads_df)
    fetched_df = (
        extract_payload_rates(payloads_df, latest_payload.payload_id)
        if latest_payload
        else empty_table(release.spark, TABLES["fx_rates"])
    )
    merged_df = release.replace("fx_rate_merge", merge_rates(existing_df, fetched_df))
    release.replace("fx_rates", merged_df.select(*RATE_COLUMNS))


def select_latest_valid_payload(release: Release, payloads_df: DataFrame) -> Row | None:
    """Return (`fetched_micros`, `payload_id`) for the latest valid payload, or None. Report rejected payloads."""
    latest_expr = F.expr(
        "max(struct(unix_micros(fetched_at) AS fetched_micros, payload_id)) AS newest"
    )
    summary_df = (
        validate_payloads(payloads_df)
        .groupBy("verdict")
        .agg(F.count("*").alias("payloads"), latest_expr)
    )
    rejections = {row.verdict: row for row in summary_df.collect()}
    valid_summary = rejections.pop(OK, None)
    for error_code, row in rejections.items():
        logger.warning(
            "refused %d rate payloads, last %s",
            row.payloads,
            make_payload_error(row.newest.payload_id, error_code),
        )
    release.report(
        "fx_rates",
        payload_id=valid_summary.newest.payload_id if valid_summary else None,
        refused={error_code: row.payloads for error_code, row in rejections.items()},
    )
    return valid_summary.newest if valid_summary else None


def extract_payload_rates(payloads_df: DataFrame, payload_id: int) -> DataFrame:
    """Extract the rate table from a single valid payload."""
    return valid_quotes(payloads_df.where(F.col("payload_id") == payload_id)).select(
        *RATE_COLUMNS
    )


def make_payload_error(payload_id: int, error_code: str) -> InvalidRatePayloadError:
    return InvalidRatePayloadError(
        f"payload {payload_id}: {VALIDATION_ERRORS[error_code]}"
    )
