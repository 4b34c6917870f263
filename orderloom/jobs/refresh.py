"""Daily refresh. Orders may be dated after the latest rates, so their totals can change until their rates arrive."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import utc_today
from orderloom.errors import InvalidRatePayloadError
from orderloom.jobs.clean import read_current_lines
from orderloom.jobs.rates import (
    fetch_needed_rates,
    load_rates,
    extract_payload_rates,
    make_payload_error,
)
from orderloom.jobs.run_log import RUN_LOG, failures_logged, log_failure, log_success
from orderloom.jobs.totals import build_totals
from orderloom.sources.payloads import OK, validate_payloads
from orderloom.sources.provider import Provider
from orderloom.sources.warehouse import Release, Snapshot, Warehouse

logger = logging.getLogger(__name__)

_LAST_ATTEMPT_KEY = "last_attempt"


def refresh(warehouse: Warehouse, payloads_df: DataFrame) -> None:
    """Reload the rates, rebuild both totals from the stored clean table, and log the run.

    The rates, totals and log entry are committed atomically. On error, none is, and the failure is logged and raised.
    """
    with failures_logged(warehouse), warehouse.release() as release:
        if not load_rates(release, payloads_df):
            raise InvalidRatePayloadError("no rate payload is valid")
        _rebuild_and_log(release)


def fetch_and_refresh(
    warehouse: Warehouse, provider: Provider, today: date | None = None
) -> None:
    """Like `refresh`, but fetch fresh rates up to `today`, which defaults to the current UTC date.

    A provider outage fails the run rather than letting it succeed with stale rates.
    """
    with failures_logged(warehouse), warehouse.release() as release:
        fetch_needed_rates(
            release, read_current_lines(release), provider, today or utc_today()
        )
        _rebuild_and_log(release)


def catch_up(
    warehouse: Warehouse, payloads_df: DataFrame
) -> list[InvalidRatePayloadError]:
    """Run one refresh per payload fetched since the last logged run, in order, and return any validation errors.

    Each attempt is logged with its payload's fetch time, in the same release as its tables. Any error other than an
    invalid payload aborts the job without a log entry, so the next run retries that attempt.
    """
    validation_df = validate_payloads(
        _get_pending_payloads(warehouse.latest(), payloads_df)
    )
    attempts_df = validation_df.select(
        F.unix_micros("fetched_at").alias("micros"), "payload_id", "verdict"
    )
    failures = []
    for fetched_micros, payload_id, status in attempts_df.orderBy(
        "micros", "payload_id"
    ).toLocalIterator():
        with warehouse.release() as release:
            release.notes[_LAST_ATTEMPT_KEY] = [fetched_micros, payload_id]
            if status == OK:
                release.replace(
                    "fx_rates", extract_payload_rates(payloads_df, payload_id)
                )
                _rebuild_and_log(release, fetched_micros)
            else:
                failures.append(make_payload_error(payload_id, status))
                logger.warning("refresh failed for %s", failures[-1])
                log_failure(release, failures[-1], fetched_micros)
    return failures


def _rebuild_and_log(release: Release, run_at_micros: int | None = None) -> None:
    log_success(
        release,
        {"fx_rates": release.read("fx_rates").count(), **build_totals(release)},
        run_at_micros,
    )


def _get_pending_payloads(snapshot: Snapshot, payloads_df: DataFrame) -> DataFrame:
    last_run_micros = (
        snapshot.read(RUN_LOG).selectExpr("max(unix_micros(run_at))").first()[0]
        if snapshot.has(RUN_LOG)
        else None
    )
    if last_run_micros is None:
        return payloads_df
    fetched_micros = F.unix_micros("fetched_at")
    is_pending = fetched_micros > last_run_micros
    # Break ties by payload ID: the log cannot distinguish equal timestamps, and the job may have stopped between them.
    last_attempt_micros, last_payload_id = snapshot.notes.get(
        _LAST_ATTEMPT_KEY, (None, None)
    )
    if last_attempt_micros == last_run_micros:
        is_pending |= (fetched_micros == last_run_micros) & (
            F.col("payload_id") > last_payload_id
        )
    return payloads_df.where(is_pending)
