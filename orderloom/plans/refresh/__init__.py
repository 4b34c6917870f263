"""Scheduled refresh runs and the monitoring checks that detect silent failures."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import TODAY
from orderloom.errors import StaleDataError, UnexpectedRowCountError
from orderloom.jobs.rebuild import rebuild
from orderloom.jobs.refresh import catch_up, refresh
from orderloom.jobs.run_log import ROW_COUNTS, RUN_LOG
from orderloom.operators import monitoring
from orderloom.operators.rate_audit import required_rate_dates
from orderloom.plans.inputs import read_clean, open_seeded_warehouse
from orderloom.schemas import TABLES
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import empty_table, has_table, read_table
from orderloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def refresh_catch_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    must_succeed: bool = False,
) -> DataFrame:
    """Backfill after an outage: refresh once per rate payload received since the last logged run.

    Returns the run log. If `must_succeed` is set and the last attempt failed, its error is raised after all attempts
    have been logged.
    """
    warehouse = open_seeded_warehouse(
        spark, input_dir, output_dir, "orders_clean", RUN_LOG
    )
    failures = catch_up(warehouse, read_table(spark, input_dir, "rate_payloads"))
    run_log_df = (
        warehouse.read(RUN_LOG)
        if warehouse.latest().has(RUN_LOG)
        else empty_table(spark, TABLES[RUN_LOG])
    )
    if (
        must_succeed
        and failures
        and run_log_df.selectExpr("max_by(status, id)").first()[0] == monitoring.FAILURE
    ):
        raise failures[-1]
    return run_log_df


def run_staleness(
    spark: SparkSession,
    input_dir: str,
    *,
    today: date = TODAY,
    max_age_days: int = 1,
    fail: bool = False,
) -> DataFrame:
    """Report, for each day through `today`, whether refreshes had stopped running or kept failing.

    If `fail` is set, raises `StaleDataError` when the data is stale as of `today`.
    """
    staleness_df = monitoring.run_staleness(
        read_table(spark, input_dir, RUN_LOG), today, max_age_days
    )
    if (
        fail
        and staleness_df.where(
            (staleness_df.day == today) & ~staleness_df.stale
        ).isEmpty()
    ):
        raise StaleDataError(
            f"no refresh succeeded within {max_age_days} days of {today}"
        )
    return staleness_df


def row_count_drift(
    spark: SparkSession, input_dir: str, *, min_ratio: float = 0.5, fail: bool = False
) -> DataFrame:
    """Flag tables with an unexpectedly low row count after a refresh.

    If the latest run has a flagged table, logs a warning, or raises `UnexpectedRowCountError` when `fail` is set.
    """
    runs_df = read_table(spark, input_dir, RUN_LOG)
    drift_df = monitoring.row_count_drift(
        runs_df, read_table(spark, input_dir, ROW_COUNTS), min_ratio
    )
    if flagged := monitoring.suspicious_in_latest_run(drift_df).collect():
        message = "; ".join(
            f"{row.table_name} has {row.row_count} rows after {row.previous_count}"
            for row in flagged
        )
        if fail:
            raise UnexpectedRowCountError(message)
        logger.warning("the latest run looks wrong: %s", message)
    return drift_df


def rate_staleness(
    spark: SparkSession,
    input_dir: str,
    *,
    today: date = TODAY,
    max_lag_days: int = 4,
    fail: bool = False,
) -> DataFrame:
    """Find currencies whose rates are stale or have long gaps.

    If `fail` is set, raises `StaleDataError` when any currency is stale.
    """
    staleness_df = monitoring.rate_staleness(
        read_table(spark, input_dir, "fx_rates"), today, max_lag_days
    )
    if fail and (stale := staleness_df.where("stale").orderBy("currency").collect()):
        raise StaleDataError(
            f"no rate within {max_lag_days} days of {today} for {[row.currency for row in stale]}"
        )
    return staleness_df
