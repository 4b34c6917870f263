"""Checks for silent failures: stopped refreshes, row count drops and stale rates.

The inputs have one row per run or per trading day and do not grow with order volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.times import to_utc_date

SUCCESS, FAILURE = "success", "failure"


def run_staleness(runs: DataFrame, today: date, max_age_days: int = 1) -> DataFrame:
    """Return run counts and days since the last run and last success, per UTC day from the first run through today."""
    daily_runs = (
        runs.groupBy(to_utc_date("run_at").alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == SUCCESS).alias("successes"),
        )
        .where(F.col("day") <= today)
    )
    calendar = daily_runs.agg(
        F.sequence(F.min("day"), F.lit(today)).alias("days")
    ).selectExpr("explode(days) AS day")

    def days_since(count_col: str) -> Column:
        return F.datediff(
            "day",
            F.max(F.when(F.col(count_col) > 0, F.col("day"))).over(
                Window.orderBy("day")
            ),
        )

    return (
        calendar.join(daily_runs, "day", "left")
        .fillna(0)
        .withColumns(
            {
                "days_since_run": days_since("runs"),
                "days_since_success": days_since("successes"),
            }
        )
        .withColumn(
            "stale", F.coalesce(F.col("days_since_success") > max_age_days, F.lit(True))
        )
    )


def row_count_drift(
    runs: DataFrame, row_counts: DataFrame, min_ratio: float = 0.5
) -> DataFrame:
    """Compare each table's row count between consecutive successful runs.

    A table is `suspicious` if it is empty or below `min_ratio` of its previous count.
    """
    successful_runs = runs.where(F.col("status") == SUCCESS).selectExpr(
        "id AS run_id", "run_at"
    )
    table_counts = (
        row_counts.where("row_count IS NOT NULL")
        .groupBy("run_id", "table_name")
        .agg(F.max("row_count").alias("row_count"))
        .join(successful_runs, "run_id")
    )
    previous_count = F.lag("row_count").over(
        Window.partitionBy("table_name").orderBy("run_at", "run_id")
    )
    return (
        table_counts.select(
            "run_id",
            "table_name",
            "run_at",
            "row_count",
            previous_count.alias("previous_count"),
        )
        .withColumn(
            "ratio",
            F.expr("CASE WHEN previous_count > 0 THEN row_count / previous_count END"),
        )
        .withColumn(
            "suspicious",
            (F.col("row_count") == 0)
            | F.coalesce(F.col("ratio") < min_ratio, F.lit(False)),
        )
    )


def suspicious_in_latest_run(drift: DataFrame) -> DataFrame:
    """Return the tables that `row_count_drift` flagged as suspicious in its latest run."""
    latest_run_id = drift.selectExpr("max_by(run_id, struct(run_at, run_id))").scalar()
    return drift.where(F.col("suspicious") & (F.col("run_id") == latest_run_id))


def rate_staleness(rates: DataFrame, today: date, max_lag_days: int = 4) -> DataFrame:
    """Return the age of each currency's latest usable rate and its longest gap between consecutive usable rates."""
    is_usable = (F.col("rate_to_eur") > 0) & (F.col("rate_date") <= today)
    rate_dates = rates.select(
        "currency", F.when(is_usable, F.col("rate_date")).alias("day")
    )
    gap = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("currency").orderBy("day"))
    )
    return (
        rate_dates.withColumn("gap", gap)
        .groupBy("currency")
        .agg(
            F.max("day").alias("last_rate_date"),
            F.datediff(F.lit(today), F.max("day")).alias("lag_days"),
            F.max("gap").alias("longest_gap_days"),
        )
        .withColumn("stale", F.coalesce(F.col("lag_days") > max_lag_days, F.lit(True)))
    )


def last_run_check(runs: DataFrame, today: date, max_age_days: int) -> DataFrame:
    """Check that the latest run as of `today` is recent and successful, and report its age in days."""
    latest = _filter_runs_through(runs, today).selectExpr(
        "max(struct(run_at, id, status)) AS run"
    )
    age = F.datediff(F.lit(today), to_utc_date("run.run_at"))
    return _build_check(
        latest,
        "last_run",
        F.lit("refresh"),
        age,
        (age <= max_age_days) & (F.col("run.status") == SUCCESS),
    )


def rate_checks(
    sale_currencies: DataFrame, rates: DataFrame, today: date, max_lag_days: int
) -> DataFrame:
    """Check rate freshness for each `currency` in `sale_currencies` that is a three-letter uppercase code."""
    valid_codes = sale_currencies.where(r"currency RLIKE r'^[A-Z]{3}\z'")
    staleness = valid_codes.join(
        rate_staleness(rates, today, max_lag_days), "currency", "left"
    )
    return _build_check(
        staleness, "rates", F.col("currency"), F.col("lag_days"), ~F.col("stale")
    )


def row_count_checks(
    runs: DataFrame, row_counts: DataFrame, tables: Sequence[str], today: date
) -> DataFrame:
    """Check that each table's row count is recorded and not suspicious in the latest successful run as of `today`."""
    successful_runs = _filter_runs_through(runs, today).where(
        F.col("status") == SUCCESS
    )
    latest = successful_runs.selectExpr("max_by(id, struct(run_at, id)) AS run_id")
    expected = latest.withColumn("table_name", F.explode(F.lit(list(tables))))
    table_counts = expected.join(
        row_count_drift(successful_runs, row_counts), ["run_id", "table_name"], "left"
    )
    return _build_check(
        table_counts,
        "row_count",
        F.col("table_name"),
        F.col("row_count"),
        ~F.col("suspicious"),
    )


def _filter_runs_through(runs: DataFrame, today: date) -> DataFrame:
    return runs.where(to_utc_date("run_at") <= today)


def _build_check(
    df: DataFrame, name: str, subject: Column, observed: Column, passed: Column
) -> DataFrame:
    """Build the result rows of a check. A null `passed`, caused by missing data, counts as a failure."""
    columns = (
        F.lit(name),
        subject,
        observed.cast("bigint"),
        F.coalesce(passed, F.lit(False)),
    )
    return df.select(*columns).toDF("check_name", "subject", "observed", "passed")
