"""Append-only log of pipeline runs and their per-table row counts."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import functions as F

from orderloom.jobs.updates import next_id
from orderloom.operators.monitoring import FAILURE, SUCCESS
from orderloom.sources.warehouse import Release, Warehouse

RUN_LOG = "refresh_runs"
ROW_COUNTS = "run_row_counts"


def log_success(
    release: Release, row_counts: Mapping[str, int], run_at_micros: int | None = None
) -> None:
    """Log a successful run in the same release as its tables, so the log stays consistent with them."""
    run_id = _append_run(release, SUCCESS, "", run_at_micros)
    if row_counts:
        counts = F.map_from_arrays(
            F.lit(list(row_counts)),
            F.lit(list(row_counts.values())).cast("array<bigint>"),
        )
        columns = F.lit(run_id).cast("bigint").alias("run_id"), F.explode(counts).alias(
            "table_name", "row_count"
        )
        release.append(
            ROW_COUNTS, release.spark.range(1, numPartitions=1).select(*columns)
        )


def log_failure(
    release: Release, error: Exception, run_at_micros: int | None = None
) -> None:
    _append_run(release, FAILURE, f"{type(error).__name__}: {error}", run_at_micros)


@contextmanager
def failures_logged(warehouse: Warehouse) -> Iterator[None]:
    """Log any exception from the `with` block in a separate release, then re-raise it."""
    try:
        yield
    except Exception as error:
        with warehouse.release() as release:
            log_failure(release, error)
        raise


def _append_run(
    release: Release, status: str, detail: str, run_at_micros: int | None
) -> int:
    run_id = next_id(release, RUN_LOG, "id")
    run_df = release.spark.range(1, numPartitions=1).select(
        F.lit(run_id).cast("bigint").alias("id"),
        (
            F.current_timestamp()
            if run_at_micros is None
            else F.timestamp_micros(F.lit(run_at_micros))
        ).alias("run_at"),
        F.lit(status).alias("status"),
        F.lit(detail).alias("detail"),
    )
    release.append(RUN_LOG, run_df)
    return run_id
