"""Ingest order exports into the raw table, keeping all order fields as strings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import PipelineError
from orderloom.schemas import FETCH_KEY
from orderloom.session import run_concurrently
from orderloom.sources import pages as paged
from orderloom.sources.scratch import materialize
from orderloom.sources.snapshots import read_snapshot, write_snapshot
from orderloom.sources.warehouse import Release
from orderloom.streaming.tables import StreamTable

logger = logging.getLogger(__name__)

LANDED_FETCHES = StreamTable("landed_fetches", ["source_id"], fold=paged.newest_fetches)

_ROW_COUNTS = "landed_rows"


def ingest(release: Release, pages_df: DataFrame) -> dict:
    """Load each source's latest complete fetch into `orders_raw` and record all fetches in `fetch_outcomes`.

    A source keeps its existing rows if all its fetches are empty, failed or older than the one already landed.
    """
    pagination_df = paged.trace_pagination(paged.summarise_pages(pages_df))
    outcomes_df = release.replace("fetch_outcomes", paged.fetch_outcomes(pagination_df))
    land_fetches(
        release, pages_df, pagination_df, select_fetches_to_land(release, outcomes_df)
    )
    outcome_counts = dict(outcomes_df.groupBy("outcome").count().collect())
    if failure_counts := {
        outcome: count
        for outcome, count in outcome_counts.items()
        if outcome not in ("loaded", "empty")
    }:
        logger.warning(
            "some fetches failed and landed nothing: %s; see fetch_outcomes",
            failure_counts,
        )
    return release.report("ingest", fetches=outcome_counts)


def select_fetches_to_land(release: Release, outcomes_df: DataFrame) -> DataFrame:
    """Return each source's latest loaded fetch, unless it or a newer one has already been landed."""
    fetches_df = paged.newest_fetches(paged.loaded_fetches(outcomes_df))
    if not release.has(LANDED_FETCHES.name):
        return materialize(fetches_df)
    landed_df = LANDED_FETCHES.read_keys(release, outcomes_df).select(
        "source_id", F.col("fetched_at").alias("landed_at")
    )
    newer_df = fetches_df.join(landed_df, "source_id", "left").where(
        "landed_at IS NULL OR landed_at < fetched_at"
    )
    return materialize(newer_df.drop("landed_at"))


def land_fetches(
    release: Release,
    pages_df: DataFrame,
    pagination_df: DataFrame,
    fetches_df: DataFrame,
) -> None:
    """Save the fetched rows as a JSON snapshot, then load it to replace those sources' existing rows.

    New rows are appended and old ones soft-deleted, so other sources' rows are not read. The table is compacted only
    once it has at least as many deleted rows as current ones, so the amortized cost is bounded by the rows landed.
    """
    if (
        release.has("orders_raw")
        and "source_id" not in release.schema("orders_raw").names
    ):
        raise PipelineError(
            "orders_raw does not tell which source a row is from; land exports in a new warehouse"
        )
    orders_df = paged.explode_pages(
        paged.select_loaded_pages(
            pages_df, pagination_df, fetches_df.select(*FETCH_KEY)
        ),
        *FETCH_KEY,
    )
    path, row_counts = run_concurrently(
        release.spark,
        lambda: save_snapshot(release, orders_df),
        lambda: _replace_landed_fetches(release, fetches_df),
    )
    snapshot_df = read_snapshot(release.spark, path, orders_df.schema)
    if row_counts["withdrawn"] >= row_counts["current"] > 0:
        release.replace(
            "orders_raw", snapshot_df.unionByName(release.read("orders_raw"))
        )
        row_counts["withdrawn"] = 0
    else:
        release.append("orders_raw", snapshot_df)
    release.notes[_ROW_COUNTS] = row_counts


def save_snapshot(release: Release, df: DataFrame) -> str:
    """Write a JSON snapshot, even if empty, and return its path. `notes["snapshot"]` records the latest path."""
    path = release.notes["snapshot"] = release.new_folder("order_snapshots")
    write_snapshot(df, path)
    return path


def restore_snapshot(release: Release, path: str) -> bool:
    """Overwrite `orders_raw` from a snapshot. If the snapshot is empty, leave the table unchanged and return False."""
    snapshot_df = read_snapshot(release.spark, path)
    if snapshot_df.isEmpty():
        logger.warning("the snapshot %s holds no rows; orders_raw stays as it is", path)
        return False
    release.replace("orders_raw", snapshot_df)
    return True


def _replace_landed_fetches(release: Release, fetches_df: DataFrame) -> dict[str, int]:
    """Record the fetches as landed, soft-delete the rows they supersede, and return the raw table's new row counts."""
    row_counts = release.notes.get(_ROW_COUNTS, {"current": 0, "withdrawn": 0})
    superseded_count = 0
    if release.has(LANDED_FETCHES.name):
        superseded_df = materialize(LANDED_FETCHES.read_keys(release, fetches_df))
        if superseded_count := _sum_rows_read(superseded_df):
            release.withdraw("orders_raw", superseded_df.select(*FETCH_KEY))
    count_delta = (
        _sum_rows_read(LANDED_FETCHES.append(release, fetches_df)) - superseded_count
    )
    return {
        "current": row_counts["current"] + count_delta,
        "withdrawn": row_counts["withdrawn"] + superseded_count,
    }


def _sum_rows_read(fetches_df: DataFrame) -> int:
    return fetches_df.agg(F.sum("rows_read")).first()[0] or 0
