"""Plans for ingesting orders from paginated exports and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import ingest
from orderloom.operators import exports
from orderloom.operators.grouping import COPIES, count_copies
from orderloom.schemas import ORDER_COLUMNS, RAW_ORDERS
from orderloom.sources import pages
from orderloom.sources.tables import empty_table, read_table
from orderloom.sources.warehouse import Warehouse


def ingest_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each source's latest complete export as strings. Empty or failed fetches leave existing rows unchanged."""
    with Warehouse(spark, output_dir).release() as release:
        ingest.ingest(release, read_table(spark, input_dir, "order_pages", spread=True))
    return release.read("orders_raw")


def fetch_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each fetch loaded, was empty or failed, and whether a short page ended pagination early."""
    summaries = pages.summarise_pages(
        read_table(spark, input_dir, "order_pages", spread=True)
    )
    return pages.fetch_outcomes(pages.trace_pagination(summaries))


def snapshot_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the raw orders as a JSON snapshot, restore the raw table from it, and count the occurrences of each row."""
    with Warehouse(spark, output_dir).release() as release:
        path = ingest.save_snapshot(release, read_table(spark, input_dir, "orders_raw"))
        has_rows = ingest.restore_snapshot(release, path)
    restored = (
        release.read("orders_raw") if has_rows else empty_table(spark, RAW_ORDERS)
    )
    return count_copies(restored.select(*ORDER_COLUMNS)).withColumnRenamed(
        COPIES, "copies"
    )


def snapshot_diff(
    spark: SparkSession, input_dir: str, *, min_ratio: float = 0.5
) -> DataFrame:
    """Diff each loaded export against its source's previous export to detect changes and truncated loads."""
    return exports.snapshot_changes(
        read_table(spark, input_dir, "order_pages", spread=True), min_ratio
    )


def page_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the keys and JSON types observed in the exports, including those not in the declared schema."""
    return exports.profile_json_keys(
        read_table(spark, input_dir, "order_pages", spread=True)
    )
