"""Plans for warehouse maintenance and for transferring data to and from external systems.

Credentials are read from the Spark session config. They can be set in a properties file, and Spark redacts them in
its logs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import utc_today
from orderloom.jobs import database as database_jobs
from orderloom.jobs import ingest, refresh
from orderloom.jobs.rates import fetch_payload
from orderloom.jobs.run_log import RUN_LOG
from orderloom.jobs.totals import stacked_totals
from orderloom.plans.inputs import read_clean, open_seeded_warehouse
from orderloom.sources.database import Database
from orderloom.sources.endpoint import PAGE_SIZE, HttpTransport, fetch_pages, http_get
from orderloom.sources.provider import HttpProvider
from orderloom.sources.warehouse import Warehouse

HEADER_SETTINGS = "spark.orderloom.secret.header."
RATE_HEADER_SETTINGS = "spark.orderloom.secret.rateHeader."
JDBC_SETTINGS = "spark.orderloom.secret.jdbc."


def ingest_endpoint(
    spark: SparkSession,
    url: str,
    output_dir: str,
    *,
    source_id: int = 0,
    page_size: int = PAGE_SIZE,
    readers: int = 8
) -> DataFrame:
    """Fetch a range-paginated HTTP export with parallel readers and ingest it as the raw orders of `source_id`."""
    transport = HttpTransport(url, _get_settings_by_prefix(spark, HEADER_SETTINGS))
    with Warehouse(spark, output_dir).release() as release:
        ingest.ingest(
            release, fetch_pages(spark, transport, source_id, page_size, readers)
        )
    return release.read("fetch_outcomes")


def fetch_rate_payload(spark: SparkSession, url: str, warehouse_dir: str) -> DataFrame:
    """Request rates for the dates that the orders need, and store the provider's payload for the next refresh.

    The `{start}` and `{end}` URL placeholders are the first and last date. The range never extends past the current
    UTC date.
    """

    def request_rates(start: date, end: date) -> tuple[int, str]:
        return http_get(
            url.format(start=start, end=end),
            _get_settings_by_prefix(spark, RATE_HEADER_SETTINGS),
        )

    with Warehouse(spark, warehouse_dir).release() as release:
        return fetch_payload(
            release, read_clean(spark, warehouse_dir), request_rates, utc_today()
        )


def fetch_and_refresh(
    spark: SparkSession,
    url: str,
    input_dir: str,
    output_dir: str,
    *,
    today: date | None = None
) -> DataFrame:
    """Fetch the rates that the orders need, rebuild both totals and log the run. A provider outage fails the run.

    The `{currency}`, `{start}` and `{end}` URL placeholders are filled with each currency and its first and last date.
    """
    warehouse = open_seeded_warehouse(
        spark, input_dir, output_dir, "orders_clean", RUN_LOG
    )
    refresh.fetch_and_refresh(
        warehouse,
        HttpProvider(url, _get_settings_by_prefix(spark, RATE_HEADER_SETTINGS)),
        today,
    )
    return stacked_totals(warehouse.latest())


def restore_snapshot(spark: SparkSession, snapshot: str, output_dir: str) -> None:
    """Replace the raw orders with a snapshot: a directory of JSON Lines files, or a single JSON array file."""
    with Warehouse(spark, output_dir).release() as release:
        ingest.restore_snapshot(release, snapshot)


def publish_to_database(
    spark: SparkSession, jdbc_url: str, split_by: str, *, connections: int = 8
) -> dict[str, int]:
    """Read the raw orders and rates from a database, and replace its clean, rate and total tables.

    `split_by` is an integer column or expression over `orders_raw`, such as `hashtext(order_id)` in PostgreSQL, used
    to partition the JDBC read across connections.
    """
    return database_jobs.rebuild_in_database(
        _build_database(spark, jdbc_url, connections), split_by
    )


def import_from_database(
    spark: SparkSession,
    jdbc_url: str,
    split_by: str,
    output_dir: str,
    *,
    connections: int = 8
) -> None:
    """Import a database's raw orders and rates into a warehouse so that any report can run on them."""
    with Warehouse(spark, output_dir).release() as release:
        database_jobs.import_tables(
            release, _build_database(spark, jdbc_url, connections), split_by
        )


def export_to_database(
    spark: SparkSession, warehouse_dir: str, jdbc_url: str, *, connections: int = 8
) -> dict[str, int]:
    """Replace a database's clean, rate and total tables with those of a warehouse."""
    snapshot = Warehouse(spark, warehouse_dir).latest()
    return database_jobs.export_tables(
        snapshot, _build_database(spark, jdbc_url, connections)
    )


def unused_folders(spark: SparkSession, warehouse_dir: str) -> str:
    """List the table folders that the latest release no longer references, for cleanup by a retention policy."""
    return "\n".join(Warehouse(spark, warehouse_dir).latest().unused_folders())


def _build_database(spark: SparkSession, jdbc_url: str, connections: int) -> Database:
    return Database(
        spark, jdbc_url, _get_settings_by_prefix(spark, JDBC_SETTINGS), connections
    )


def _get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
