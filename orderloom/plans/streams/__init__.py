"""Streaming jobs that incrementally process new files in the input tables.

Each job consumes all unprocessed files, stops, and returns its output table. If `every` is set to a trigger interval
such as '1 minute', it keeps running instead. Concurrent streams must each have their own `output_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from orderloom.sources.tables import read_table, stream_table
from orderloom.sources.warehouse import Snapshot, Warehouse
from orderloom.streaming import health, landing, refunds, revenue
from orderloom.streaming.runner import StreamJob


def stream_ingest_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Ingest order pages as they arrive, switching a source to a new export only once its fetch is complete."""
    job = landing.ingest_pages(stream_table(spark, input_dir, "order_pages"))
    return landing.SOURCE_STATUS.read(_run_job(job, spark, output_dir, every)).drop(
        "release"
    )


def stream_clean_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Clean the order feed incrementally, appending deduplicated valid lines and quarantining invalid rows."""
    job = landing.clean_orders(_read_feed_stream(spark, input_dir))
    return _run_job(job, spark, output_dir, every).read("feed_lines_clean")


def stream_revalued_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update country revenue from orders and rate payloads, revaluing earlier orders when new rates arrive."""
    job = revenue.revalued_revenue(
        _read_feed_stream(spark, input_dir),
        stream_table(spark, input_dir, "rate_payloads"),
    )
    return _run_job(job, spark, output_dir, every).read("live_country_revenue")


def stream_refund_matching(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    within_hours: int = 168,
    every: str | None = None,
) -> DataFrame:
    """Match refunds to their original sales, and flag refunds with no match in the `within_hours` window."""
    job = refunds.refund_matching(_read_feed_stream(spark, input_dir), within_hours)
    return refunds.REFUND_MATCHES.read(_run_job(job, spark, output_dir, every)).drop(
        "release"
    )


def stream_quality_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_rejected: int = 3,
    max_rejected_share: float = 0.2,
    every: str | None = None,
) -> DataFrame:
    """Monitor the feed's hourly data quality and alert when too many rows fail cleaning."""
    job = health.quality_monitor(
        _read_feed_stream(spark, input_dir), min_rejected, max_rejected_share
    )
    return _run_job(job, spark, output_dir, every).read("feed_quality")


def stream_feed_silence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    longer_than_hours: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Detect periods in which no orders were received from a sales channel."""
    job = health.monitor_feed_gaps(
        _read_feed_stream(spark, input_dir), longer_than_hours
    )
    return _run_job(job, spark, output_dir, every).read("feed_silences")


def _read_feed_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    return stream_table(spark, input_dir, "order_feed")


def _run_job(
    job: StreamJob, spark: SparkSession, output_dir: str | None, every: str | None
) -> Snapshot:
    warehouse = Warehouse(spark, output_dir)
    job.run(warehouse, every)
    return warehouse.latest()
