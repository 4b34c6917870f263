"""Streaming ingestion and cleaning of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.ingest import LANDED_FETCHES, select_fetches_to_land, land_fetches
from orderloom.operators.cleaning import clean_lines, rejected_lines
from orderloom.schemas import FETCH_KEY
from orderloom.session import run_concurrently
from orderloom.sources.pages import fetch_outcomes, summarise_pages, trace_pagination
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Release
from orderloom.streaming.runner import StreamJob
from orderloom.streaming.tables import StreamTable, upserted_table

SOURCE_STATUS = upserted_table("source_status", "source_id")
CLEAN_LINES = StreamTable("feed_lines_clean")
REJECTED_LINES = StreamTable("feed_lines_rejected")

_SUMMARIES = StreamTable("page_summaries", ["source_id"])
_PAGES = StreamTable("received_pages", FETCH_KEY)
_RAW_ORDERS = StreamTable("orders_raw")


def ingest_pages(pages: DataFrame) -> StreamJob:
    """Load each source's latest complete fetch into `orders_raw` and track its deliveries in `SOURCE_STATUS`.

    Pages are staged in `received_pages` until their fetch is complete. Completeness is read from `page_summaries`,
    so a body is parsed once on arrival and again only if it is landed. Landing appends to `orders_raw` and
    soft-deletes the source's previous export.
    """

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        new_summaries, _ = run_concurrently(
            release.spark,
            lambda: _SUMMARIES.append(release, materialize(summarise_pages(batch_df))),
            lambda: _PAGES.append(release, batch_df),
        )
        pagination = trace_pagination(
            materialize(_SUMMARIES.read_keys(release, new_summaries))
        )
        outcomes = materialize(fetch_outcomes(pagination))
        SOURCE_STATUS.append(
            release,
            _source_status(outcomes).withColumn("release", F.lit(release.number)),
        )
        fetches = select_fetches_to_land(release, outcomes)
        if not release.has("orders_raw") or not fetches.isEmpty():
            land_fetches(
                release, _PAGES.read_keys(release, fetches), pagination, fetches
            )

    return StreamJob(
        "ingest_pages",
        pages,
        apply_batch,
        [_SUMMARIES, _PAGES, SOURCE_STATUS, LANDED_FETCHES, _RAW_ORDERS],
    )


def clean_orders(feed: DataFrame) -> StreamJob:
    """Append deduplicated valid lines to `CLEAN_LINES` and every invalid row to `REJECTED_LINES`.

    Deduplication uses Spark's state store without a watermark, so duplicates are dropped however late they arrive.
    """
    clean_df = clean_lines(feed).select(F.struct("*").alias("clean"))
    rejected_df = rejected_lines(feed).select(F.struct("*").alias("rejected"))

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        run_concurrently(
            release.spark,
            lambda: CLEAN_LINES.append(
                release, batch_df.where("clean IS NOT NULL").select("clean.*")
            ),
            lambda: REJECTED_LINES.append(
                release, batch_df.where("rejected IS NOT NULL").select("rejected.*")
            ),
        )

    stream = clean_df.unionByName(rejected_df, allowMissingColumns=True)
    return StreamJob(
        "clean_orders",
        stream,
        apply_batch,
        [CLEAN_LINES, REJECTED_LINES],
        stateful=True,
    )


def _source_status(outcomes: DataFrame) -> DataFrame:
    loaded_filter = "FILTER (WHERE outcome = 'loaded')"
    return outcomes.groupBy("source_id").agg(
        F.expr("count(*) AS fetches"),
        F.expr(f"count(*) {loaded_filter} AS complete_fetches"),
        F.expr(f"max(fetched_at) {loaded_filter} AS published_at"),
        F.expr(f"max_by(rows_read, fetched_at) {loaded_filter} AS published_rows"),
    )
