"""Build the clean orders table."""

import logging

from pyspark.sql import DataFrame

from orderloom.operators import cleaning
from orderloom.operators.feed import merge_lines
from orderloom.operators.joins import lookup_join
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Release, Snapshot

logger = logging.getLogger(__name__)

# State tables maintained by the feed jobs: versions not yet merged into the clean table, the arrival order of merged
# versions, and the unrounded sums backing the customer and daily tables.
PENDING_VERSIONS = "pending_line_versions"
MERGED_VERSIONS = "merged_line_versions"
CUSTOMER_SUMS = "customer_spend_sums"
DAILY_SUMS = "daily_revenue_sums"


def read_current_lines(snapshot: Snapshot) -> DataFrame:
    """Return the current order lines: `orders_clean` with any pending feed versions merged on read."""
    clean_df = snapshot.read("orders_clean")
    return (
        merge_lines(clean_df, snapshot.read(PENDING_VERSIONS))
        if snapshot.has(PENDING_VERSIONS)
        else clean_df
    )


def build_clean_table(
    release: Release, raw_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite `orders_clean`, report kept and dropped row counts, and return the stored table.

    With `strict`, an unparseable value raises `UnparseableValueError` instead of becoming null. Feed state is
    reset, so any feeds applied to the previous table must be reapplied.
    """
    if strict:
        cleaning.require_parseable(raw_df)
    clean_df = release.replace("orders_clean", cleaning.clean_lines(raw_df))
    for table in (PENDING_VERSIONS, MERGED_VERSIONS, CUSTOMER_SUMS, DAILY_SUMS):
        release.drop(table)
    release.report(
        "orders_clean", **cleaning.cleaning_audit(raw_df, clean_df).first().asDict()
    )
    return clean_df


def load_batches_strictly(release: Release, feed_df: DataFrame) -> None:
    """Load each batch in full, or reject the entire batch if it contains an unparseable value.

    Lines from accepted batches go to `batch_lines`, unparseable values to `batch_bad_values`, and all validation
    results to `batch_verdicts`. Previously accepted batches are skipped; previously rejected ones are revalidated.
    """
    if release.has("batch_verdicts"):
        loaded_batch_ids = (
            release.read("batch_verdicts").where("accepted").select("batch_id")
        )
        feed_df = lookup_join(feed_df, loaded_batch_ids, ["batch_id"], "left_anti")
    validation_df = materialize(cleaning.batch_verdicts(feed_df))
    flagged_df = lookup_join(
        feed_df, validation_df.select("batch_id", "accepted"), ["batch_id"], "inner"
    )

    def upsert_batches(table: str, df: DataFrame) -> None:
        if release.has(table):
            unchanged_df = lookup_join(
                release.read(table),
                validation_df.select("batch_id"),
                ["batch_id"],
                "left_anti",
            )
            df = df.unionByName(unchanged_df)
        release.replace(table, df)

    bad_values_df = cleaning.find_unparseable_values(
        flagged_df.where("NOT accepted"), "batch_id", "feed_id"
    )
    *_, rejected_count = run_concurrently(
        release.spark,
        lambda: release.append(
            "batch_lines",
            cleaning.clean_lines(flagged_df.where("accepted"), "batch_id"),
        ),
        lambda: upsert_batches("batch_bad_values", bad_values_df),
        lambda: upsert_batches("batch_verdicts", validation_df),
        validation_df.where("NOT accepted").count,
    )
    if rejected_count:
        logger.warning("%d batches were refused; see batch_bad_values", rejected_count)
