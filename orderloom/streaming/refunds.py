"""Match refunds to their original sales, regardless of which is stored first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.feed import match_refunds, sales_and_refunds
from orderloom.schemas import LINE_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Release
from orderloom.streaming.runner import StreamJob
from orderloom.streaming.tables import StreamTable, upserted_table

REFUND_MATCHES = upserted_table("refund_matches", "refund_feed_id")

_EVENTS = StreamTable("sales_and_refunds", LINE_KEY)


def refund_matching(feed: DataFrame, within_hours: int = 168) -> StreamJob:
    """Maintain `REFUND_MATCHES`. A refund is written immediately and updated if its sale is stored later.

    Each micro-batch recomputes matches only for the order lines it contains.
    """

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        new_events = _EVENTS.append(release, batch_df)
        matches = match_refunds(
            materialize(_EVENTS.read_keys(release, new_events)), within_hours
        )
        REFUND_MATCHES.append(
            release, matches.withColumn("release", F.lit(release.number))
        )

    return StreamJob(
        "refund_matching",
        sales_and_refunds(feed),
        apply_batch,
        [_EVENTS, REFUND_MATCHES],
    )
