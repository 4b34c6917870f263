"""Streaming monitors for data quality and delivery gaps in the order feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.keys import all_non_empty
from orderloom.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    seconds_between,
    to_utc_date,
)
from orderloom.jobs.updates import upsert
from orderloom.operators.cleaning import (
    is_unparseable,
    rejection_reason,
    with_typed_values,
)
from orderloom.sources.warehouse import Release
from orderloom.streaming.runner import StreamJob


def quality_monitor(
    feed: DataFrame, min_rejected: int = 3, max_rejected_share: float = 0.2
) -> StreamJob:
    """Maintain `feed_quality`: rejected row counts per UTC arrival hour, with a threshold-based `alert` flag."""
    hourly_metrics = (
        with_typed_values(feed)
        .groupBy(F.window("received_at", "1 hour").start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count(rejection_reason()).alias("rejected_rows"),
            F.count_if(is_unparseable("unit_price")).alias("unreadable_prices"),
            F.count_if(~all_non_empty("customer_id")).alias("missing_customers"),
        )
    )
    rejected_count = F.col("rejected_rows")
    should_alert = (rejected_count >= min_rejected) & (
        rejected_count / F.col("n_rows") > max_rejected_share
    )

    def apply_batch(release: Release, updates: DataFrame) -> None:
        upsert(
            release,
            "feed_quality",
            updates,
            updates.select("hour_start"),
            F.trunc(to_utc_date("hour_start"), "month"),
        )

    return StreamJob(
        "quality_monitor",
        hourly_metrics.withColumn("alert", should_alert),
        apply_batch,
        stateful=True,
        output_mode="update",
    )


def monitor_feed_gaps(feed: DataFrame, gap_threshold_hours: int = 3) -> StreamJob:
    """Maintain `feed_silences`: per-channel delivery gaps above the threshold. An ongoing gap has no end time.

    No such gap fits inside a window as long as the threshold, so the only state needed is each channel's first and
    last arrival per window. Late data can still shorten or close a gap.
    """
    activity = feed.groupBy(
        "channel", F.window("received_at", f"{gap_threshold_hours} hours")
    ).agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("silent_from"),
    )

    def apply_batch(release: Release, windows: DataFrame) -> None:
        resumed_at = F.lead("first_seen").over(
            Window.partitionBy("channel").orderBy("first_seen")
        )
        latest_arrival = windows.agg(F.max("silent_from")).scalar()
        intervals = windows.withColumn("resumed_at", resumed_at).withColumn(
            "until", F.coalesce("resumed_at", latest_arrival)
        )
        gaps = intervals.where(
            micros_between("silent_from", "until")
            > gap_threshold_hours * MICROS_PER_HOUR
        )
        gap_seconds = seconds_between("silent_from", "until").alias("silent_seconds")
        release.replace(
            "feed_silences",
            gaps.select("channel", "silent_from", "resumed_at", gap_seconds),
        )

    return StreamJob(
        "feed_silence", activity, apply_batch, stateful=True, output_mode="complete"
    )
