"""The live change feed. Each row is a full version of an order line (order_id, sku); the last received is current."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import COMPLETED, REFUNDED
from orderloom.functions.keys import all_non_empty
from orderloom.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    seconds_between,
    to_utc_ntz,
)
from orderloom.operators.cleaning import (
    select_typed_lines,
    valid_lines,
    with_line_total,
    with_typed_values,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import ordered_groups
from orderloom.operators.totals import completed_lines
from orderloom.schemas import CLEAN_COLUMNS, LINE_KEY

ARRIVAL_ORDER = ("received_at", "feed_id")


def keyed_rows(feed: DataFrame) -> DataFrame:
    """Return the rows whose line key columns are all non-empty."""
    return feed.where(all_non_empty(*LINE_KEY))


def filter_missing_key_rows(feed: DataFrame) -> DataFrame:
    return feed.where(~all_non_empty(*LINE_KEY))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each line. Unlike a window, an aggregate reduces hot keys before the shuffle."""
    payload = F.struct(
        *(column for column in versions.columns if column not in LINE_KEY)
    )
    latest = versions.groupBy(*LINE_KEY).agg(
        F.max_by(payload, F.struct(*ARRIVAL_ORDER)).alias("latest")
    )
    return latest.select(*LINE_KEY, "latest.*")


def get_lines_to_upsert(latest: DataFrame) -> DataFrame:
    """Return the clean lines to upsert from `latest_versions`, excluding invalid versions such as voided lines."""
    return with_line_total(valid_lines(latest))


def merge_lines(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the materialized `latest` into the clean lines and record each `origin`, which later merges preserve."""
    unchanged = lookup_join(clean, latest.select(*LINE_KEY), LINE_KEY, "left_anti")
    upserts = get_lines_to_upsert(latest).withColumn("origin", F.lit("feed"))
    origin = "origin" if "origin" in clean.columns else "'stored' AS origin"
    return unchanged.selectExpr(*CLEAN_COLUMNS, origin).unionByName(upserts)


def line_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each line's customer, status, quantity and price."""
    tracked_columns = ("customer_id", "status", "qty", "unit_price")
    states = select_typed_lines(
        with_typed_values(keyed_rows(feed)), *ARRIVAL_ORDER
    ).select(*LINE_KEY, *ARRIVAL_ORDER, F.struct(*tracked_columns).alias("state"))
    versions = (
        ordered_groups(states, LINE_KEY, ARRIVAL_ORDER)
        .with_previous(previous_state=F.col("state"))
        .where("state IS DISTINCT FROM previous_state")
        .with_sums_before(earlier_versions=F.lit(1))
        .with_next(valid_to=F.col("received_at"))
    )
    return versions.rows.selectExpr(
        *LINE_KEY,
        "int(earlier_versions + 1) AS version",
        "state.*",
        "received_at AS valid_from",
        "valid_to",
    )


def is_late_arrival(hours: int) -> Column:
    """Return whether a typed feed row arrived more than `hours` after its order time, interpreted as UTC."""
    return to_utc_ntz("received_at") > F.expr(f"order_ts + INTERVAL '1' HOUR * {hours}")


def arrival_delays(
    feed: DataFrame, threshold_hours: Sequence[int] = (1, 6, 24, 48, 168, 720)
) -> DataFrame:
    """Count on-time and late valid sales, including re-sent ones, per channel and lateness threshold."""
    late_counts = (
        F.struct(F.lit(hours), F.count_if(is_late_arrival(hours)))
        for hours in threshold_hours
    )
    sales = completed_lines(valid_lines(feed, "received_at"))
    channel_counts = sales.groupBy("channel").agg(
        F.count("*").alias("n_rows"), F.array(*late_counts).alias("late")
    )
    return channel_counts.selectExpr(
        "channel", "n_rows", "inline(late) AS (within_hours, late_rows)"
    ).selectExpr(
        "channel",
        "within_hours",
        "n_rows - late_rows AS arrived_rows",
        "late_rows",
        "late_rows / n_rows AS late_share",
    )


def sales_and_refunds(feed: DataFrame) -> DataFrame:
    """Return the keyed sale and refund events, valid or not, with only the columns needed for matching."""
    events = keyed_rows(feed).where(F.col("status").isin(COMPLETED, REFUNDED))
    return events.selectExpr(
        *LINE_KEY, *ARRIVAL_ORDER, f"status = '{REFUNDED}' AS is_refund"
    )


def match_refunds(events: DataFrame, within_hours: int = 168) -> DataFrame:
    """Match each refund in `sales_and_refunds` to its line's latest sale received at most `within_hours` earlier.

    Sales and refunds are sorted together, sales first on equal timestamps, so each refund matches at most one sale.
    """
    timeline = ordered_groups(
        events, LINE_KEY, ["received_at", "is_refund", "feed_id"]
    ).with_previous(sale=F.when(~F.col("is_refund"), F.struct(*ARRIVAL_ORDER)))
    within_window = (
        micros_between("sale.received_at", "received_at")
        <= within_hours * MICROS_PER_HOUR
    )
    return timeline.rows.where("is_refund").select(
        F.col("feed_id").alias("refund_feed_id"),
        *LINE_KEY,
        F.col("received_at").alias("refunded_at"),
        F.when(within_window, F.col("sale.feed_id")).alias("sale_feed_id"),
        F.when(within_window, seconds_between("sale.received_at", "received_at")).alias(
            "delay_seconds"
        ),
    )
