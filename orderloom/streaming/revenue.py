"""Incremental EUR revenue aggregations over the live order feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import COMPLETED, REVENUE_CATEGORIES, REVENUE_THRESHOLD
from orderloom.functions.money import exceeds_threshold
from orderloom.functions.times import hour_start
from orderloom.jobs.rates import select_latest_valid_payload, extract_payload_rates
from orderloom.operators.cleaning import (
    is_valid,
    select_typed_lines,
    valid_lines,
    with_line_total,
    with_typed_values,
)
from orderloom.operators.conversion import convert_to_eur
from orderloom.operators.feed import (
    ARRIVAL_ORDER,
    is_late_arrival,
    keyed_rows,
    latest_versions,
)
from orderloom.operators.tallies import add_up, known_amount, published_amount, tally
from orderloom.operators.totals import completed_lines
from orderloom.schemas import LINE_KEY, ORDER_COLUMNS, TABLES
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize, ensure_materialized
from orderloom.sources.tables import empty_table
from orderloom.sources.warehouse import Release
from orderloom.streaming.runner import StreamJob
from orderloom.streaming.tables import StreamTable, tally_table

_IS_SALE_EXPR = f"valid AND status = '{COMPLETED}'"
_HOURLY_KEY = ("hour_start", "country")
_POSITION_KEY = ("country", "currency", "fx_reference_date")

CUSTOMER_SPEND = tally_table("live_customer_spend", ["customer_id"])
HOURLY_REVENUE = tally_table("hourly_revenue", _HOURLY_KEY)
LATE_SALES = StreamTable("late_sales")


def _aggregate_positions(positions: DataFrame) -> DataFrame:
    line_total = F.sum("line_total").cast("decimal(24,4)").alias("line_total")
    return positions.groupBy(*_POSITION_KEY).agg(
        F.sum("lines").alias("lines"), line_total
    )


_POSITIONS = StreamTable("live_positions", fold=_aggregate_positions)
_SPEND_VERSIONS = StreamTable("live_spend_versions", LINE_KEY, latest_versions)
_POSITION_VERSIONS = StreamTable("live_position_versions", LINE_KEY, latest_versions)


def customer_spend(feed: DataFrame, rates: DataFrame) -> StreamJob:
    """Maintain `CUSTOMER_SPEND`, retracting lines that are later refunded, voided or reassigned."""

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        spend = F.expr(
            f"CASE WHEN {_IS_SALE_EXPR} AND customer_id IS NOT NULL THEN struct(customer_id, amount_eur) END"
        )
        deltas = _contribution_deltas(
            release,
            _SPEND_VERSIONS,
            convert_to_eur(_typed_versions(batch_df), rates),
            spend,
        )
        CUSTOMER_SPEND.append(release, tally(deltas, ["customer_id"]))

    return StreamJob(
        "customer_spend", feed, apply_batch, [_SPEND_VERSIONS, CUSTOMER_SPEND]
    )


def hourly_revenue(
    feed: DataFrame, rates: DataFrame, late_after_hours: int = 48
) -> StreamJob:
    """Maintain `HOURLY_REVENUE` per order hour and country, routing late-arriving sales to `LATE_SALES`.

    Lateness depends on a sale's own arrival time, not on a watermark. Each hour is written as soon as it has a line,
    so no window is left pending when the stream ends. Re-sent rows are deduplicated using Spark's state store.
    """
    sales = completed_lines(valid_lines(feed, *ARRIVAL_ORDER)).withColumn(
        "late", is_late_arrival(late_after_hours)
    )
    on_time_sales = sales.where("NOT late").select(*ORDER_COLUMNS, "late").distinct()

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        sales_eur = convert_to_eur(with_line_total(batch_df.where("NOT late")), rates)
        hourly_totals = tally(
            sales_eur.withColumn("hour_start", hour_start("order_ts")),
            _HOURLY_KEY,
            sign="1",
        )
        run_concurrently(
            release.spark,
            lambda: HOURLY_REVENUE.append(release, hourly_totals),
            lambda: LATE_SALES.append(release, batch_df.where("late").drop("late")),
        )

    stream = on_time_sales.unionByName(sales.where("late"), allowMissingColumns=True)
    return StreamJob(
        "hourly_revenue",
        stream,
        apply_batch,
        [HOURLY_REVENUE, LATE_SALES],
        stateful=True,
    )


def revalued_revenue(
    feed: DataFrame,
    payloads: DataFrame,
    categories: Sequence[str] = REVENUE_CATEGORIES,
    threshold: int = REVENUE_THRESHOLD,
) -> StreamJob:
    """Maintain `live_country_revenue` from the order and rate streams, converting all sales at the latest valid rates.

    `live_positions` aggregates sales in their original currency per country and reference date. New orders are
    converted and added to the country totals; new rates revalue the positions without reprocessing order lines.
    """

    def append_position_deltas(release: Release, orders: DataFrame) -> DataFrame:
        is_eligible = F.expr(_IS_SALE_EXPR) & F.col("category").isin(*categories)
        position = F.when(is_eligible, F.struct(*_POSITION_KEY, "line_total"))
        deltas = _contribution_deltas(
            release, _POSITION_VERSIONS, _typed_versions(orders), position
        )
        position_deltas = deltas.selectExpr(
            *_POSITION_KEY, "sign AS lines", "sign * line_total AS line_total"
        )
        return _POSITIONS.append(release, _aggregate_positions(position_deltas))

    def update_rates(release: Release, responses: DataFrame) -> bool:
        responses = materialize(responses)
        latest_payload = select_latest_valid_payload(release, responses)
        if latest_payload and list(latest_payload) > release.notes.get(
            "live_rates_payload", []
        ):
            release.notes["live_rates_payload"] = list(latest_payload)
            release.replace(
                "live_rates",
                extract_payload_rates(responses, latest_payload.payload_id),
            )
        elif not release.has("live_rates"):
            release.replace(
                "live_rates", empty_table(release.spark, TABLES["fx_rates"])
            )
        else:
            return False
        return True

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        position_deltas, has_new_rates = run_concurrently(
            release.spark,
            lambda: append_position_deltas(
                release, batch_df.where("feed_id IS NOT NULL").select(*feed.columns)
            ),
            lambda: update_rates(
                release,
                batch_df.where("payload_id IS NOT NULL").select(*payloads.columns),
            ),
        )
        positions_eur = convert_to_eur(
            _POSITIONS.read(release) if has_new_rates else position_deltas,
            release.read("live_rates"),
        )
        partial_totals = positions_eur.selectExpr(
            "country",
            "lines",
            "if(amount_eur IS NULL, 0, lines) AS lines_with_amount",
            "amount_eur AS amount",
        )
        if not has_new_rates:
            partial_totals = partial_totals.unionByName(
                release.read("live_country_sums")
            )
        country_revenue = release.replace(
            "live_country_sums", add_up(partial_totals, ["country"])
        ).select(
            "country",
            published_amount().alias("total_revenue_eur"),
            exceeds_threshold(known_amount(), threshold).alias("above_threshold"),
        )
        release.replace("live_country_revenue", country_revenue)

    stream = feed.unionByName(payloads, allowMissingColumns=True)
    return StreamJob(
        "revalued_revenue", stream, apply_batch, [_POSITION_VERSIONS, _POSITIONS]
    )


def _typed_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each line in `feed`, with typed columns, `line_total` and a `valid` flag."""
    validated_df = with_typed_values(latest_versions(keyed_rows(feed))).withColumn(
        "valid", is_valid()
    )
    return with_line_total(select_typed_lines(validated_df, *ARRIVAL_ORDER, "valid"))


def _contribution_deltas(
    release: Release,
    state_table: StreamTable,
    latest_df: DataFrame,
    contribution: Column,
) -> DataFrame:
    """Return the deltas from `latest_df`: new `contribution` fields with `sign` 1, and superseded ones with -1.

    `contribution` is a struct, or null for a version that contributes nothing. Applied versions are appended to
    `state_table`. A version older than the current one is ignored.
    """
    incoming = materialize(
        latest_df.select(*LINE_KEY, *ARRIVAL_ORDER, contribution.alias("contribution"))
    )
    current = (
        state_table.read_keys(release, incoming)
        if release.has(state_table.name)
        else incoming.limit(0)
    ).select(
        *LINE_KEY,
        F.struct(*ARRIVAL_ORDER).alias("since"),
        F.col("contribution").alias("displaced"),
    )
    is_newer = F.col("since").isNull() | (F.struct(*ARRIVAL_ORDER) > F.col("since"))
    updates = ensure_materialized(
        incoming.join(current, list(LINE_KEY), "left").where(is_newer)
    )
    state_table.append(release, updates.select(*incoming.columns))
    deltas = updates.selectExpr(
        "stack(2, contribution, 1, displaced, -1) AS (contribution, sign)"
    )
    return deltas.where("contribution IS NOT NULL").select("contribution.*", "sign")
