"""Apply the live change feed to the stored order lines and their derived tables.

Corrections can affect lines of any age, so no partitioning scheme would avoid rewriting most of the clean table.
Feed versions are therefore stored in a separate table and merged on read by `read_current_lines`.
`merge_pending_versions` compacts them into the clean table and can be run as infrequently as desired.

Derived tables are updated incrementally. A single scan of the clean table finds the superseded lines, which are
subtracted from the stored unrounded sums, while the incoming lines are added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import month_start
from orderloom.jobs import totals
from orderloom.jobs.clean import (
    CUSTOMER_SUMS,
    DAILY_SUMS,
    MERGED_VERSIONS,
    PENDING_VERSIONS,
    read_current_lines,
)
from orderloom.jobs.totals import CUSTOMER_TABLE, DAILY_TABLE
from orderloom.operators import changes
from orderloom.operators.conversion import convert_to_eur
from orderloom.operators.feed import (
    ARRIVAL_ORDER,
    get_lines_to_upsert,
    keyed_rows,
    filter_missing_key_rows,
    latest_versions,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.tallies import add_up, signed
from orderloom.operators.totals import completed_lines
from orderloom.schemas import LINE_KEY
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Release, collect_partition_values

_SALE_COLUMNS = (
    "customer_id",
    "order_ts",
    "status",
    "country",
    "currency",
    "fx_reference_date",
    "line_total",
)


def apply_feed(release: Release, feed_df: DataFrame) -> None:
    """Apply the feed's line versions and quarantine rows with a missing key in `keyless_feed_rows`.

    The customer and daily tables, if they exist, are updated in the same release using its `fx_rates`, with changes
    recorded in `customer_spend_changes` and `daily_revenue_changes`. A version that is not newer than a previously
    applied one is ignored, whether that one is still pending or already merged.
    """
    totals.align_sums_with_rates(release)
    pending_df = (
        release.read(PENDING_VERSIONS) if release.has(PENDING_VERSIONS) else None
    )
    applied_df, _ = run_concurrently(
        release.spark,
        lambda: _upsert_pending_versions(release, keyed_rows(feed_df)),
        lambda: _quarantine_rows(release, filter_missing_key_rows(feed_df)),
    )
    if not release.has(CUSTOMER_TABLE) and not release.has(DAILY_TABLE):
        return
    deltas_df = _compute_sales_deltas(
        release.read("orders_clean"), pending_df, applied_df
    )
    eur_deltas_df = materialize(convert_to_eur(deltas_df, release.read("fx_rates")))
    if release.has(CUSTOMER_TABLE):
        _update_customer_totals(
            release, materialize(totals.customer_sums(eur_deltas_df, "sign"))
        )
    if release.has(DAILY_TABLE):
        _restate_daily_revenue(
            release, materialize(totals.daily_sums(eur_deltas_df, "sign"))
        )


def merge_pending_versions(release: Release) -> None:
    """Compact pending versions into `orders_clean` and record the arrival order of each, including tombstones."""
    release.replace("orders_clean", read_current_lines(release))
    if release.has(PENDING_VERSIONS):
        release.append(
            MERGED_VERSIONS,
            release.read(PENDING_VERSIONS).select(*LINE_KEY, *ARRIVAL_ORDER),
        )
        release.drop(PENDING_VERSIONS)


def _upsert_pending_versions(release: Release, versions_df: DataFrame) -> DataFrame:
    """Upsert each line's latest version into the pending table if newer than any seen. Return the upserted rows."""
    history_dfs = [
        release.read(table)
        for table in (PENDING_VERSIONS, MERGED_VERSIONS)
        if release.has(table)
    ]
    if not history_dfs:
        return release.replace(PENDING_VERSIONS, latest_versions(versions_df))
    new_df = materialize(latest_versions(versions_df))
    arrival_order = F.struct(*ARRIVAL_ORDER)
    for history_df in history_dfs:
        last_arrival_df = (
            _filter_by_version_keys(new_df, history_df)
            .groupBy(*LINE_KEY)
            .agg(F.max(arrival_order).alias("since"))
        )
        joined_df = new_df.join(last_arrival_df, list(LINE_KEY), "left")
        new_df = materialize(
            joined_df.where(
                F.col("since").isNull() | (arrival_order > F.col("since"))
            ).drop("since")
        )
    combined_df = (
        new_df.unionByName(release.read(PENDING_VERSIONS))
        if release.has(PENDING_VERSIONS)
        else new_df
    )
    release.replace(PENDING_VERSIONS, latest_versions(combined_df))
    return new_df


def _quarantine_rows(release: Release, df: DataFrame) -> None:
    if release.has("keyless_feed_rows"):
        df = df.join(release.read("keyless_feed_rows"), "feed_id", "left_anti")
    release.append("keyless_feed_rows", df)


def _compute_sales_deltas(
    clean_df: DataFrame, pending_df: DataFrame | None, versions_df: DataFrame
) -> DataFrame:
    """Return incoming sales with `sign` 1 and the superseded pending or stored sales with `sign` -1."""

    def select_sales(df: DataFrame) -> DataFrame:
        return completed_lines(df).select(*LINE_KEY, *_SALE_COLUMNS)

    if pending_df is None:
        return signed(
            select_sales(get_lines_to_upsert(versions_df)),
            _filter_by_version_keys(versions_df, select_sales(clean_df)),
        )
    non_pending_keys = materialize(
        versions_df.select(*LINE_KEY).join(pending_df, list(LINE_KEY), "left_anti")
    )
    superseded_df = _filter_by_version_keys(
        versions_df, select_sales(get_lines_to_upsert(pending_df))
    )
    return signed(
        select_sales(get_lines_to_upsert(versions_df)),
        _filter_by_version_keys(non_pending_keys, select_sales(clean_df)).unionByName(
            superseded_df
        ),
    )


def _filter_by_version_keys(versions_df: DataFrame, df: DataFrame) -> DataFrame:
    return lookup_join(df, versions_df.select(*LINE_KEY), LINE_KEY, "left_semi")


def _update_customer_totals(release: Release, deltas_df: DataFrame) -> None:
    join_key, sums_df, spend_df = (
        ["customer_id"],
        release.read(CUSTOMER_SUMS),
        release.read(CUSTOMER_TABLE),
    )
    affected_ids = deltas_df.select(*join_key)
    updated_df = materialize(
        add_up(
            lookup_join(sums_df, affected_ids, join_key, "left_semi").unionByName(
                deltas_df
            ),
            join_key,
        )
    )
    changes_df = changes.spend_changes(
        lookup_join(spend_df, affected_ids, join_key, "left_semi"),
        totals.spend_from_sums(updated_df),
    )
    sums_df, _ = run_concurrently(
        release.spark,
        lambda: release.replace(
            CUSTOMER_SUMS,
            lookup_join(sums_df, affected_ids, join_key, "left_anti").unionByName(
                updated_df
            ),
        ),
        lambda: release.replace("customer_spend_changes", changes_df),
    )
    release.replace(CUSTOMER_TABLE, totals.spend_from_sums(sums_df))


def _restate_daily_revenue(release: Release, deltas_df: DataFrame) -> None:
    month = month_start("day")
    affected_months = collect_partition_values(deltas_df, month)
    sums_df = materialize(
        add_up(
            release.read(DAILY_SUMS, affected_months).unionByName(deltas_df),
            ["day", "country"],
        )
    )
    release.replace_parts(DAILY_SUMS, sums_df, month, affected_months)
    restated_df = totals.daily_revenue_from_sums(sums_df)
    changes_df = changes.daily_revenue_changes(
        release.read(DAILY_TABLE, affected_months), restated_df
    )
    if changed_months := collect_partition_values(
        release.replace("daily_revenue_changes", changes_df), month
    ):
        release.replace_parts(
            DAILY_TABLE,
            restated_df.where(month.cast("string").isin(changed_months)),
            month,
            changed_months,
        )
