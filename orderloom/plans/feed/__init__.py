"""Batch plans for updating stored tables from the live feed."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.clean import read_current_lines
from orderloom.jobs.feed import apply_feed, merge_pending_versions
from orderloom.operators.bridge import revenue_bridge
from orderloom.operators.feed import (
    arrival_delays,
    keyed_rows,
    latest_versions,
    line_history,
)
from orderloom.plans.inputs import read_clean, open_seeded_warehouse
from orderloom.sources.payloads import latest_valid_rates
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import read_table


def merge_order_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, corrected, refunded and voided lines from the feed into the clean table, and return the result."""
    with open_seeded_warehouse(
        spark, input_dir, output_dir, "orders_clean"
    ).release() as release:
        apply_feed(release, read_table(spark, input_dir, "order_feed"))
        merge_pending_versions(release)
    return release.read("orders_clean")


def revenue_change_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each country's revenue change to the latest rates and the feed's added, removed and corrected lines."""
    updates = materialize(
        latest_versions(keyed_rows(read_table(spark, input_dir, "order_feed")))
    )
    new_rates = materialize(
        latest_valid_rates(read_table(spark, input_dir, "rate_payloads"))
    )
    return revenue_bridge(
        read_clean(spark, input_dir),
        updates,
        read_table(spark, input_dir, "fx_rates"),
        new_rates,
    )


def order_line_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return an auditable change history of each feed line's customer, status, quantity and price."""
    return line_history(read_table(spark, input_dir, "order_feed"))


def feed_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count late-arriving sales per channel at each lateness threshold, to help choose one for hourly revenue."""
    return arrival_delays(read_table(spark, input_dir, "order_feed"))
