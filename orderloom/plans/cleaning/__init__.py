"""Plans for cleaning the raw orders and auditing every dropped row."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.clean import build_clean_table, load_batches_strictly
from orderloom.operators import cleaning
from orderloom.plans.inputs import read_clean
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse


def clean_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Cast, deduplicate, validate and publish the order lines. With `strict`, any cast failure aborts the build."""
    with Warehouse(spark, output_dir).release() as release:
        return build_clean_table(
            release, read_table(spark, input_dir, "orders_raw", spread=True), strict
        )


def rejected_order_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that fail a cleaning rule in `orders_rejected`, with the rejection reason."""
    with Warehouse(spark, output_dir).release() as release:
        return release.replace(
            "orders_rejected",
            cleaning.rejected_lines(read_table(spark, input_dir, "orders_raw")),
        )


def strict_batch_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed by batch, rejecting any batch with a cast failure, and return the validation results."""
    with Warehouse(spark, output_dir).release() as release:
        load_batches_strictly(
            release, read_table(spark, input_dir, "order_feed", spread=True)
        )
    return release.read("batch_verdicts")


def parse_order_timestamps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the parsed value of each distinct raw order timestamp, including parse failures."""
    return cleaning.profile_timestamp_formats(
        read_table(spark, input_dir, "orders_raw")
    )


def clean_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the input, retained and dropped rows, and the retained rows that get special handling in the totals."""
    return cleaning.cleaning_audit(
        read_table(spark, input_dir, "orders_raw"), read_clean(spark, input_dir)
    )


def cleaning_rule_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each combination of failed cleaning rules, to explain why per-rule counts exceed the dropped row count."""
    return cleaning.count_rule_overlap(
        read_table(spark, input_dir, "orders_raw", spread=True)
    )
