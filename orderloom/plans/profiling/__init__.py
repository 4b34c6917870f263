"""Plans for profiling the raw orders and checking their data quality."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs.profile import profile
from orderloom.operators import profiling
from orderloom.schemas import RAW_ORDERS
from orderloom.sources.tables import read_with_merged_schema, read_table
from orderloom.sources.warehouse import Warehouse


def profile_raw_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every data-quality report on the raw orders as a `profile_*` table, and return the counts."""
    with Warehouse(spark, output_dir).release() as release:
        profile(release, _read_raw_orders(spark, input_dir))
    return release.read("profile_counts")


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each raw column: position, type, nulls, empty strings, distinct values and maximum length."""
    raw = _read_raw_orders(spark, input_dir)
    return profiling.column_profile(raw, profiling.value_summary(raw))


def stored_schema_audit(
    spark: SparkSession,
    input_dir: str,
    *,
    tables: Sequence[str] = ("orders_raw", "order_feed"),
    declared: str = RAW_ORDERS,
) -> DataFrame:
    """Compare the actual columns and types of the ingested tables with the declared schema."""
    audits = (
        profiling.schema_audit(
            read_with_merged_schema(spark, input_dir, table), declared
        ).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    )
    return reduce(DataFrame.union, audits)


def sample_raw_lines(
    spark: SparkSession, input_dir: str, *, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a small deterministic sample of raw lines."""
    return profiling.sample_rows(_read_raw_orders(spark, input_dir), size, seed)


def categorical_domains(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the values of currency, category, status, channel and country with their frequencies."""
    return profiling.value_frequencies(_read_raw_orders(spark, input_dir))


def malformed_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every quantity, price, timestamp, reference date and customer ID that does not match its expected format."""
    return profiling.malformed_values(_read_raw_orders(spark, input_dir))


def duplicate_key_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all raw rows with a duplicate (order ID, SKU) key."""
    return profiling.duplicate_key_rows(_read_raw_orders(spark, input_dir))


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find lines duplicated on their business columns, and report whether the remaining columns also match."""
    return profiling.exact_duplicates(_read_raw_orders(spark, input_dir))


def dependency_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders with multiple customers and SKUs with multiple product names."""
    return profiling.dependency_conflicts(_read_raw_orders(spark, input_dir))


def categorical_hygiene(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find currency, status, channel and country values that exact-match filters miss due to whitespace or casing."""
    return profiling.categorical_hygiene(_read_raw_orders(spark, input_dir))


def numeric_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the minimum and maximum raw price and quantity, to reveal outliers and sentinel values."""
    return profiling.numeric_ranges(
        profiling.compute_row_metrics(_read_raw_orders(spark, input_dir))
    )


def price_outliers(
    spark: SparkSession, input_dir: str, *, above: float = 10000, places: int = 20
) -> DataFrame:
    """List the highest-priced raw lines above a price threshold."""
    return profiling.price_outliers(_read_raw_orders(spark, input_dir), above, places)


def fx_date_lead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the offset between FX reference dates and order dates for each timestamp format."""
    return profiling.rate_date_leads(_read_raw_orders(spark, input_dir))


def _read_raw_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "orders_raw")
