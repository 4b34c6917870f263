"""Detect data quality issues that the static cleaning rules miss and propose fixes. No stored table is modified."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import identity, leakage, prices, products, repairs
from orderloom.plans.inputs import read_clean, read_converted
from orderloom.sources.tables import read_table


def sentinel_price_discovery(
    spark: SparkSession, input_dir: str, *, factor: int = 20
) -> DataFrame:
    """Find placeholder prices: outlier values that recur across unrelated products."""
    return prices.find_placeholder_prices(
        read_table(spark, input_dir, "orders_raw"), factor
    )


def clipped_price_bands(
    spark: SparkSession, input_dir: str, *, deviations: float = 3.5
) -> DataFrame:
    """Compute each product's normal price band by iteratively removing outliers, to detect mistyped prices."""
    return prices.price_bands(read_clean(spark, input_dir), deviations)


def recover_missing_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer missing customer IDs from each line's order or email address."""
    return repairs.recover_customers(read_clean(spark, input_dir))


def backfill_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose missing categories from other lines with the same SKU, and report the revenue affected."""
    return repairs.propose_categories(read_converted(spark, input_dir))


def resubmitted_orders(
    spark: SparkSession, input_dir: str, *, within_seconds: int = 600
) -> DataFrame:
    """Find orders submitted twice under different IDs, which exact-match deduplication misses."""
    return repairs.resubmitted_orders(read_clean(spark, input_dir), within_seconds)


def double_counted_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find order lines counted more than once in the totals because their duplicates differ in some column."""
    return leakage.double_counted_lines(read_converted(spark, input_dir))


def recoverable_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute what country revenue would be after normalizing whitespace, case, decimal commas and date formats."""
    raw_df = read_table(spark, input_dir, "orders_raw", spread=True)
    return leakage.recoverable_revenue(raw_df, read_table(spark, input_dir, "fx_rates"))


def customer_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster customer IDs that share email addresses, directly or transitively, and sum spend per cluster."""
    return identity.identity_clusters(read_converted(spark, input_dir))


def product_name_resolution(
    spark: SparkSession, input_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Match spelling variants of product names and SKUs, and assign each product a canonical name."""
    return products.resolve_products(
        read_table(spark, input_dir, "orders_raw"), max_edits
    )
