"""Revenue reports that supplement the two published totals."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import baskets, revenue
from orderloom.plans.inputs import read_clean, read_converted


def order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate clean lines by order, with completed and refunded amounts in EUR."""
    return revenue.order_totals(read_converted(spark, input_dir))


def revenue_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate EUR revenue by month, country, category and channel, including all subtotals."""
    return revenue.revenue_cube(read_converted(spark, input_dir))


def country_running_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each country's daily, seven-day and cumulative revenue, and the date it crossed the threshold."""
    return revenue.running_revenue(read_converted(spark, input_dir))


def top_products_by_country(
    spark: SparkSession, input_dir: str, *, places: int = 5
) -> DataFrame:
    """Return the top products by EUR revenue in each country and category."""
    return revenue.top_products(read_converted(spark, input_dir), places)


def refund_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the refunds excluded from the totals, by month, category and channel."""
    return revenue.refund_rates(read_converted(spark, input_dir))


def cohort_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute retention and spend for customer cohorts defined by month of first purchase."""
    return revenue.cohort_revenue(read_converted(spark, input_dir))


def products_bought_together(
    spark: SparkSession, input_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs frequently bought in the same order, and compute their lift."""
    return baskets.frequent_pairs(read_clean(spark, input_dir), min_orders)
