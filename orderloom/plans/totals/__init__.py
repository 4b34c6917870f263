"""Published totals, with their rankings and reconciliation metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import REVENUE_CATEGORIES, REVENUE_THRESHOLD
from orderloom.operators import totals
from orderloom.plans.inputs import read_clean, read_clean_materialized, read_converted
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse


def country_revenue_all(
    spark: SparkSession,
    input_dir: str,
    *,
    categories: Sequence[str] = REVENUE_CATEGORIES,
    threshold: int = REVENUE_THRESHOLD,
) -> DataFrame:
    """Rank all countries by revenue in `categories`, including countries below `threshold`."""
    return totals.ranked_countries(
        totals.country_revenue(read_converted(spark, input_dir), categories, threshold)
    )


def top_customers(
    spark: SparkSession, input_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top customers by EUR spend."""
    return totals.top_customers(
        totals.customer_spend(read_converted(spark, input_dir)), places
    )


def spend_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all customers by EUR spend and report the top customers' share of the total."""
    return totals.spend_concentration(
        totals.customer_spend(read_converted(spark, input_dir))
    )


def totals_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return control counts for the totals: customers, countries, foreign-currency lines and lines without a rate."""
    return totals.control_counts(read_converted(spark, input_dir))


def revenue_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the value of all clean orders with the two published totals, showing what each excludes and why."""
    return totals.reconciliation(read_converted(spark, input_dir))
