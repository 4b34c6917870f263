"""Plans that produce approximate results from sketches and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import TODAY
from orderloom.models import categories, forecast, refunds, segments
from orderloom.operators import sketches
from orderloom.plans.inputs import read_clean, read_clean_materialized, read_converted
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse


def approx_column_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return sketches.column_cardinalities(read_table(spark, input_dir, "orders_raw"))


def approx_heavy_keys(
    spark: SparkSession, input_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the customers, orders and SKUs that account for at least `share` of the raw rows."""
    return sketches.find_heavy_hitters(
        read_table(spark, input_dir, "orders_raw"), share=share
    )


def approx_line_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of EUR line values per country, for setting outlier thresholds."""
    return sketches.line_value_quantiles(read_converted(spark, input_dir))


def approx_rolling_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 30
) -> DataFrame:
    """Publish `daily_customer_sketches` and use them to estimate active customers per country over a rolling window."""
    clean = read_clean(spark, input_dir)
    with Warehouse(spark, output_dir).release() as release:
        daily_sketches = release.replace(
            "daily_customer_sketches", sketches.daily_customer_sketches(clean)
        )
    return sketches.rolling_customers(daily_sketches, days)


def predict_missing_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a classifier on product names and predict the category of SKUs that have none on any line."""
    return categories.predict_categories(read_clean(spark, input_dir))


def refund_risk_scores(
    spark: SparkSession, input_dir: str, *, scored_from: date = date(2026, 5, 1)
) -> DataFrame:
    """Train a refund risk model on historical lines and score the recent ones."""
    return refunds.refund_risk(
        read_clean_materialized(spark, input_dir, *refunds.INPUT_COLUMNS), scored_from
    )


def customer_segments(
    spark: SparkSession, input_dir: str, *, today: date = TODAY, count: int = 5
) -> DataFrame:
    """Cluster the customers into segments by recency, line count and EUR spend."""
    return segments.segment_customers(read_converted(spark, input_dir), today, count)


def forecast_country_revenue(
    spark: SparkSession,
    input_dir: str,
    *,
    start: date = date(2026, 7, 20),
    days: int = 28
) -> DataFrame:
    """Forecast each country's daily EUR revenue from the sales before `start`, and return it alongside the actuals."""
    return forecast.forecast_revenue(read_converted(spark, input_dir), start, days)
