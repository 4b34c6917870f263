"""Forecast daily revenue per country as a baseline for detecting anomalous totals.

The forecast is a country's recent level times a weekday factor. Both are simple aggregates of daily totals, so all
countries are fitted at once without collecting a country's order lines into a single task.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.conversion import amount_as_double
from orderloom.operators.totals import completed_lines
from orderloom.sources.scratch import materialize

# Cap daily revenue at this multiple of the country's median so one mistyped price cannot dominate the level.
_MAX_DAY_TO_MEDIAN = 4


def forecast_revenue(
    converted_df: DataFrame, start: date, days: int = 28, level_weeks: int = 12
) -> DataFrame:
    """Return forecast and actual daily revenue for `days` days from `start`, per country with earlier sales.

    The forecast uses only lines before `start`. The level is the mean daily revenue over the last `level_weeks` weeks,
    or since the country's first sale if that period is shorter. Weekday factors are shared by all countries.
    """
    sales = (
        completed_lines(converted_df)
        .where("country IS NOT NULL")
        .withColumn("amount", amount_as_double())
    )
    daily_totals = materialize(
        sales.groupBy("country", F.to_date("order_ts").alias("day"))
        .agg(F.count("amount").alias("lines"), F.sum("amount").alias("actual_eur"))
        .where("lines > 0")
    )
    history = daily_totals.withColumn("age", F.datediff(F.lit(start), "day")).where(
        "age > 0"
    )
    horizon = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days - 1))))
    countries = _baseline_levels(history, 7 * level_weeks).withColumn(
        "factors", _weekday_factors(history).scalar()
    )
    date_spine = countries.withColumn("day", horizon)
    return date_spine.join(daily_totals, ["country", "day"], "left").selectExpr(
        "country",
        "day",
        "coalesce(actual_eur, 0) AS actual_eur",
        "level * factors[weekday(day)] AS forecast_eur",
    )


def _baseline_levels(history: DataFrame, lookback_days: int) -> DataFrame:
    lookback_filter = f"FILTER (WHERE age <= {lookback_days})"
    countries = history.groupBy("country").agg(
        F.expr(f"collect_list(actual_eur) {lookback_filter} AS recent_days"),
        F.expr(
            f"{_MAX_DAY_TO_MEDIAN} * median(actual_eur) {lookback_filter} AS ceiling"
        ),
        F.expr(f"least(greatest(max(age), 7), {lookback_days}) AS span"),
    )
    level_expr = "aggregate(recent_days, 0D, (total, amount) -> total + least(amount, ceiling)) / span AS level"
    return countries.selectExpr("country", level_expr)


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Return one row with a Monday-first array of weekday line counts relative to the mean, with add-one smoothing."""
    factors = (
        f"(sum(if(weekday(day) = {weekday}, lines, 0)) + 1) / (sum(lines) / 7 + 1)"
        for weekday in range(7)
    )
    return history.selectExpr(f"array({', '.join(factors)})")
