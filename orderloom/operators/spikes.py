"""Detect exchange rate spikes and measure the revenue converted at those rates."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import round_to_cents
from orderloom.operators.rates import usable_rates
from orderloom.operators.totals import completed_lines

_NEIGHBOURS = 3


def rate_spikes(rates: DataFrame, tolerance: Decimal) -> DataFrame:
    """Return the usable rates whose relative deviation from the rolling median (`usual_rate`) exceeds `tolerance`.

    The median covers the currency's three preceding and three following usable rates. Rates with fewer than three
    neighbours in total are skipped.
    """
    currency_window = Window.partitionBy("currency").orderBy("rate_date")
    frames = currency_window.rowsBetween(-_NEIGHBOURS, -1), currency_window.rowsBetween(
        1, _NEIGHBOURS
    )
    neighbour_rates = F.array_sort(
        F.concat(*(F.collect_list("rate_to_eur").over(frame) for frame in frames))
    )
    median = F.expr(
        "(around[int((size(around) - 1) div 2)] + around[int(size(around) div 2)]) * 0.5"
    )
    rate = F.col("rate_to_eur")
    baseline = F.col("usual_rate")
    return (
        usable_rates(rates)
        .withColumn("around", neighbour_rates)
        .withColumn(
            "usual_rate",
            F.when(F.size("around") >= _NEIGHBOURS, median.cast("decimal(13,7)")),
        )
        .where(F.abs(rate - baseline) > baseline * tolerance)
        .select(
            "currency",
            "rate_date",
            rate,
            baseline,
            ((rate - baseline).cast("double") / baseline).alias("deviation"),
        )
    )


def spike_exposure(spikes: DataFrame, converted: DataFrame) -> DataFrame:
    """For each row of `rate_spikes`, total the completed lines that used it, at both the spike and the median rate."""
    join_keys = ["currency", "rate_date"]
    revenue_by_rate = (
        completed_lines(converted)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("lines"),
            F.sum("amount_eur").cast("decimal(37,16)").alias("revenue"),
            F.sum("line_total").cast("decimal(21,4)").alias("foreign"),
        )
    )
    exposure = spikes.join(revenue_by_rate, join_keys, "left").fillna(
        0, ["lines", "revenue", "foreign"]
    )
    baseline_revenue = F.expr("cast(`foreign` / usual_rate AS DECIMAL(37,16))")
    return exposure.select(
        *spikes.columns,
        "lines",
        round_to_cents("revenue").alias("revenue_eur"),
        round_to_cents(baseline_revenue).alias("at_usual_eur"),
        round_to_cents(F.col("revenue") - baseline_revenue).alias("excess_eur"),
    )
