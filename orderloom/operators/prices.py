"""Detect prices that parse correctly but are wrong, such as placeholder values and misplaced decimal points."""

import sys
from fractions import Fraction
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import all_non_empty
from orderloom.functions.parsing import parse_price
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import ordered_groups
from orderloom.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRICE_KEY = ("sku", "currency")
_TICKS_PER_UNIT = 10_000
_BIN_DIGITS = 4
_BAND_FIELDS = ("settled", "rounds", "kept", "low", "high", "mean")


def find_placeholder_prices(
    raw: DataFrame, factor: int = 20, min_skus: int = 3, min_categories: int = 2
) -> DataFrame:
    """Find prices at least `factor` times above or below the (sku, currency) median across unrelated products."""
    raw_price_counts = (
        raw.where(all_non_empty("sku"))
        .groupBy(
            F.struct(*_PRICE_KEY).alias("offer"),
            "category",
            F.col("unit_price").alias("spelling"),
        )
        .agg(F.count("*").alias("n"))
    )
    valid_prices = raw_price_counts.withColumn(
        "unit_price", parse_price("spelling")
    ).where("unit_price > 0")
    ordered_prices = ordered_groups(
        valid_prices, ["offer"], ["unit_price", "spelling", "category"]
    )
    medians = (
        ordered_prices.with_sums_before(cheaper=F.col("n"))
        .with_sums_after(dearer=F.col("n"))
        .rows.where("cheaper + n >= dearer AND cheaper < n + dearer")
        .selectExpr("offer", "unit_price AS usual")
    )
    price = F.col("unit_price")
    median_price = F.col("usual")
    outliers = lookup_join(
        ordered_prices.rows, materialize(medians), ["offer"], "inner"
    ).where((price >= median_price * factor) | (price * factor <= median_price))
    outlier_counts = outliers.groupBy("unit_price").agg(
        F.sum("n").alias("odd_rows"),
        F.count_distinct("offer.sku").alias("skus"),
        F.count_distinct("category").alias("categories"),
    )
    return outlier_counts.where(
        (F.col("skus") >= min_skus) & (F.col("categories") >= min_categories)
    )


def price_bands(clean: DataFrame, deviations: float = 3.5) -> DataFrame:
    """Compute the normal price range per SKU and currency by iterative sigma clipping at `deviations` sigmas.

    Prices are binned by their four leading digits, which bounds the number of bins per product. Products that
    clearly have no outliers are handled by built-in functions. The rest are clipped on the bins in exact integer
    arithmetic, usually to convergence. A product is only re-binned when a clipping bound falls inside a bin.
    """
    sigma_limit = Fraction(str(deviations))

    @F.arrow_udf(
        "struct<settled: boolean, rounds: bigint, kept: bigint, low: bigint, high: bigint, mean: double>"
    )
    def sigma_clip(histograms: pa.Array) -> pa.Array:
        return _clip_bins(histograms, sigma_limit)

    ticks = F.expr(f"bigint(unit_price * {_TICKS_PER_UNIT}) AS ticks")
    price_counts = (
        clean.where(all_non_empty(*_PRICE_KEY))
        .groupBy(*_PRICE_KEY, ticks)
        .agg(F.count("*").alias("n"))
    )
    prices = price_counts.selectExpr("*", "bigint(NULL) AS lines", "0L AS rounds")
    converged_dfs = []
    while True:
        prices = materialize(prices)
        histograms = materialize(
            _histograms(prices).withColumn("band", _band_without_outliers(deviations))
        )
        clipped = histograms.where("band IS NULL").withColumn(
            "band", sigma_clip("bins")
        )
        bands = materialize(
            clipped.selectExpr(
                *_PRICE_KEY, "lines", "rounds + band.rounds AS rounds", "band"
            )
        )
        converged_dfs += [
            histograms.where("band IS NOT NULL").select(*bands.columns),
            bands.where("band.settled"),
        ]
        unconverged = bands.where("NOT band.settled")
        if unconverged.isEmpty():
            break
        prices = lookup_join(
            prices.drop("lines", "rounds"), unconverged, _PRICE_KEY, "inner"
        )
        prices = prices.where("ticks BETWEEN band.low AND band.high").drop("band")
    return reduce(DataFrame.union, converged_dfs).selectExpr(
        *_PRICE_KEY,
        "lines",
        "lines - band.kept AS outliers",
        "int(rounds) AS rounds",
        f"cast(cast(band.low AS DECIMAL(18)) / {_TICKS_PER_UNIT} AS DECIMAL(18,4)) AS low_price",
        f"cast(cast(band.high AS DECIMAL(18)) / {_TICKS_PER_UNIT} AS DECIMAL(18,4)) AS high_price",
        f"band.mean / {_TICKS_PER_UNIT} AS mean_price",
    )


def _histograms(prices: DataFrame) -> DataFrame:
    """Build each product's histogram `bins`. Sums use offsets from the bin's base to keep squares within 38 digits."""
    bin_width = f"bigint(pow(10, greatest(length(string(ticks)) - {_BIN_DIGITS}, 0)))"
    bins = (
        prices.withColumn("excess", F.expr(f"cast(ticks % {bin_width} AS DECIMAL(14))"))
        .groupBy(
            *_PRICE_KEY, "lines", "rounds", F.expr("bigint(ticks - excess) AS base")
        )
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(excess * n) AS excess"),
            F.expr("sum(excess * excess * n) AS squares"),
            F.min("ticks").alias("low"),
            F.max("ticks").alias("high"),
        )
    )
    return bins.groupBy(*_PRICE_KEY, "rounds").agg(
        F.coalesce(F.max("lines"), F.sum("n")).alias("lines"),
        F.collect_list(F.struct("base", "n", "excess", "squares", "low", "high")).alias(
            "bins"
        ),
    )


def _band_without_outliers(deviations: float) -> Column:
    """Return the final band from `bins` if all prices are within bounds by more than any rounding error, else null."""
    low = F.array_min("bins.low")
    high = F.array_max("bins.high")

    def merge_bin(acc: Column, x: Column) -> Column:
        offset = (x.base - acc.low).cast("double")
        excess = x.excess.cast("double")
        total = x.n * offset + excess
        sum_squares = offset * (x.n * offset + 2 * excess) + x.squares.cast("double")
        return build_moments(
            acc.low, acc.n + x.n, acc.total + total, acc.squares + sum_squares
        )

    def build_moments(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("low", "n", "total", "squares"))
            )
        )

    def finalize_band(acc: Column) -> Column:
        mean = acc.total / acc.n
        max_distance = F.greatest(mean, high - acc.low - mean)
        variance = acc.squares / acc.n - mean * mean
        # The sums use offsets from each bin's base, so their rounding error grows with the square of the bin width.
        tolerance = 1e-9 * (
            max_distance * max_distance + F.pow(high / 10 ** (_BIN_DIGITS - 1), 2)
        )
        within_bounds = (high == acc.low) | (
            max_distance * max_distance < deviations**2 * (variance - tolerance)
        )
        values = (
            F.lit(True),
            F.lit(0).cast("bigint"),
            acc.n,
            acc.low,
            high,
            acc.low + mean,
        )
        return F.when(
            within_bounds,
            F.struct(*(value.alias(name) for value, name in zip(values, _BAND_FIELDS))),
        )

    return F.aggregate(
        "bins",
        build_moments(low, F.lit(0).cast("bigint"), F.lit(0.0), F.lit(0.0)),
        merge_bin,
        finalize_band,
    )


def _clip_bins(histograms: pa.ListArray, deviations: Fraction) -> pa.StructArray:
    """Run vectorized sigma clipping until each product converges or a bound splits one of its bins.

    `low` and `high` give the retained range. The arrays hold Python integers because sums of squares overflow 64 bits.
    """
    base, count, excess, squares, bin_low, bin_high = (
        np.frompyfunc(int, 1, 1)(field.to_numpy(zero_copy_only=False))
        for field in histograms.flatten().flatten()
    )
    moments = np.array(
        [count, count * base + excess, base * (count * base + 2 * excess) + squares]
    )
    product_idx = histograms.value_parent_indices().to_numpy()
    bin_idx = np.arange(len(base))
    converged = np.zeros(len(histograms), bool)
    mean = np.zeros(len(histograms))
    iterations, inlier_count, low, high = np.zeros((4, len(histograms)), np.int64)
    while len(bin_idx):
        active, starts, group_idx = np.unique(
            product_idx[bin_idx], return_index=True, return_inverse=True
        )
        n, total, sum_squares = np.add.reduceat(moments[:, bin_idx], starts, axis=1)
        min_price = np.minimum.reduceat(bin_low[bin_idx], starts)
        max_price = np.maximum.reduceat(bin_high[bin_idx], starts)
        # A price p is retained if |n * p - total| is at most `margin`, the clipping threshold scaled by n.
        margin_squared = (
            deviations.numerator**2
            * (n * sum_squares - total**2)
            // deviations.denominator**2
        )
        margin = np.frompyfunc(isqrt, 1, 1)(margin_squared)
        lower = np.maximum(min_price, -((margin - total) // n))
        upper = np.minimum(max_price, (total + margin) // n)
        converged[active] = (lower == min_price) & (upper == max_price)
        iterations[active] += ~converged[active]
        inlier_count[active], low[active], high[active], mean[active] = (
            n,
            lower,
            upper,
            total / n,
        )
        overlaps = (bin_high[bin_idx] >= lower[group_idx]) & (
            bin_low[bin_idx] <= upper[group_idx]
        )
        is_split = overlaps & (
            (bin_low[bin_idx] < lower[group_idx])
            | (bin_high[bin_idx] > upper[group_idx])
        )
        bin_idx = bin_idx[
            overlaps
            & ~(converged[active] | np.logical_or.reduceat(is_split, starts))[group_idx]
        ]
    return pa.StructArray.from_arrays(
        [converged, iterations, inlier_count, low, high, mean], _BAND_FIELDS
    )
