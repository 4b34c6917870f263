"""Conversion to EUR at the last rate known on a line's reference date.

The as-of join is an equi-join against a forward-filled rate calendar, so each line costs one hash lookup regardless
of the length of the rate history. The calendar normally covers every day and is broadcast. If that would be too
large, e.g. because of a mistyped year, it is built only for the dates that the lines reference. The lines are
shuffled only if even that calendar is too large to broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import BASE_CURRENCY
from orderloom.operators.joins import BYTES_PER_VALUE, broadcast_limit, lookup_join
from orderloom.operators.rates import rate_calendar, usable_rates
from orderloom.sources.scratch import materialize


def with_rate(
    lines: DataFrame,
    rates: DataFrame,
    on: str = "fx_reference_date",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `rate_date` and `rate_to_eur`: the currency's latest usable rate on or before the date `on`, however old.

    Both are null if there is no such rate. If `by` gives the columns that identify separate rate tables, each line
    is returned once per table that has a rate for it.
    """
    last_date, calendar_bytes = _calendar_extent(rates, by)
    # All dates after the latest rate resolve to the same rate, so clamp them to keep the calendar bounded.
    keyed_lines = lines.withColumn(
        "_day", F.when(F.col(on) > last_date, F.lit(last_date)).otherwise(F.col(on))
    )
    join_keys = ["currency", "_day"]
    if calendar_bytes <= broadcast_limit(lines.sparkSession):
        calendar = (
            rate_calendar(rates, last_date, by)
            .drop("age_days")
            .withColumnRenamed("day", "_day")
        )
        return lookup_join(
            keyed_lines, calendar, join_keys, lookup_bytes=calendar_bytes
        ).drop("_day")
    calendar = materialize(
        _rates_as_of(keyed_lines.select(*join_keys).distinct(), rates, by)
    )
    return lookup_join(keyed_lines, calendar, join_keys).drop("_day")


def convert_to_eur(
    lines: DataFrame, rates: DataFrame, on: str = "fx_reference_date"
) -> DataFrame:
    """Add the matched rate and `amount_eur`, which is `line_total` divided by the rate, or null without a rate.

    EUR lines use `line_total` as is. The amount is an unrounded decimal with a scale of 16.
    """
    matched = with_rate(lines, rates.where(f"currency <> '{BASE_CURRENCY}'"), on)
    return matched.withColumn("amount_eur", amount_in_eur())


def with_eur_amount(
    lines: DataFrame, rates: DataFrame, output_col: str, on: str = "fx_reference_date"
) -> DataFrame:
    """Add only the EUR amount, as `output_col`, so the lines can be converted again with other rates or dates."""
    return (
        convert_to_eur(lines, rates, on)
        .drop("rate_date", "rate_to_eur")
        .withColumnRenamed("amount_eur", output_col)
    )


def amount_in_eur() -> Column:
    """Return `line_total` in EUR as a decimal. Applies to the output of `with_rate`."""
    return F.expr(
        f"if(currency = '{BASE_CURRENCY}', line_total, line_total / rate_to_eur)"
    )


def amount_as_double() -> Column:
    """Return the EUR amount of `with_rate` rows as a double: much cheaper, but unsuitable for exact monetary sums."""
    return F.expr(
        f"double(line_total) / if(currency = '{BASE_CURRENCY}', 1, double(rate_to_eur))"
    )


def rate_age() -> Column:
    """Return the days from the matched rate to the reference date. Applies to the output of `with_rate`."""
    return F.datediff("fx_reference_date", "rate_date")


def _rates_as_of(days: DataFrame, rates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the rate calendar for only the given (currency, `_day`) pairs.

    Each window partition has at most one quote row and one lookup row per day.
    """
    series_keys = [*by, "currency"]
    quotes = usable_rates(rates).selectExpr(
        *series_keys, "rate_date AS _day", "struct(rate_date, rate_to_eur) AS quote"
    )
    lookup_days = days.join(quotes.select(*series_keys).distinct(), "currency")
    latest_quote = F.max("quote").over(Window.partitionBy(*series_keys).orderBy("_day"))
    forward_filled = quotes.unionByName(
        lookup_days, allowMissingColumns=True
    ).withColumn("in_force", latest_quote)
    return forward_filled.where("quote IS NULL AND in_force IS NOT NULL").select(
        *series_keys, "_day", "in_force.*"
    )


def _calendar_extent(rates: DataFrame, by: Sequence[str]) -> tuple[date, int]:
    """Return the latest usable rate date and an upper bound on the size in bytes of a calendar ending on it."""
    extent = (
        usable_rates(rates)
        .selectExpr(
            "max(rate_date) AS last_date",
            "datediff(max(rate_date), min(rate_date)) + 1 AS days",
            f"count(DISTINCT {', '.join([*by, 'currency'])}) AS histories",
            f"max(octet_length(currency)) + {BYTES_PER_VALUE * (len(by) + 4)} AS row_bytes",
        )
        .first()
    )
    if extent.last_date is None:
        return date(1970, 1, 1), 0
    return extent.last_date, extent.days * extent.histories * extent.row_bytes
