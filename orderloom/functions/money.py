"""Decimal money arithmetic: amounts stay unrounded until a total is published."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Converted amounts have 16 decimal places, with rounding error at the end. Totals are first rounded to 12 places
# so that three thirds of 40000 sum to exactly 40000 and an exact half cent always rounds up.
_RELIABLE_DECIMAL_PLACES = 12


def round_to_cents(total: Column | str) -> Column:
    """Round a total to two decimal places for publishing, with ties rounded away from zero."""
    return F.round(F.round(total, _RELIABLE_DECIMAL_PLACES), 2).cast("decimal(25,2)")


def sum_eur(amount: Column | str = "amount_eur") -> Column:
    """Sum unrounded amounts and round to cents. Nulls are ignored; the result is null if all amounts are null."""
    return round_to_cents(F.sum(amount))


def exceeds_threshold(total: Column | str, threshold: int) -> Column:
    """Check whether an unrounded total is strictly greater than `threshold`. Return false for a null total."""
    return F.coalesce(
        F.round(total, _RELIABLE_DECIMAL_PLACES) > threshold, F.lit(False)
    )
