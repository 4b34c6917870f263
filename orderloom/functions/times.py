"""Date and time arithmetic that is independent of the session time zone.

Order timestamps are TIMESTAMP_NTZ. Arrival, fetch and run timestamps are instants (TIMESTAMP), interpreted in UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def to_utc_ntz(column: str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.expr(f"{EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({column})")


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a TIMESTAMP."""
    return to_utc_ntz(column).cast("date")


def hour_start(column: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return F.expr(
        f"cast(cast({column} AS DATE) AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * hour({column})"
    )


def month_start(column: str) -> Column:
    """Truncate a DATE or TIMESTAMP_NTZ to the first day of the month."""
    return F.trunc(F.to_date(column), "month")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed between two timestamps."""
    return F.unix_micros(end_col) - F.unix_micros(start_col)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed from one timestamp to a later one, rounded down."""
    return F.expr(
        f"(unix_micros({end_col}) - unix_micros({start_col})) DIV {MICROS_PER_SECOND}"
    )
