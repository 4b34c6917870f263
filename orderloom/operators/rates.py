"""Operations on the exchange-rate table, which holds foreign currency units per EUR for trading days only.

A currency has at most one rate per calendar day, so windows partitioned by currency do not grow with order volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_rates(rates: DataFrame) -> DataFrame:
    """Filter to positive rates, which are safe to use as divisors."""
    return rates.where("rate_to_eur > 0")


def rate_calendar(
    rates: DataFrame, end: date, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill rates to every day from each currency's first usable rate through `end`.

    `partition_by` names the columns that identify independent rate tables. If a day has two rates, the higher is used.
    """
    window = Window.partitionBy(*partition_by, "currency").orderBy(
        "rate_date", "rate_to_eur"
    )
    last_day = F.coalesce(F.date_sub(F.lead("rate_date").over(window), 1), F.lit(end))
    intervals = (
        usable_rates(rates)
        .where(F.col("rate_date") <= end)
        .withColumn("last_day", last_day)
    )
    day = F.explode(F.sequence("rate_date", "last_day")).alias("day")
    daily_rates = intervals.where("rate_date <= last_day").select(
        *partition_by, "currency", day, "rate_date", "rate_to_eur"
    )
    return daily_rates.withColumn("age_days", F.datediff("day", "rate_date"))


def rates_between(rates: DataFrame, currency: str, start: date, end: date) -> DataFrame:
    """Return a currency's rates from `start` through `end`, plus the rate in effect at `start`, numbered by date."""
    window = Window.partitionBy("currency").orderBy("rate_date")
    is_effective_at_start = (F.col("rate_date") <= start) & F.coalesce(
        F.col("next_date") > start, F.lit(True)
    )
    return (
        rates.where(F.col("currency") == currency)
        .withColumn("next_date", F.lead("rate_date").over(window))
        .where(F.col("rate_date").between(start, end) | is_effective_at_start)
        .select(
            F.row_number().over(window).alias("position"),
            "rate_date",
            "currency",
            "rate_to_eur",
        )
    )


def merge_rates(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched rates into stored rates and record the `action`. Rates the provider no longer sends are kept."""
    joined = stored.withColumnRenamed("rate_to_eur", "stored").join(
        fetched.withColumnRenamed("rate_to_eur", "fetched"),
        ["rate_date", "currency"],
        "full",
    )
    return joined.selectExpr(
        "rate_date",
        "currency",
        "coalesce(fetched, stored) AS rate_to_eur",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN fetched IS NULL THEN 'kept'
                WHEN fetched <> stored THEN 'updated'
                ELSE 'unchanged'
           END AS action""",
    )


def rate_revisions(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each day's rate from successive payloads. An omitted rate remains valid."""
    window = Window.partitionBy("rate_date", "currency").orderBy(
        "fetched_at", "payload_id"
    )
    changes = quotes.withColumn("previous", F.lag("rate_to_eur").over(window)).where(
        "previous IS DISTINCT FROM rate_to_eur"
    )
    return changes.select(
        "rate_date",
        "currency",
        F.row_number().over(window).alias("version"),
        "rate_to_eur",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(window).alias("valid_to"),
    )
