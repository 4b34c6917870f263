"""Parsing and validation of raw rate provider responses: `{"rates": {"<day>": {"<currency>": <rate>, ...}, ...}, ...}`.

Each payload is accepted or rejected as a whole, because one bad rate would silently distort every downstream total.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import REQUIRED_CURRENCY
from orderloom.functions import json_text
from orderloom.functions.json_text import STRING_TAG
from orderloom.functions.parsing import parse_date
from orderloom.schemas import RATE_COLUMNS

OK = "ok"

# Rejection reasons in priority order. The first that applies anywhere in a payload becomes its `verdict`.
VALIDATION_ERRORS = {
    "http_error": "the provider did not answer with a success status",
    "bad_json": "the body is not one complete JSON object",
    "no_rates": "'rates' is missing, empty or not an object of objects",
    "bad_date": "a day is not a real date",
    "missing_currency": "a day lacks the required currency",
    "duplicate_key": "a day and currency is quoted twice",
    "bad_rate": "a rate is not a number above 0 and below 1000000",
}


def validate_payloads(
    payloads: DataFrame, required_currency: str | None = REQUIRED_CURRENCY
) -> DataFrame:
    """Return each payload's `verdict` and, for valid payloads, the day count, rate count and latest rate date.

    If `required_currency` is None, a payload with an empty 'rates' object is also valid.
    """
    summary_df = (
        _parse_payload_days(payloads, required_currency)
        .groupBy("payload_id", "fetched_at")
        .agg(
            F.min("fault").alias("fault"),
            F.count("rate_date").alias("n_days"),
            F.sum(F.array_size("rates")).alias("n_rates"),
            F.max("rate_date").alias("last_rate_date"),
        )
    )
    verdict = F.coalesce(
        F.get(F.lit(list(VALIDATION_ERRORS)), "fault"), F.lit(OK)
    ).alias("verdict")
    stats = [
        F.expr(f"if(fault IS NULL, {stat}, NULL) AS {stat}")
        for stat in ("n_days", "n_rates", "last_rate_date")
    ]
    return summary_df.select("payload_id", "fetched_at", verdict, *stats)


def valid_quotes(
    payloads: DataFrame, required_currency: str | None = REQUIRED_CURRENCY
) -> DataFrame:
    """Return one row per valid payload, day and currency, with the rate rounded half up to six decimal places."""
    # Each window partition comes from a single input row, so it always fits in one task.
    error_count = F.count("fault").over(Window.partitionBy("payload_id"))
    days_df = (
        _parse_payload_days(payloads, required_currency)
        .withColumn("faults", error_count)
        .where("faults = 0")
    )
    quotes_df = days_df.selectExpr(
        "payload_id", "fetched_at", "rate_date", "inline(arrays_zip(currencies, rates))"
    )
    return quotes_df.select(
        "payload_id",
        "fetched_at",
        "rate_date",
        json_text.strip_tag("currencies").alias("currency"),
        F.col("rates").alias("rate_to_eur"),
    )


def latest_valid_rates(
    payloads: DataFrame, required_currency: str = REQUIRED_CURRENCY
) -> DataFrame:
    """Return the rates from the most recently fetched valid payload, or an empty DataFrame if none is valid."""
    valid_df = validate_payloads(payloads, required_currency).where(
        F.col("verdict") == OK
    )
    latest_id = valid_df.selectExpr(
        "max_by(payload_id, struct(fetched_at, payload_id))"
    ).scalar()
    return valid_quotes(
        payloads.where(F.col("payload_id") == latest_id), required_currency
    ).select(*RATE_COLUMNS)


def _parse_payload_days(
    payloads: DataFrame, required_currency: str | None
) -> DataFrame:
    """Parse each payload into one row per day, or a single row if it has no days.

    `fault` is an index into `VALIDATION_ERRORS`. Each nesting level is parsed as tagged text to preserve duplicate
    keys, JSON types and the exact digits of the rates.
    """
    tagged_body = json_text.quote_numbers(json_text.tag_strings("body"))
    document = json_text.parse_single_value(
        tagged_body,
        f"struct<{STRING_TAG}rates: string>",
        json_text.make_unique_marker("body"),
    )
    # Repartition first to parallelize parsing and avoid further shuffles in later per-payload steps.
    partitioned_df = payloads.repartition(
        payloads.sparkSession.sparkContext.defaultParallelism, "payload_id"
    )
    documents_df = partitioned_df.select(
        "payload_id", "fetched_at", "http_status", document.alias("document")
    )
    parsed_df = documents_df.withColumn(
        "days",
        json_text.parse_strict(f"document.{STRING_TAG}rates", "map<string, string>"),
    )
    # Evaluate payload-level checks before exploding, so that they are not recomputed for each day.
    flagged_df = parsed_df.withColumns(
        {
            "complete": F.expr("document IS NOT NULL"),
            "no_days": F.expr("array_size(map_keys(days)) <=> 0"),
            "day_repeats": F.expr("size(array_distinct(map_keys(days))) < size(days)"),
        }
    )
    days_df = (
        flagged_df.selectExpr(
            "* EXCEPT (document, days)", "explode_outer(days) AS (day, quotes)"
        )
        .withColumns(
            {
                "day": json_text.strip_tag("day"),
                "quotes": json_text.parse_strict("quotes", "map<string, string>"),
            }
        )
        .withColumns(
            {
                "rate_date": parse_date("day"),
                "currencies": F.map_keys("quotes"),
                # Range-check as a double first, so the decimal cast never expands an exponent to millions of digits.
                "rates": F.expr(
                    """
                    transform(map_values(quotes), rate ->
                        if(try_cast(rate AS DOUBLE) BETWEEN 1e-7 AND 1e6, try_cast(rate AS DECIMAL(12,6)), NULL))"""
                ),
            }
        )
    )
    conditions = {
        "http_error": "(http_status BETWEEN 200 AND 299) IS NOT TRUE",
        "bad_json": "NOT complete",
        "no_rates": "currencies IS NULL AND NOT (no_days AND required IS NULL)",
        "bad_date": "rate_date IS NULL AND NOT no_days",
        "missing_currency": "NOT array_contains(currencies, required)",
        "duplicate_key": "day_repeats OR size(array_distinct(currencies)) < size(currencies)",
        "bad_rate": "exists(rates, rate -> (rate > 0) IS NOT TRUE)",
    }
    when_clauses = " ".join(
        f"WHEN {conditions[error]} THEN {index}"
        for index, error in enumerate(VALIDATION_ERRORS)
    )
    tagged_currency = F.concat(F.lit(STRING_TAG), F.lit(required_currency))
    return days_df.withColumn("required", tagged_currency).selectExpr(
        "payload_id",
        "fetched_at",
        "rate_date",
        "currencies",
        "rates",
        f"CASE {when_clauses} END AS fault",
    )
