"""Parse, validate and deduplicate raw order lines.

Validation drops only invalid lines. Refunds and lines without a customer or category are valid and are kept;
downstream aggregations apply their own filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import REFUNDED, SENTINEL_PRICES, TEST_STATUS, UNKNOWN_CATEGORY
from orderloom.errors import UnparseableValueError
from orderloom.functions.parsing import (
    parse_date,
    parse_order_time,
    parse_price,
    parse_quantity,
    detect_timestamp_format,
)
from orderloom.operators.grouping import COPIES, count_copies
from orderloom.schemas import ORDER_COLUMNS

_PARSERS = {
    "order_ts": parse_order_time,
    "qty": parse_quantity,
    "unit_price": parse_price,
    "fx_reference_date": parse_date,
}

# SQL expression for each column that cleaning modifies. All other columns pass through unchanged.
_CLEAN_VALUE_EXPRS = {
    "customer_id": "nullif(customer_id, '')",
    "category": f"coalesce(category, '{UNKNOWN_CATEGORY}')",
    **{column: f"typed_{column}" for column in _PARSERS},
}

# Predicates a valid line must satisfy, keyed by rejection reason. A rule that evaluates to null fails.
VALIDATION_RULES = {
    "status": f"status <> '{TEST_STATUS}'",
    "qty": "typed_qty > 0",
    "price": "typed_unit_price > 0",
    "sentinel": f"(typed_unit_price IN ({', '.join(map(str, SENTINEL_PRICES))})) IS NOT TRUE",
    "timestamp": "typed_order_ts IS NOT NULL",
    "total": "try_cast(typed_qty * typed_unit_price AS DECIMAL(20,4)) IS NOT NULL",
}


def with_typed_values(raw_df: DataFrame) -> DataFrame:
    """Add the parsed columns `typed_order_ts`, `typed_qty`, `typed_unit_price` and `typed_fx_reference_date`.

    A single-row generator produces them to block predicate pushdown. With a plain projection, Catalyst would inline
    the parsing expressions into every rule that references a typed column.
    """
    typed_values = F.struct(
        *(parse(column).alias(f"typed_{column}") for column, parse in _PARSERS.items())
    )
    return raw_df.select("*", F.inline(F.array(typed_values)))


def is_valid() -> Column:
    """Return true if the line passes every rule, otherwise false or null. Requires `with_typed_values`."""
    return F.expr(" AND ".join(VALIDATION_RULES.values()))


def rejection_reason() -> Column:
    """Return the name of the first rule the line fails, or null. Requires `with_typed_values`."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {cases} END")


def is_unparseable(column: str) -> Column:
    """Check whether a non-null value failed to parse. Requires `with_typed_values`.

    A timestamp in an unknown format is treated as missing rather than unparseable.
    """
    parse_failed = F.expr(f"{column} IS NOT NULL AND typed_{column} IS NULL")
    return (
        parse_failed & (detect_timestamp_format(column) != "other")
        if column == "order_ts"
        else parse_failed
    )


def select_typed_lines(typed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the cleaned order columns and `extra_columns`, keeping invalid lines. Requires `with_typed_values`."""
    return typed_df.selectExpr(
        *(
            f"{_CLEAN_VALUE_EXPRS.get(column, column)} AS {column}"
            for column in ORDER_COLUMNS
        ),
        *extra_columns,
    )


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add `line_total`, the quantity times the unit price in the line's original currency."""
    return lines.withColumn(
        "line_total", F.expr("try_cast(qty * unit_price AS DECIMAL(20,4))")
    )


def valid_lines(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the typed lines that pass every rule, including duplicates, with `extra_columns`."""
    return select_typed_lines(
        with_typed_values(raw_df).where(is_valid()), *extra_columns
    )


def clean_lines(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated valid lines with `line_total`. Lines are compared after parsing, so 10.0 equals 10.00.

    Batch input is counted first to size the shuffle. Streaming input keeps its state store's partitioning.
    """
    if raw_df.isStreaming:
        return with_line_total(valid_lines(raw_df, *extra_columns).distinct())
    lines = count_copies(
        raw_df.select(*ORDER_COLUMNS, *extra_columns),
        lambda df: valid_lines(df, *extra_columns, COPIES),
    )
    return with_line_total(lines.drop(COPIES))


def rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their rejection `reason`."""
    validated_df = with_typed_values(raw_df).withColumn("reason", rejection_reason())
    return validated_df.where("reason IS NOT NULL").select(*raw_df.columns, "reason")


def find_unparseable_values(raw_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per unparseable value, including those on lines that cleaning would drop anyway."""
    unparseable_exprs = [
        F.when(is_unparseable(column), F.col(column)).alias(column)
        for column in _PARSERS
    ]
    values = with_typed_values(raw_df).select(*id_columns, *unparseable_exprs)
    return values.unpivot(
        list(id_columns), list(_PARSERS), "column_name", "value"
    ).where("value IS NOT NULL")


def require_parseable(raw_df: DataFrame) -> None:
    """Raise `UnparseableValueError` if any number, date or timestamp cannot be parsed."""
    examples = find_unparseable_values(raw_df, "order_id").take(3)
    if examples:
        raise UnparseableValueError(
            "; ".join(
                f"{row.column_name} {row.value!r} in order {row.order_id}"
                for row in examples
            )
        )


def batch_verdicts(feed: DataFrame) -> DataFrame:
    """Count total and unparseable rows per batch, plus clean lines for batches with no parse errors."""
    has_parse_error = F.greatest(*(is_unparseable(column) for column in _PARSERS))
    validated_df = with_typed_values(feed).withColumns(
        {"valid": is_valid(), "bad": has_parse_error}
    )
    lines = (
        select_typed_lines(validated_df, "batch_id", "valid", "bad")
        .groupBy("batch_id", "valid", *ORDER_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count_if("bad").alias("bad_copies"))
    )
    batches = lines.groupBy("batch_id").agg(
        F.sum("copies").alias("n_rows"),
        F.sum("bad_copies").alias("bad_rows"),
        F.count_if("valid").alias("lines"),
    )
    return batches.selectExpr(
        "batch_id",
        "n_rows",
        "bad_rows",
        "bad_rows = 0 AS accepted",
        "if(bad_rows = 0, lines, NULL) AS clean_lines",
    )


def cleaning_audit(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return a one-row summary of raw, clean and dropped row counts.

    Also counts the clean rows that aggregations treat specially: null customer, refunded and unknown category.
    """
    clean_counts = clean_df.selectExpr(
        "count(*) AS clean_rows",
        "count_if(customer_id IS NULL) AS null_customer_rows",
        f"count_if(status = '{REFUNDED}') AS refunded_rows",
        f"count_if(category = '{UNKNOWN_CATEGORY}') AS unknown_category_rows",
    )
    counts = clean_counts.withColumn("raw_rows", raw_df.selectExpr("count(*)").scalar())
    return counts.selectExpr(
        "raw_rows",
        "clean_rows",
        "raw_rows - clean_rows AS dropped_rows",
        *clean_counts.columns[1:],
    )


def count_rule_overlap(raw_df: DataFrame) -> DataFrame:
    """Count rows and distinct lines per combination of failed rules.

    A row can fail several rules, so the per-rule counts can add up to more than the number of dropped rows.
    """
    rules = {
        "bad_status": "status",
        "bad_qty": "qty",
        "bad_price": "price",
        "sentinel_price": "sentinel",
        "bad_time": "timestamp",
    }
    flags = [
        f"({VALIDATION_RULES[rule]}) IS NOT TRUE AS {flag}"
        for flag, rule in rules.items()
    ]
    lines = count_copies(
        raw_df.select(*ORDER_COLUMNS),
        lambda df: select_typed_lines(with_typed_values(df), *flags, COPIES),
    )
    return lines.groupBy(*rules).agg(
        F.sum(COPIES).alias("raw_rows"), F.count("*").alias("distinct_lines")
    )


def profile_timestamp_formats(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw order timestamp with its detected format, parsed value and row count."""
    timestamp_counts = raw_df.groupBy(F.col("order_ts").alias("raw_ts")).agg(
        F.count("*").alias("n_rows")
    )
    return timestamp_counts.select(
        "raw_ts",
        detect_timestamp_format("raw_ts").alias("shape"),
        parse_order_time("raw_ts").alias("parsed_ts"),
        "n_rows",
    )
