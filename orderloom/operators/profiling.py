"""Data-quality reports on the raw, all-string orders. They compare exact strings and never fail on malformed values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import SENTINEL_PRICES
from orderloom.functions.keys import content_hash
from orderloom.functions.parsing import (
    DATE,
    DECIMAL,
    DIGITS,
    parse_date,
    parse_order_time,
    parse_price,
    detect_timestamp_format,
)
from orderloom.operators.joins import lookup_join
from orderloom.schemas import LINE_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import empty_table

CATEGORICAL_COLUMNS = ("currency", "category", "status", "channel", "country")
BUSINESS_COLUMNS = (
    "order_id",
    "sku",
    "customer_id",
    "order_ts",
    "qty",
    "unit_price",
    "currency",
)
SAMPLE_SIZE = 5
OUTLIER_PRICE = 10000

# Expected value formats. Cleaning is more lenient and also accepts, for example, padded numbers and day-first times.
EXPECTED_PATTERNS = {
    "qty": rf"^-?{DIGITS}\z",
    "unit_price": rf"^-?{DECIMAL}\z",
    "order_ts": rf"^{DATE}T",
    "fx_reference_date": rf"^{DATE}\z",
    "customer_id": rf"^{DIGITS}\z",
}

# Functional dependencies, as (key column, dependent column).
DEPENDENCIES = {
    "order_customer": ("order_id", "customer_id"),
    "sku_name": ("sku", "product_name"),
}

_HYGIENE_COLUMNS = ("currency", "status", "channel", "country")

_NULL_CHECKS = {
    "null_order_id": "order_id",
    "null_customer_id": "customer_id",
    "null_qty": "qty",
    "null_price": "unit_price",
    "null_currency": "currency",
    "null_order_ts": "order_ts",
    "null_fx_date": "fx_reference_date",
    "null_category": "category",
}

# Signs are checked on the raw string, which is exact for numbers of any length.
_ROW_CHECKS = {
    "rows": "true",
    **{check: f"{column} IS NULL" for check, column in _NULL_CHECKS.items()},
    "nonpositive_qty": rf"qty RLIKE r'^(-{DIGITS}|0+)\z'",
    "nonpositive_price": rf"unit_price RLIKE r'^(-{DECIMAL}|0+(\.0+)?)\z'",
    "sentinel_price": " OR ".join(
        f"unit_price = '{price}'" for price in SENTINEL_PRICES
    ),
    "fx_after_order": "substr(order_ts, 11, 1) = 'T' AND rate_day > order_day",
}


def quality_counts(metrics: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return one count per check, from the `compute_row_metrics` and `find_duplicate_keys` results for the lines."""
    duplicate_count = duplicate_keys.selectExpr(
        "'duplicate_key_groups' AS check_name", "count(*) AS n"
    )
    return metrics.unpivot([], list(_ROW_CHECKS), "check_name", "n").union(
        duplicate_count
    )


def compute_row_metrics(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return a single row with the count for each row check, the numeric `ranges` and any `extra_aggs`."""
    well_formed = raw.qty.rlike(EXPECTED_PATTERNS["qty"]) & raw.unit_price.rlike(
        EXPECTED_PATTERNS["unit_price"]
    )
    parsed = raw.withColumns(
        {
            "order_day": parse_date("left(order_ts, 10)"),
            "rate_day": parse_date("fx_reference_date"),
            "price": F.when(well_formed, raw.unit_price.try_cast("double")),
            "units": F.when(well_formed, raw.qty.try_cast("double")),
        }
    )
    ranges = """struct(count(price) AS n_rows, min(price) AS min_price, max(price) AS max_price,
                       min(units) AS min_qty, max(units) AS max_qty) AS ranges"""
    counts = (
        F.expr(f"count_if({condition}) AS `{check}`")
        for check, condition in _ROW_CHECKS.items()
    )
    return parsed.select(*counts, F.expr(ranges), *extra_aggs)


def value_frequencies(
    raw: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count rows per column and value, including nulls."""
    values = raw.unpivot([], list(columns), "column_name", "value")
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


def value_summary(raw: DataFrame) -> DataFrame:
    """Summarize value counts per column. Categorical and malformed values get their own rows, flagged as `listed`."""
    is_listed = F.col("column_name").isin(*CATEGORICAL_COLUMNS)
    for name, pattern in EXPECTED_PATTERNS.items():
        is_listed |= (F.col("column_name") == name) & ~F.col("value").rlike(pattern)
    return (
        value_frequencies(raw, raw.columns)
        .withColumn("listed", is_listed)
        .groupBy(
            "column_name", "listed", F.expr("if(listed, value, NULL) AS listed_value")
        )
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr("sum(n_rows) FILTER (WHERE value = '') AS empty_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def listed_values(summary: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the `listed` values of `columns` and their row counts from a `value_summary` result."""
    listed = summary.where(F.col("listed") & F.col("column_name").isin(*columns))
    return listed.selectExpr("column_name", "listed_value AS value", "n_rows")


def column_profile(raw: DataFrame, summary: DataFrame) -> DataFrame:
    """Profile each column using `value_summary`: position, type, null, empty and distinct counts, and max length."""
    count_columns = ["null_rows", "empty_rows", "distinct_values"]
    column_stats = summary.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("max_length").alias("max_length"),
    )
    schema_df = _describe_columns(raw)
    profile = schema_df.join(column_stats, "column_name", "left").fillna(
        0, count_columns
    )
    return profile.select(*schema_df.columns, *count_columns, "max_length")


def schema_audit(df: DataFrame, expected_ddl: str) -> DataFrame:
    """Compare the schema with `expected_ddl`, returning the non-null count and verdict for every column in either."""
    positional_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    counts = positional_df.select(
        F.array(*map(F.count, positional_df.columns))
    ).scalar()
    actual = _describe_columns(df).withColumn(
        "non_null_rows", F.element_at(counts, F.col("position"))
    )
    expected = _describe_columns(empty_table(df.sparkSession, expected_ddl)).selectExpr(
        "column_name", "data_type AS wanted"
    )
    verdict = """
        CASE WHEN data_type IS NULL THEN 'missing'
             WHEN wanted IS NULL THEN 'extra'
             WHEN data_type <> wanted THEN 'retyped'
             ELSE 'ok'
        END AS verdict"""
    joined = actual.join(expected, "column_name", "full")
    return joined.selectExpr(
        "column_name", "position", "data_type", "non_null_rows", verdict
    )


def sample_rows(raw: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Sample rows by content hash, so the result does not depend on row order or file layout."""
    return raw.orderBy(content_hash(raw.columns, seed), *raw.columns).limit(size)


def malformed_values(
    raw: DataFrame, patterns: Mapping[str, str] = EXPECTED_PATTERNS
) -> DataFrame:
    """Return each distinct non-null value that does not match its column's pattern, with its row count."""
    malformed = raw.withColumns(
        {
            name: F.when(~raw[name].rlike(pattern), raw[name])
            for name, pattern in patterns.items()
        }
    )
    return value_frequencies(malformed, list(patterns)).where("value IS NOT NULL")


def find_duplicate_keys(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Return duplicate keys with their row count in `group_rows`. Nulls compare as equal."""
    return (
        df.groupBy(*key).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    )


def duplicate_key_rows(
    raw: DataFrame,
    key: Sequence[str] = LINE_KEY,
    columns: Sequence[str] = BUSINESS_COLUMNS,
) -> DataFrame:
    """Return every row whose non-null key is duplicated, with the key's row count in `group_rows`."""
    duplicate_keys = materialize(find_duplicate_keys(raw.dropna(subset=list(key)), key))
    return lookup_join(raw.select(*columns), duplicate_keys, key, "inner")


def exact_duplicates(
    raw: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Find duplicates on `columns`, with each group's row count (`copies`) and number of distinct full rows."""
    variants = raw.groupBy(*raw.columns).count()
    groups = variants.groupBy(*columns).agg(
        F.sum("count").alias("copies"), F.count("*").alias("full_row_variants")
    )
    return groups.where("copies > 1")


def dependency_conflicts(
    raw: DataFrame, rules: Mapping[str, tuple[str, str]] = DEPENDENCIES
) -> DataFrame:
    """Find keys that violate a functional dependency by mapping to multiple distinct non-null values."""
    stack_args = ", ".join(
        f"'{rule}', {key}, {dependent}" for rule, (key, dependent) in rules.items()
    )
    stacked = raw.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule, key_value, dependent)"
    )
    distinct_counts = stacked.groupBy("rule", "key_value").agg(
        F.count_distinct("dependent").alias("distinct_values")
    )
    return distinct_counts.where("distinct_values > 1")


def categorical_hygiene(raw: DataFrame) -> DataFrame:
    """Count rows with a padded value or a non-uppercase code, per currency, status, channel and country."""
    return (
        raw.where(has_formatting_issue())
        .groupBy(*_HYGIENE_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )


def has_formatting_issue() -> Column:
    padding_checks = [f"{column} <> trim({column})" for column in _HYGIENE_COLUMNS]
    return F.expr(
        " OR ".join(
            padding_checks
            + [f"{column} <> upper({column})" for column in ("currency", "country")]
        )
    )


def numeric_ranges(metrics: DataFrame) -> DataFrame:
    """Return min and max price and quantity from `compute_row_metrics`, over rows where both are well-formed."""
    return metrics.select("ranges.*")


def price_outliers(
    raw: DataFrame, threshold: float = OUTLIER_PRICE, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` highest-priced rows above `threshold`, regardless of currency or status."""
    output_columns = ("order_id", "sku", "product_name", "unit_price", "qty")
    sort_order = [
        F.desc("price"),
        *(F.asc_nulls_last(column) for column in output_columns),
    ]
    parsed = raw.select(
        *output_columns, parse_price("unit_price", "double").alias("price")
    )
    top_outliers = (
        parsed.where(F.col("price") > threshold).orderBy(*sort_order).limit(top_n)
    )
    return top_outliers.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
        *output_columns,
    )


def rate_date_leads(raw: DataFrame) -> DataFrame:
    """Summarize the days from order date to FX reference date, per timestamp format.

    The exact median comes from a histogram of days, whose size is bounded by the date range, not the row count.
    """
    lead_days = F.datediff(
        parse_date("fx_reference_date"), parse_order_time("order_ts").cast("date")
    )
    leads = raw.select(
        detect_timestamp_format("order_ts").alias("shape"), lead_days.alias("lead")
    )
    histogram = (
        leads.groupBy("shape", "lead").agg(F.count("lead").alias("n")).where("n > 0")
    )
    format_window = Window.partitionBy("shape")
    median_reached = 2 * F.sum("n").over(format_window.orderBy("lead")) >= F.sum(
        "n"
    ).over(format_window)
    return (
        histogram.withColumn("half_reached", median_reached)
        .groupBy("shape")
        .agg(
            F.expr("sum(if(lead < 0, n, 0)) AS earlier_rows"),
            F.expr("sum(if(lead = 0, n, 0)) AS same_day_rows"),
            F.expr("sum(if(lead > 0, n, 0)) AS later_rows"),
            F.expr("min(lead) AS min_lead_days"),
            F.expr("min(lead) FILTER (WHERE half_reached) AS median_lead_days"),
            F.expr("max(lead) AS max_lead_days"),
        )
    )


def _describe_columns(df: DataFrame) -> DataFrame:
    names, data_types = ([field[index] for field in df.dtypes] for index in (0, 1))
    columns = df.sparkSession.sql(
        "SELECT posexplode(:names) AS (place, column_name)", {"names": names}
    )
    data_type = F.lower(F.lit(data_types)[F.col("place")]).alias("data_type")
    return columns.select(
        (F.col("place") + 1).alias("position"), "column_name", data_type
    )
