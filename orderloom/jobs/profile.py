"""Generate all data quality profiling reports for the raw orders in one run."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import content_hash
from orderloom.functions.parsing import parse_price
from orderloom.operators import profiling
from orderloom.operators.joins import lookup_join, prefilter_by_keys
from orderloom.schemas import LINE_KEY
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Release


def profile(release: Release, raw_df: DataFrame) -> None:
    """Write the eleven `profile_*` reports using five scans of the raw orders.

    Four scans run concurrently: value counts, row metrics, duplicate keys and functional dependencies. The fifth
    selects the few rows needed by the remaining reports, so only those are shuffled with all their columns. Each
    report starts as soon as the scans it depends on have finished.
    """
    run_concurrently(
        release.spark,
        lambda: _write_row_reports(release, raw_df),
        lambda: _write_value_reports(release, raw_df),
        lambda: release.replace(
            "profile_conflicts", profiling.dependency_conflicts(raw_df)
        ),
    )


def _write_value_reports(release: Release, raw_df: DataFrame) -> None:
    summary_df = materialize(profiling.value_summary(raw_df))
    _write_reports_concurrently(
        release,
        profile_columns=lambda: profiling.column_profile(raw_df, summary_df),
        profile_values=lambda: profiling.listed_values(
            summary_df, profiling.CATEGORICAL_COLUMNS
        ),
        profile_malformed_values=lambda: profiling.listed_values(
            summary_df, profiling.EXPECTED_PATTERNS
        ),
    )


def _write_row_reports(release: Release, raw_df: DataFrame) -> None:
    line_key = F.struct(*LINE_KEY).alias("line")
    metrics_df, duplicate_keys = run_concurrently(
        release.spark,
        lambda: materialize(
            profiling.compute_row_metrics(
                raw_df, _sample_hash_threshold(raw_df).alias("sample_bound")
            )
        ),
        lambda: materialize(
            profiling.find_duplicate_keys(raw_df, LINE_KEY).select(
                line_key, "group_rows"
            )
        ),
    )
    is_anomalous_or_sampled = (
        profiling.has_formatting_issue()
        | (parse_price("unit_price", "double") > profiling.OUTLIER_PRICE)
        | (content_hash(raw_df.columns) <= metrics_df.first().sample_bound)
    )
    # Prefilter because the duplicate keys may be too large to broadcast, and the join would then shuffle every raw row.
    candidates_df = prefilter_by_keys(
        raw_df.select("*", line_key),
        duplicate_keys,
        ["line"],
        also=is_anomalous_or_sampled,
    )
    should_report = F.col("group_rows").isNotNull() | is_anomalous_or_sampled
    report_input_df = materialize(
        lookup_join(candidates_df, duplicate_keys, ["line"])
        .where(should_report)
        .select(*raw_df.columns)
    )
    _write_reports_concurrently(
        release,
        profile_duplicate_keys=lambda: profiling.duplicate_key_rows(report_input_df),
        profile_exact_duplicates=lambda: profiling.exact_duplicates(report_input_df),
        profile_counts=lambda: profiling.quality_counts(metrics_df, duplicate_keys),
        profile_ranges=lambda: profiling.numeric_ranges(metrics_df),
        profile_sample=lambda: profiling.sample_rows(report_input_df),
        profile_hygiene=lambda: profiling.categorical_hygiene(report_input_df),
        profile_price_outliers=lambda: profiling.price_outliers(report_input_df),
    )


def _write_reports_concurrently(
    release: Release, **report_builders: Callable[[], DataFrame]
) -> None:
    def write_report(table: str) -> None:
        release.replace(table, report_builders[table]())

    run_concurrently(
        release.spark, *(partial(write_report, table) for table in report_builders)
    )


def _sample_hash_threshold(raw_df: DataFrame) -> Column:
    """Return an aggregate upper bound on sampled row hashes, with enough rows at or below it to fill the sample."""
    num_buckets = profiling.SAMPLE_SIZE
    row_hash = content_hash(raw_df.columns)
    bucket_mins = (
        F.min(F.when(F.pmod(row_hash, F.lit(num_buckets)) == bucket, row_hash))
        for bucket in range(num_buckets)
    )
    return F.greatest(
        *(F.coalesce(min_hash, F.lit(2**63 - 1)) for min_hash in bucket_mins)
    )
