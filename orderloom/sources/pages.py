"""Parsing and validation of raw responses from paginated order exports.

A fetch, keyed by (source_id, fetched_at), reads one source's export page by page. It is accepted only if all pages
from page 0 through the first partial or empty page are valid. Any later pages are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import json_text
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import ordered_groups
from orderloom.schemas import FETCH_KEY, ORDER_COLUMNS, RAW_ORDERS
from orderloom.sources.scratch import materialize

PAGE_KEY = (*FETCH_KEY, "page_no")


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Return a summary of each page, without its body.

    `answered` is true for a 2xx status. `objects` is the number of JSON objects, or null if the page is invalid.
    """
    is_success = F.expr("(http_status BETWEEN 200 AND 299) IS TRUE")
    # The parser rejects numbers longer than 1,000 digits, so fall back to parsing the body with numbers quoted.
    candidates = F.col("body"), json_text.quote_numbers("body")
    elements = F.coalesce(
        *(
            json_text.parse_single_value(body, "array<struct<>>", F.col("mark"))
            for body in candidates
        )
    )
    parsed_df = pages.withColumn("mark", json_text.make_unique_marker("body")).select(
        *PAGE_KEY,
        "page_size",
        is_success.alias("answered"),
        F.when(is_success, elements).alias("elements"),
    )
    object_count = F.expr(
        "CASE WHEN forall(elements, element -> element IS NOT NULL) THEN array_size(elements) END"
    )
    return parsed_df.withColumn("objects", object_count).drop("elements")


def trace_pagination(summaries: DataFrame) -> DataFrame:
    """Return the pagination state for each distinct page in the output of `summarise_pages`.

    `copies` is how many times the page was stored, and `stop` is the reason pagination would stop there, if any.
    `stops_before` and `rows_before` are running totals over the preceding pages of the fetch.

    Page 0 and the successor of every stored page always get a row, so missing pages appear explicitly.
    """
    expected_df = summaries.selectExpr(
        *FETCH_KEY, "explode(array(0, try_add(page_no, 1))) AS page_no"
    )
    stop_reason_sql = """
        CASE WHEN max(answered) IS NULL THEN 'missing_page'
             WHEN NOT max(answered) THEN 'http_error'
             WHEN max(objects) IS NULL THEN 'bad_body'
             WHEN max(objects) < greatest(max(page_size), 1) THEN 'end'
        END AS stop"""
    page_status_df = (
        summaries.unionByName(expected_df, allowMissingColumns=True)
        .where("page_no >= 0")
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("answered").alias("copies"),
            F.max("objects").alias("objects"),
            F.expr(stop_reason_sql),
        )
    )
    fetches = ordered_groups(page_status_df, FETCH_KEY, ["page_no"])
    return fetches.with_sums_before(
        stops_before=F.expr("int(stop IS NOT NULL)"), rows_before=F.col("objects")
    ).rows


def fetch_outcomes(page_trace: DataFrame) -> DataFrame:
    """Aggregate the output of `trace_pagination` into each fetch's outcome, stop page, rows read and unread pages."""
    fetches_df = page_trace.groupBy(*FETCH_KEY).agg(
        F.expr("max(stop) FILTER (WHERE stops_before = 0) AS stop"),
        F.expr("max(page_no) FILTER (WHERE stops_before = 0) AS stop_page"),
        F.expr(
            "coalesce(sum(objects) FILTER (WHERE stops_before = 0), 0) AS rows_read"
        ),
        F.expr(
            "count_if(stops_before > 0 AND stop IS DISTINCT FROM 'missing_page') AS unread_pages"
        ),
    )
    outcome_sql = "CASE WHEN stop <> 'end' THEN stop WHEN rows_read > 0 THEN 'loaded' ELSE 'empty' END AS outcome"
    return fetches_df.selectExpr(
        *FETCH_KEY, outcome_sql, "stop_page", "rows_read", "unread_pages"
    )


def loaded_fetches(outcomes: DataFrame) -> DataFrame:
    """Return the fetches that completed successfully with at least one row."""
    return outcomes.where("outcome = 'loaded'").select(*FETCH_KEY, "rows_read")


def newest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each source, with its `rows_read`."""
    latest_aggs = F.max("fetched_at").alias("fetched_at"), F.max_by(
        "rows_read", "fetched_at"
    ).alias("rows_read")
    return fetches.groupBy("source_id").agg(*latest_aggs)


def select_loaded_pages(
    pages: DataFrame, page_trace: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the deduplicated, non-empty pages read by `fetches`, with the fetch columns and `rows_before`.

    `fetches` should already be materialized. Other pages are filtered out before any shuffle, and only pages with
    duplicates are shuffled for deduplication.
    """
    read_pages_df = page_trace.where("stops_before = 0 AND objects > 0").select(
        *PAGE_KEY, "rows_before", "copies"
    )
    selected_df = materialize(lookup_join(read_pages_df, fetches, FETCH_KEY, "inner"))
    bodies_df = lookup_join(
        pages.select(*PAGE_KEY, "body"), selected_df, PAGE_KEY, "inner"
    )
    return (
        bodies_df.where("copies = 1")
        .union(bodies_df.where("copies > 1").dropDuplicates(list(PAGE_KEY)))
        .drop("copies")
    )


def explode_pages(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid pages into one string-typed row per JSON object, with `passthrough_cols` and `row_no`.

    `row_no` starts at `rows_before` + 1. Fields are matched by name: unknown keys are dropped and missing keys become
    null. Numbers keep their original text, including inside nested values, which are returned as compact JSON.
    """
    parsed_body = json_text.parse_strict(
        json_text.quote_numbers("body", F.col("mark")), f"array<struct<{RAW_ORDERS}>>"
    )
    exploded_df = pages.withColumn("mark", json_text.make_unique_marker("body")).select(
        *passthrough_cols,
        "rows_before",
        "mark",
        F.posexplode(parsed_body).alias("place", "object"),
    )
    order_cols = (
        json_text.unquote_numbers(f"object.{column}", "mark").alias(column)
        for column in ORDER_COLUMNS
    )
    return exploded_df.select(
        *passthrough_cols, F.expr("rows_before + place + 1 AS row_no"), *order_cols
    )
