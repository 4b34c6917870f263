"""Row-level changes and schema drift between fetches of the order exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import json_text
from orderloom.operators.ordering import ordered_groups
from orderloom.schemas import FETCH_KEY, ORDER_COLUMNS
from orderloom.sources.pages import (
    fetch_outcomes,
    loaded_fetches,
    explode_pages,
    select_loaded_pages,
    summarise_pages,
    trace_pagination,
)
from orderloom.sources.scratch import materialize


def snapshot_changes(pages: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Count the rows each loaded fetch added and removed since its source's previous one, compared as multisets.

    A fetch is `suspicious` if it shrank below `min_ratio` of the previous one. Each page is parsed once: its rows
    count +1 for their own fetch and -1 for the next, so unchanged rows cancel out in one aggregation.
    """
    pagination = trace_pagination(summarise_pages(pages))
    fetches = materialize(
        ordered_groups(
            loaded_fetches(fetch_outcomes(pagination)), ["source_id"], ["fetched_at"]
        )
        .with_previous(
            previous_fetched_at=F.col("fetched_at"), previous_rows=F.col("rows_read")
        )
        .with_next(next_fetched_at=F.col("fetched_at"))
        .rows.where("previous_fetched_at IS NOT NULL OR next_fetched_at IS NOT NULL")
    )
    comparisons = fetches.selectExpr(
        *FETCH_KEY,
        "if(previous_fetched_at IS NULL, NULL, fetched_at) AS counts_for",
        "next_fetched_at",
    )
    rows = explode_pages(
        select_loaded_pages(pages, pagination, comparisons),
        "source_id",
        "counts_for",
        "next_fetched_at",
    )
    changes = (
        rows.selectExpr(
            "source_id",
            *ORDER_COLUMNS,
            "stack(2, counts_for, 1, next_fetched_at, -1) AS (fetched_at, n)",
        )
        .where("fetched_at IS NOT NULL")
        .groupBy(*FETCH_KEY, *ORDER_COLUMNS)
        .agg(F.sum("n").alias("surplus"))
        .groupBy(*FETCH_KEY)
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS added_rows"),
            F.expr("sum(greatest(-surplus, 0)) AS removed_rows"),
        )
    )
    return fetches.join(changes, list(FETCH_KEY)).select(
        *FETCH_KEY,
        "previous_fetched_at",
        F.col("previous_rows").alias("rows_before"),
        F.col("rows_read").alias("rows_after"),
        "added_rows",
        "removed_rows",
        (F.col("rows_read") < F.col("previous_rows") * min_ratio).alias("suspicious"),
    )


def profile_json_keys(pages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type in the loaded fetches: counts, first occurrence and whether declared.

    `not_in_first_row` counts the values a loader would lose if it inferred the schema from a fetch's first object.
    """
    pagination = trace_pagination(summarise_pages(pages))
    loaded = select_loaded_pages(
        pages,
        pagination,
        materialize(loaded_fetches(fetch_outcomes(pagination)).select(*FETCH_KEY)),
    )
    parsed = json_text.parse_strict(
        json_text.quote_numbers(json_text.tag_strings("body")),
        "array<map<string, string>>",
    )
    objects = loaded.select(
        *FETCH_KEY, "rows_before", F.posexplode(parsed).alias("place", "object")
    )
    # Keep only the last entry of a duplicate key. Duplicates are rare, so most objects skip the deduplication.
    deduped_entries = """
        if(size(array_distinct(map_keys(object))) = size(object),
           map_entries(object),
           filter(map_entries(object),
                  (entry, at) -> array_position(reverse(map_keys(object)), entry.key) = size(object) - at))"""
    entries = objects.selectExpr(
        *FETCH_KEY, "rows_before + place = 0 AS is_first", f"inline({deduped_entries})"
    )
    per_fetch = entries.groupBy(
        *FETCH_KEY, "key", json_text.json_type("value").alias("json_type")
    ).agg(F.count("*").alias("objects"), F.max("is_first").alias("is_first"))
    # Window partitions stay small: a key has at most one row for each of the six JSON types.
    in_first_row = F.max("is_first").over(Window.partitionBy(*FETCH_KEY, "key"))
    key_profile = (
        per_fetch.withColumn("in_first_row", in_first_row)
        .groupBy(json_text.strip_tag("key").alias("key_name"), "json_type")
        .agg(
            F.sum("objects").alias("objects"),
            F.count_distinct("source_id").alias("sources"),
            F.min("fetched_at").alias("first_seen"),
            F.expr("sum(if(in_first_row, 0, objects)) AS not_in_first_row"),
        )
    )
    return key_profile.withColumn("declared", F.col("key_name").isin(*ORDER_COLUMNS))
