"""Tests that per-task aggregation size stays bounded regardless of key cardinality and file layout."""

import pytest
from pyspark.sql import functions as F

from orderloom.cli import PLANS
from orderloom.operators.grouping import count_copies
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_multiset,
    largest_task,
    make_order,
    collect_row_multiset,
    write_input_tables,
)

ROWS_PER_TASK = 2000


@pytest.fixture(scope="module")
def cramped_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.orderloom.rowsPerTask", ROWS_PER_TASK)
    return session


@pytest.fixture(scope="module")
def distinct_dir(tmp_path_factory):
    lines = [make_order(order_id=f"o{i}") for i in range(6 * ROWS_PER_TASK)]
    return write_input_tables(
        tmp_path_factory.mktemp("distinct"),
        **{**make_edge_case_tables(), "orders_raw": lines},
    )


def test_cube_distributes_high_cardinality_rollups_across_tasks(
    cramped_spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path, orders_raw=[make_order(customer_id=f"{i}") for i in range(1000)]
    )
    with largest_task(cramped_spark) as peak_metrics:
        cube = collect_row_multiset(
            PLANS["revenue_cube"](cramped_spark, input_dir),
            "rolled_up",
            "lines",
            "customers",
            "revenue_eur",
        )
    assert cube == make_multiset(
        *((grouping_id, 1000, 1000, 10_000) for grouping_id in range(16))
    )
    assert 0 < peak_metrics["groups"] < 1.5 * ROWS_PER_TASK


def test_counts_hot_key_duplicates_without_shuffle_skew(cramped_spark):
    column_exprs = (
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 7000 END AS a",
        "if(id % 3 = 1, 'x', NULL) AS b",
    )
    skewed_df = cramped_spark.range(30_000, numPartitions=10).selectExpr(*column_exprs)
    with largest_task(cramped_spark) as peak_metrics:
        counts = collect_row_multiset(count_copies(skewed_df))
    assert counts == collect_row_multiset(skewed_df.groupBy("a", "b").count())
    assert 0 < peak_metrics["received"] < 1.5 * ROWS_PER_TASK


def test_sums_counts_of_hot_and_rare_variants_after_normalisation(cramped_spark):
    skewed_df = cramped_spark.range(10_000).selectExpr("if(id < 3, 'A', 'a') AS text")
    counts_df = count_copies(
        skewed_df, lambda df: df.withColumn("text", F.lower("text"))
    )
    assert collect_row_multiset(counts_df) == make_multiset(("a", 10_000))
