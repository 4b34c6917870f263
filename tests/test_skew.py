"""Tests that skew-handling operators match their standard equivalents and distribute hot keys across tasks."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import components
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import ordered_groups
from tests.support import (
    make_multiset,
    get_physical_plan,
    rows_moved,
    collect_row_multiset,
)


def make_skewed_df(spark, num_rows=30_000):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(num_rows, numPartitions=10).selectExpr(
        "id", key_expr, "if(id % 7 = 0 AND id < 300, id, NULL) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_when_too_large_to_broadcast(
    strained_spark, how
):
    skewed_df = make_skewed_df(strained_spark)
    lookup_df = strained_spark.range(1000).selectExpr("id % 500 AS key", "id AS found")
    assert collect_row_multiset(
        lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_row_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("busy", ["key = 0", "key IS NULL"])
def test_identical_hot_key_rows_are_spread_across_partitions(strained_spark, busy):
    skewed_df = make_skewed_df(strained_spark).select("key")
    lookup_df = strained_spark.range(1000).selectExpr("id AS key", "id")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert max(collect_row_multiset(joined_df.where(busy), "task").values()) <= 6000


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3m")
    skewed_df = make_skewed_df(session, 300).selectExpr("string(key) AS key")
    small_lookup_df, large_lookup_df = (
        session.range(100).selectExpr(f"repeat(id, {repetitions}) AS key")
        for repetitions in (1, 20000)
    )
    assert "_salt" not in get_physical_plan(
        lookup_join(skewed_df, small_lookup_df, ["key"])
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        lookup_join(skewed_df, large_lookup_df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_unmatched_rows_skip_shuffle_even_when_join_key_types_differ(
    spark, strained_spark, how
):
    def build_join(session):
        lookup_df = session.range(0, 50_000, 100).selectExpr("int(id) AS id")
        return lookup_join(session.range(50_000), lookup_df, ["id"], how)

    with rows_moved(spark) as metrics:
        actual = collect_row_multiset(build_join(strained_spark))
    assert (
        actual == collect_row_multiset(build_join(spark)) and metrics["shuffled"] < 3000
    )


def test_large_side_of_salted_join_is_computed_once(strained_spark):
    large_df = strained_spark.range(100_000).selectExpr("id % 100 AS id").distinct()
    with rows_moved(strained_spark) as metrics:
        assert lookup_join(large_df, strained_spark.range(10), ["id"]).count() == 100
    assert metrics["read"] < 110_000


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "global"])
def test_sliced_windows_match_standard_windows(strained_spark, keys):
    skewed_df = make_skewed_df(strained_spark, 3000)
    value_col = F.col("value")
    groups = ordered_groups(skewed_df, keys, [F.desc("id")])
    assert groups.split_groups
    sliced_groups = (
        groups.with_previous(previous=value_col)
        .where("id % 5 > 0")
        .with_next(next=value_col)
        .with_sums_before(before=value_col, rank=F.lit(1))
        .with_sums_after(after=value_col)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = (
        skewed_df.withColumn("previous", F.last(value_col, True).over(preceding_window))
        .where("id % 5 > 0")
        .withColumn("next", F.last(value_col, True).over(following_window))
        .withColumns(
            {
                "before": F.sum(value_col).over(preceding_window),
                "rank": F.count("*").over(preceding_window),
            }
        )
        .withColumn("after", F.sum(value_col).over(following_window))
        .fillna(0, ["before", "after"])
    )
    assert collect_row_multiset(sliced_groups.rows) == collect_row_multiset(expected_df)


def test_large_groups_are_split_across_slices(strained_spark):
    groups = ordered_groups(make_skewed_df(strained_spark), ["key"], ["id"])
    assert max(collect_row_multiset(groups.sliced, "_slice").values()) < 9000


def brute_force_connected_components(edges):
    component_by_node = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (a, b) for a, b in edges if component_by_node[a] != component_by_node[b]
    ]:
        for a, b in unconverged_edges:
            component_by_node[a] = component_by_node[b] = min(
                component_by_node[a], component_by_node[b]
            )
    return make_multiset(*component_by_node.items())


def make_edges_df(spark, edges):
    return spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))


def test_connected_components_match_brute_force_on_random_graph_with_hub(
    strained_spark,
):
    rng = Random(4)
    edges = [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(170)]
    edges = [(a, b) for a, b in edges if a != b] + [
        ("the hub", f"spoke{n}") for n in range(100)
    ]
    assert collect_row_multiset(
        connected_components(make_edges_df(strained_spark, edges))
    ) == brute_force_connected_components(edges)


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    nodes = [f"n{n:03d}" for n in range(512)]
    Random(5).shuffle(nodes)
    materialize_calls = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda edges_df: materialize_calls.append(1) or original_materialize(edges_df),
    )
    components_df = connected_components(
        make_edges_df(spark, list(zip(nodes, nodes[1:])))
    )
    assert collect_row_multiset(components_df) == make_multiset(
        *((node, "n000") for node in nodes)
    )
    assert len(materialize_calls) <= 14
