"""Cluster large groups of near-duplicates in one pass, without pairwise comparisons.

The *core* of a bucket of sets is the c columns present in a majority of them. Two sets missing m and n core columns
share at least c - m - n columns. At a Jaccard threshold of p / q, they match if p + q times their overlap is at least
p times the sum of their sizes. This is guaranteed if each set, with size s, satisfies its half of the bound:

    (p + q) m + p s <= (p + q) c / 2

The sets that satisfy it therefore form a clique, which can be found in a single pass. Any core yields only true
matches; a poor core just leaves more sets to compare pairwise.

When only connected components are needed, a *star* works as well as a clique and covers twice the radius. It contains
all sets that match the hub, which is the set nearest the core.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize


def find_cliques(
    rows: DataFrame, crowded_homes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the `digest` and `clique` of each set close enough to the core of a hot bucket in `crowded_homes`.

    `rows` holds each set's `digest`, `n_shingles`, shared `columns`, and `home`, the column used as its bucket key.
    A near-duplicate missing its group's home column falls in another bucket, so each set is tested against two cores:
    that of its own bucket, and that of the largest bucket whose core contains the set's `home`.
    """
    cores = _compute_cores(lookup_join(rows, crowded_homes, ["home"], "left_semi"))
    p = ratio.numerator
    q = ratio.denominator
    core_size = F.size("core").cast("bigint")
    num_missing = core_size - _intersection_size("core")
    return _assign_to_cliques(
        rows,
        cores,
        2 * ((p + q) * num_missing + p * F.col("n_shingles")) <= (p + q) * core_size,
    )


def find_stars(rows: DataFrame, crowded_homes: DataFrame, ratio: Fraction) -> DataFrame:
    """Like `find_cliques`, but sets in the same `clique` are only guaranteed to be connected through their hub."""
    members = lookup_join(rows, crowded_homes, ["home"], "left_semi")
    cores = _compute_cores(members)
    distance = F.col("n_shingles") - 2 * _intersection_size("core")
    nearest = F.min_by(
        F.struct("columns", "n_shingles"), F.struct(distance, "digest")
    ).alias("hub")
    hubs = (
        lookup_join(members.withColumnRenamed("home", "clique"), cores, ["clique"])
        .groupBy("clique")
        .agg(nearest)
    )
    p, q = ratio.numerator, ratio.denominator
    matches_hub = (p + q) * _intersection_size("hub.columns") >= p * (
        F.col("n_shingles") + F.col("hub.n_shingles")
    )
    return _assign_to_cliques(
        rows, materialize(cores.join(hubs, "clique")), matches_hub
    )


def compute_clique_links(members: DataFrame) -> DataFrame:
    """Return each `node`, its clique's `root` and its `links` count, from materialized (clique, node, copies) rows."""
    totals = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents")
    )
    with_totals = lookup_join(
        members.select("clique", "node", "copies"), materialize(totals), ["clique"]
    )
    return with_totals.selectExpr("node", "root", "documents - copies AS links")


def _compute_cores(rows: DataFrame) -> DataFrame:
    """Return each bucket's key (`clique`), row count (`crowd`) and majority columns (`core`).

    A core is less than twice the mean length of the bucket's `columns` arrays.
    """
    column_counts = materialize(
        rows.select("home", F.explode("columns").alias("column"))
        .groupBy("home", "column")
        .count()
    )
    bucket_sizes = column_counts.where("home = column").select(
        "home", F.col("count").alias("crowd")
    )
    majority = lookup_join(column_counts, bucket_sizes, ["home"]).where(
        "2 * count > crowd"
    )
    cores = majority.groupBy(F.col("home").alias("clique"), "crowd").agg(
        F.collect_list("column").alias("core")
    )
    return materialize(cores)


def _assign_to_cliques(
    rows: DataFrame, cores: DataFrame, is_member: Column
) -> DataFrame:
    """Test each set against at most two materialized `cores` and pick the largest bucket where `is_member` holds."""
    largest = F.max_by("clique", F.struct("crowd", "clique")).alias("clique")
    largest_by_home = (
        cores.select(F.explode("core").alias("home"), "clique", "crowd")
        .groupBy("home")
        .agg(largest)
    )
    cliques_by_home = materialize(
        largest_by_home.union(cores.select("clique", "clique")).distinct()
    )
    candidates = lookup_join(
        lookup_join(rows, cliques_by_home, ["home"], "inner"),
        cores,
        ["clique"],
        "inner",
    )
    return candidates.where(is_member).groupBy("digest").agg(largest)


def _intersection_size(other_column: str) -> Column:
    return F.size(F.array_intersect("columns", other_column)).cast("bigint")
