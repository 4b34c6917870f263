"""Market basket analysis: exact product co-occurrence counts without exploding large baskets into all pairs.

Three optimizations limit the work:

1. Support pruning: a SKU in fewer than `min_orders` baskets cannot be in a frequent pair and is dropped.
2. Prefix filtering, as in set-similarity joins (Chaudhuri et al., ICDE 2006): each SKU's `min_orders` - 1 largest
   baskets are deferred. A frequent pair is still generated from its smallest shared basket, and the deferred baskets
   are then probed for that pair only. An order containing a third of all lines therefore generates no pairs.
3. Tiling: the rest of each basket is split into tiles of bounded size, so no single task pairs an entire large basket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.keys import all_non_empty
from orderloom.operators.joins import lookup_join
from orderloom.operators.totals import completed_lines
from orderloom.schemas import LINE_KEY
from orderloom.sources.scratch import materialize

_PAIR = ("sku_a", "sku_b")


def frequent_pairs(
    lines: DataFrame, min_orders: int = 3, tile_width: int = 64
) -> DataFrame:
    """Return SKU pairs that co-occur in at least `min_orders` completed orders, with their lift.

    Baskets with more than `tile_width` SKUs are treated as large. This affects partitioning only, not the result.
    """
    items = materialize(
        completed_lines(lines)
        .where(all_non_empty(*LINE_KEY))
        .select(*LINE_KEY)
        .distinct()
    )
    sized_items = lookup_join(
        items, _find_large_baskets(items, tile_width), ["order_id"]
    )
    skus = materialize(_frequent_skus(items, sized_items, min_orders))

    prefix_items = lookup_join(sized_items, skus, ["sku"], "inner").where(
        "held_back IS NULL OR NOT array_contains(held_back.order_id, order_id)"
    )
    large_baskets = _find_large_baskets(
        prefix_items.where("width IS NOT NULL"), tile_width
    )
    pairs = _count_in_tiles(
        lookup_join(prefix_items.select(*LINE_KEY), large_baskets, ["order_id"]),
        tile_width,
    )
    for sku_column, side in zip(_PAIR, "ab"):
        pairs = lookup_join(
            pairs,
            skus.toDF(sku_column, f"orders_{side}", f"held_back_{side}"),
            [sku_column],
            "inner",
        )
    # The count is already final unless both SKUs have deferred baskets.
    candidates = materialize(
        pairs.where(
            f"met >= {min_orders} OR held_back_a IS NOT NULL AND held_back_b IS NOT NULL"
        )
    )

    counts = candidates.join(
        _count_deferred_pairs(candidates, sized_items), list(_PAIR), "left"
    ).selectExpr(
        *_PAIR, "met + coalesce(found, 0) AS pair_orders", "orders_a", "orders_b"
    )
    basket_count = items.selectExpr("double(count(DISTINCT order_id))").scalar()
    lift = (
        F.col("pair_orders")
        * basket_count
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return counts.where(F.col("pair_orders") >= min_orders).withColumn("lift", lift)


def _find_large_baskets(items: DataFrame, tile_width: int) -> DataFrame:
    return materialize(
        items.groupBy("order_id")
        .agg(F.count("*").alias("width"))
        .where(F.col("width") > tile_width)
    )


def _frequent_skus(
    items: DataFrame, sized_items: DataFrame, min_orders: int
) -> DataFrame:
    """Return frequent SKUs with their order count and deferred baskets (`held_back`: smallest first, null if none)."""
    order_counts = (
        items.groupBy("sku")
        .agg(F.count("*").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    rank = F.row_number().over(
        Window.partitionBy("sku").orderBy(F.desc("width"), F.desc("order_id"))
    )
    largest_df = (
        sized_items.where("width IS NOT NULL")
        .withColumn("rank", rank)
        .where(F.col("rank") < min_orders)
    )
    deferred_df = largest_df.groupBy("sku").agg(
        F.expr("sort_array(collect_list(struct(width, order_id))) AS held_back")
    )
    return order_counts.join(deferred_df, "sku", "left")


def _count_in_tiles(items: DataFrame, tile_width: int) -> DataFrame:
    """Count co-occurrences as `met`. A large basket's SKUs are hashed into buckets, with one tile per bucket pair."""
    num_buckets_expr = f"int(coalesce(ceil(width / {tile_width}), 1))"
    bucketed_items = items.selectExpr(
        *LINE_KEY,
        f"pmod(xxhash64(sku), {num_buckets_expr}) AS strip",
        f"explode(sequence(0, {num_buckets_expr} - 1)) AS other",
    )
    tiles = bucketed_items.groupBy(
        "order_id", F.least("strip", "other"), F.greatest("strip", "other")
    ).agg(
        F.expr("collect_list(sku) FILTER (WHERE strip <= other) AS across"),
        F.expr("collect_list(sku) FILTER (WHERE strip >= other) AS down"),
        F.expr("every(strip = other) AS diagonal"),
    )
    exploded_df = tiles.withColumn("x", F.explode("across")).withColumn(
        "y", F.explode("down")
    )
    pairs = exploded_df.where("x < y OR NOT diagonal").selectExpr(
        "least(x, y) AS sku_a", "greatest(x, y) AS sku_b"
    )
    return pairs.groupBy(*_PAIR).agg(F.count("*").alias("met"))


def _count_deferred_pairs(candidates: DataFrame, sized_items: DataFrame) -> DataFrame:
    """Count each pair's co-occurrences in deferred baskets as `found`.

    Of the two deferred lists, the one starting with the smaller basket contains every shared basket not yet counted.
    """
    probes = candidates.where(
        "held_back_a IS NOT NULL AND held_back_b IS NOT NULL"
    ).selectExpr(
        *_PAIR,
        "explode(least(held_back_a, held_back_b).order_id) AS order_id",
        "if(held_back_a <= held_back_b, sku_b, sku_a) AS sku",
    )
    matches = lookup_join(
        probes,
        sized_items.where("width IS NOT NULL").select(*LINE_KEY),
        LINE_KEY,
        "left_semi",
    )
    return matches.groupBy(*_PAIR).agg(F.count("*").alias("found"))
