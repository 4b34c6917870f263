"""Propose repairs for issues the fixed cleaning rules miss: missing customers and categories, and duplicate orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import COMPLETED, UNKNOWN_CATEGORY
from orderloom.functions.keys import content_hash, normalize_email, all_non_empty
from orderloom.functions.money import sum_eur
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import ordered_groups
from orderloom.sources.scratch import materialize


def recover_customers(clean: DataFrame) -> DataFrame:
    """Return lines with no customer ID, inferring it from an unambiguous match on order ID or, failing that, email."""
    match_keys = {
        "order": F.when(all_non_empty("order_id"), F.col("order_id")),
        "email": normalize_email("customer_email"),
    }
    output_columns = ("order_id", "sku", "customer_email", "currency", "line_total")
    orphan_struct = F.when(
        F.col("customer_id").isNull(), F.struct(*output_columns)
    ).alias("orphan")
    lines = materialize(
        clean.withColumns(match_keys).select("customer_id", *match_keys, orphan_struct)
    )
    orphan_lines = materialize(
        lines.where("customer_id IS NULL").select("orphan.*", *match_keys)
    )
    # Only look up keys from lines with no customer ID, to keep the lookup table small.
    required_keys = materialize(
        orphan_lines.unpivot([], list(match_keys), "method", "clue").dropna().distinct()
    )
    known_keys = lines.where("customer_id IS NOT NULL").unpivot(
        "customer_id", list(match_keys), "method", "clue"
    )
    customer_lookup = materialize(
        lookup_join(known_keys, required_keys, ["method", "clue"], "left_semi")
        .groupBy("method", "clue")
        .agg(
            F.expr(
                "if(min(customer_id) = max(customer_id), min(customer_id), NULL) AS customer"
            )
        )
    )
    for method in match_keys:
        matches = customer_lookup.where(F.col("method") == method).selectExpr(
            f"clue AS `{method}`", f"customer AS by_{method}"
        )
        orphan_lines = lookup_join(orphan_lines, matches, [method])
    return orphan_lines.selectExpr(
        *output_columns,
        "coalesce(by_order, by_email) AS recovered_customer_id",
        "CASE WHEN by_order IS NOT NULL THEN 'order' WHEN by_email IS NOT NULL THEN 'email' ELSE 'none' END AS method",
    )


def most_frequent_category() -> Column:
    """Aggregate a SKU's (category, lines) rows to its most frequent known category, breaking ties lexicographically."""
    return F.expr(f"""
        min_by(struct(category, lines), struct(-lines, category))
        FILTER (WHERE category NOT IN ('{UNKNOWN_CATEGORY}', ''))""")


def propose_categories(converted: DataFrame) -> DataFrame:
    """Propose the most frequent known category for each SKU with unknown-category lines, with the affected revenue."""
    is_unknown = f"category = '{UNKNOWN_CATEGORY}'"
    category_stats = (
        converted.where(all_non_empty("sku"))
        .groupBy("sku", "category")
        .agg(
            F.count("*").alias("lines"),
            F.expr(
                f"sum(amount_eur) FILTER (WHERE {is_unknown} AND status = '{COMPLETED}') AS unknown_amount"
            ),
        )
    )
    sku_stats = category_stats.groupBy("sku").agg(
        F.expr(f"sum(lines) FILTER (WHERE {is_unknown}) AS unknown_lines"),
        most_frequent_category().alias("proposal"),
        sum_eur("unknown_amount").alias("unknown_revenue_eur"),
    )
    return sku_stats.where("unknown_lines > 0").selectExpr(
        "sku",
        "unknown_lines",
        "proposal.category AS proposed_category",
        "coalesce(proposal.lines, 0) AS supporting_lines",
        "unknown_revenue_eur",
    )


def resubmitted_orders(clean: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find orders placed at most `within_seconds` after the same customer's previous order with the same basket.

    Baskets are compared by size and a 128-bit fingerprint of their distinct items. The fingerprint is built by
    aggregation, so an order's items never need to be collected in one partition, however large the order.
    """
    item_columns = ("sku", "qty", "unit_price", "currency")
    items = (
        clean.where(F.col("customer_id").isNotNull() & all_non_empty("order_id"))
        .groupBy("customer_id", "order_id", *item_columns)
        .agg(F.min("order_ts").alias("order_ts"))
    )
    fingerprint = (
        F.bit_xor(content_hash(item_columns, seed)).alias(f"half_{seed}")
        for seed in (1, 2)
    )
    basket = F.struct(F.count("*").alias("items"), *fingerprint)
    orders = items.groupBy("customer_id", "order_id").agg(
        F.min("order_ts").alias("order_ts"), basket.alias("basket")
    )
    lagged_orders = ordered_groups(
        orders, ["customer_id", "basket"], ["order_ts", "order_id"]
    ).with_previous(previous_order_id=F.col("order_id"), previous_ts=F.col("order_ts"))
    gaps = lagged_orders.rows.withColumn(
        "gap", F.expr("cast(order_ts - previous_ts AS DECIMAL(20,6))")
    )
    return gaps.where(F.col("gap") <= within_seconds).selectExpr(
        "customer_id",
        "order_id",
        "previous_order_id",
        "bigint(floor(gap)) AS gap_seconds",
    )
