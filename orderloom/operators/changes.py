"""Detect changes between two snapshots of a published table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spend_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return customers inserted, updated or deleted between two spend snapshots, with their old and new totals."""
    before = old_df.selectExpr(
        "customer_id", "total_spend_eur AS old_total_eur", "true AS in_old"
    )
    after = new_df.selectExpr(
        "customer_id", "total_spend_eur AS new_total_eur", "true AS in_new"
    )
    action_expr = """
        CASE WHEN in_old IS NULL THEN 'inserted'
             WHEN in_new IS NULL THEN 'deleted'
             WHEN old_total_eur IS DISTINCT FROM new_total_eur THEN 'updated'
        END AS action"""
    joined_df = before.join(after, "customer_id", "full")
    return joined_df.selectExpr(
        "customer_id", action_expr, "old_total_eur", "new_total_eur"
    ).where("action IS NOT NULL")


def daily_revenue_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each day and country whose line count or revenue changed. A missing row counts as 0 lines."""
    before = old_df.selectExpr(
        "day", "country", "lines AS old_lines", "revenue_eur AS old_revenue_eur"
    )
    after = new_df.selectExpr(
        "day", "country", "lines AS new_lines", "revenue_eur AS new_revenue_eur"
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("day", "country")
        .agg(
            F.expr("coalesce(max(old_lines), 0) AS old_lines"),
            F.expr("coalesce(max(new_lines), 0) AS new_lines"),
            F.max("old_revenue_eur").alias("old_revenue_eur"),
            F.max("new_revenue_eur").alias("new_revenue_eur"),
        )
        .where(
            "old_lines <> new_lines OR old_revenue_eur IS DISTINCT FROM new_revenue_eur"
        )
    )
