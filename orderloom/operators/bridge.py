"""Revenue bridge: break down the change in revenue between consecutive builds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import REVENUE_CATEGORIES
from orderloom.functions.money import round_to_cents
from orderloom.operators.conversion import with_eur_amount
from orderloom.operators.feed import get_lines_to_upsert
from orderloom.operators.joins import lookup_join
from orderloom.operators.tallies import signed
from orderloom.operators.totals import revenue_lines
from orderloom.schemas import LINE_KEY
from orderloom.sources.scratch import ensure_materialized

_VALUATION_COLUMNS = (
    *LINE_KEY,
    "country",
    "currency",
    "fx_reference_date",
    "line_total",
)
_BRIDGE_STEP_EXPR = "CASE WHEN min(sign) > 0 THEN 'added' WHEN max(sign) < 0 THEN 'removed' ELSE 'corrected' END AS step"


def revenue_bridge(
    clean_df: DataFrame,
    latest_df: DataFrame,
    old_rates: DataFrame,
    new_rates: DataFrame,
    categories: Sequence[str] = REVENUE_CATEGORIES,
) -> DataFrame:
    """Reconcile revenue per country from `clean_df` at `old_rates` to `latest_df` applied on top at `new_rates`.

    The change is split into added, removed and corrected lines, all at the old rates, followed by the exchange rate
    effect. Lines that cannot be converted count as 0. Only lines affected by `latest_df` are grouped by key; the rest
    are aggregated directly by country. `latest_df` must be materialized.
    """

    def convert_at_both_rates(lines: DataFrame) -> DataFrame:
        return with_eur_amount(
            with_eur_amount(lines, old_rates, "at_old"), new_rates, "at_new"
        )

    old_lines = ensure_materialized(
        revenue_lines(clean_df, categories).select(*_VALUATION_COLUMNS)
    )
    upserts = revenue_lines(get_lines_to_upsert(latest_df), categories).select(
        *_VALUATION_COLUMNS
    )
    deltas = (
        convert_at_both_rates(
            signed(
                upserts,
                lookup_join(
                    old_lines, latest_df.select(*LINE_KEY), LINE_KEY, "left_semi"
                ),
            )
        )
        .groupBy("country", *LINE_KEY)
        .agg(
            F.expr(_BRIDGE_STEP_EXPR),
            *(
                F.expr(f"sum(if(sign < 0, -{amount}, {amount})) AS {amount}")
                for amount in ("at_old", "at_new")
            ),
        )
    )
    opening = convert_at_both_rates(old_lines).selectExpr(
        "country", "'opening' AS step", "at_old", "at_new"
    )
    steps = ("opening", "added", "removed", "corrected")
    return (
        opening.unionByName(deltas.drop(*LINE_KEY))
        .groupBy("country")
        .agg(
            *(
                round_to_cents(
                    _decimal_sum(f"if(step = '{step}', at_old, NULL)")
                ).alias(f"{step}_eur")
                for step in steps
            ),
            round_to_cents(_decimal_sum("at_new") - _decimal_sum("at_old")).alias(
                "rate_effect_eur"
            ),
            round_to_cents(_decimal_sum("at_new")).alias("closing_eur"),
        )
    )


def _decimal_sum(amount_expr: str) -> Column:
    """Sum at one digit below the maximum precision, so subtracting two totals preserves all 16 decimal places."""
    return F.expr(f"cast(coalesce(sum({amount_expr}), 0) AS DECIMAL(37,16))")
