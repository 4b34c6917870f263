"""Revenue that the totals miss or double-count because of exact string matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import REVENUE_CATEGORIES, REVENUE_THRESHOLD
from orderloom.functions.keys import content_hash, all_non_empty
from orderloom.functions.money import sum_eur, exceeds_threshold, round_to_cents
from orderloom.functions.parsing import DATE
from orderloom.operators.cleaning import valid_lines, with_line_total
from orderloom.operators.conversion import convert_to_eur
from orderloom.operators.totals import completed_lines, revenue_lines
from orderloom.schemas import LINE_KEY, ORDER_COLUMNS


def repaired_values(categories: Sequence[str]) -> dict[str, Column]:
    """Return expressions that repair formatting errors in raw orders. Ambiguous values such as `1,234` are kept."""

    def trim_column(column: str) -> Column:
        return F.btrim(column, F.lit(" \t\r\n"))

    canonical_categories = [
        F.when(F.lower(trim_column("category")) == name.lower(), name)
        for name in categories
    ]
    return {
        "status": F.lower(trim_column("status")),
        "currency": F.upper(trim_column("currency")),
        "country": F.upper(trim_column("country")),
        "category": F.coalesce(*canonical_categories, "category"),
        "unit_price": F.regexp_replace(
            trim_column("unit_price"), r"^(\d+),(\d\d?)\z", "$1.$2"
        ),
        "order_ts": F.regexp_replace(trim_column("order_ts"), f"^({DATE}) ", "$1T"),
        "fx_reference_date": F.regexp_replace(
            trim_column("fx_reference_date"), r"^(\d\d)\.(\d\d)\.(\d{4})\z", "$3-$2-$1"
        ),
    }


def recoverable_revenue(
    raw: DataFrame,
    rates: DataFrame,
    categories: Sequence[str] = REVENUE_CATEGORIES,
    threshold: int = REVENUE_THRESHOLD,
) -> DataFrame:
    """Compare each country's published revenue with its revenue after `repaired_values`, flagging threshold crossings.

    The original and repaired variants of a row are cleaned together. Most rows need no repair, so their two variants
    are combined before the shuffle.
    """
    variants = raw.withColumn("mended", F.explode(F.lit([False, True]))).withColumns(
        {
            name: F.when(F.col("mended"), value).otherwise(raw[name])
            for name, value in repaired_values(categories).items()
        }
    )
    lines = (
        revenue_lines(valid_lines(variants, "mended"), categories)
        .groupBy(*ORDER_COLUMNS)
        .agg(F.expr("any(NOT mended) AS as_sent"), F.expr("any(mended) AS as_mended"))
    )
    published = F.expr("sum(amount_eur) FILTER (WHERE as_sent)")
    repaired = F.expr("sum(amount_eur) FILTER (WHERE as_mended)")
    change = F.zeroifnull(round_to_cents(repaired)) - F.zeroifnull(
        round_to_cents(published)
    )
    return (
        convert_to_eur(with_line_total(lines), rates)
        .groupBy("country")
        .agg(
            round_to_cents(published).alias("published_eur"),
            round_to_cents(repaired).alias("mended_eur"),
            round_to_cents(change).alias("change_eur"),
            (
                exceeds_threshold(published, threshold)
                != exceeds_threshold(repaired, threshold)
            ).alias("flips_threshold"),
        )
    )


def double_counted_lines(converted: DataFrame) -> DataFrame:
    """Return each (order_id, sku) with multiple completed lines, the columns that differ and the excess amount.

    The excess is the total minus the largest line. Columns are compared by hash to avoid shuffling long strings.
    """
    compared_columns = sorted(set(ORDER_COLUMNS) - set(LINE_KEY))
    differing = (
        F.when(F.min(content_hash([name])) < F.max(content_hash([name])), name)
        for name in compared_columns
    )
    return (
        completed_lines(converted)
        .where(all_non_empty(*LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing).alias("differing_columns"),
            sum_eur().alias("counted_eur"),
            round_to_cents(F.sum("amount_eur") - F.max("amount_eur")).alias(
                "excess_eur"
            ),
        )
        .where("versions > 1")
    )
