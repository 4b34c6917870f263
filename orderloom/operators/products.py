"""Resolve the SKU and name variants in orders to one canonical SKU and name per product.

Each variant is compared only with the most frequent variant for its SKU or name. Avoiding pairwise comparison keeps
the cost linear rather than quadratic in the number of variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize


def resolve_products(
    raw: DataFrame, max_edits: int = 2, min_frequency_ratio: int = 10
) -> DataFrame:
    """Map each distinct (sku, product_name) to its canonical product, with match types `sku_match` and `name_match`.

    SKUs that differ only in case or padding resolve to one product, which takes its most frequent name. A SKU is
    `misspelt` if it is within `max_edits` of the most frequent SKU with the same name and that SKU has at least
    `min_frequency_ratio` times as many rows. Changes that only substitute digits for digits are excluded, as they
    distinguish related products. A missing SKU is `inferred` if the name belongs to exactly one product.

    A name is `misspelt` if it is within `max_edits` of the canonical name and has the same digits, since a different
    model number means a different product. Otherwise it is `different`.
    """
    variants = materialize(
        raw.groupBy("sku", "product_name")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "code": F.expr(r"nullif(upper(btrim(sku, ' \t\r\n')), '')"),
                "words": _normalize_name("product_name"),
            }
        )
    )
    products = materialize(_products_by_code(variants, max_edits, min_frequency_ratio))
    resolved_by_code = lookup_join(
        variants.where("code IS NOT NULL"), products, ["code"]
    )

    distinct_products = products.where("code = product.sku").select(
        "product", F.col("product.words").alias("words")
    )
    names = distinct_products.groupBy("words").agg(
        F.min("product").alias("product"), F.count("*").alias("namesakes")
    )
    resolved_by_name = lookup_join(
        variants.where("code IS NULL"),
        names.where("namesakes = 1").drop("namesakes"),
        ["words"],
    )

    return resolved_by_code.unionByName(resolved_by_name).selectExpr(
        "sku",
        "product_name",
        "n_rows",
        "product.sku AS resolved_sku",
        "product.name AS resolved_name",
        """CASE WHEN product IS NULL THEN 'unknown'
                WHEN code IS NULL THEN 'inferred'
                WHEN sku = product.sku THEN 'same'
                WHEN code = product.sku THEN 'formatting'
                ELSE 'misspelt'
           END AS sku_match""",
        rf"""CASE WHEN words IS NULL THEN 'missing'
                 WHEN product IS NULL THEN 'unknown'
                 WHEN product_name = product.name THEN 'same'
                 WHEN words = product.words THEN 'formatting'
                 WHEN regexp_replace(words, r'\D', '') = regexp_replace(product.words, r'\D', '')
                      AND levenshtein(words, product.words, {max_edits}) >= 0 THEN 'misspelt'
                 ELSE 'different'
            END AS name_match""",
    )


def _products_by_code(
    variants: DataFrame, max_edits: int, min_frequency_ratio: int
) -> DataFrame:
    """Map each `code` to a `product` struct of canonical SKU, canonical name and normalized name."""
    codes = materialize(
        variants.where("code IS NOT NULL")
        .groupBy("code", "product_name", "words")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("code")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(
                "min_by(product_name, struct(-n_rows, product_name)) FILTER (WHERE words IS NOT NULL) AS name"
            ),
        )
        .withColumn("words", _normalize_name("name"))
    )
    most_frequent_codes = (
        codes.where("words IS NOT NULL")
        .groupBy("words")
        .agg(
            F.expr(
                "min_by(struct(code, name, n_rows), struct(-n_rows, code)) AS leader"
            ),
            F.count("*").alias("codes"),
        )
        .where("codes > 1")
    )
    is_typo = f"""
        leader.n_rows >= {min_frequency_ratio} * n_rows AND levenshtein(code, leader.code, {max_edits}) >= 0
        AND regexp_replace(code, '[0-9]', '0') <> regexp_replace(leader.code, '[0-9]', '0')"""
    return lookup_join(codes, most_frequent_codes, ["words"]).selectExpr(
        "code",
        f"""if({is_typo},
               struct(leader.code AS sku, leader.name AS name, words),
               struct(code AS sku, name, words)) AS product""",
    )


def _normalize_name(column: str) -> Column:
    """Lowercase a name, collapse non-alphanumeric runs to single spaces and trim. Return null if it is then empty."""
    return F.expr(
        rf"nullif(trim(regexp_replace(lower({column}), r'[^\p{{L}}\p{{M}}\p{{N}}]+', ' ')), '')"
    )
