"""Tests for price bands, basket analysis and product resolution against brute-force results and handwritten cases."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random
from statistics import mean, pvariance

import pytest

from orderloom.operators import baskets
from orderloom.operators.baskets import frequent_pairs
from orderloom.operators.cleaning import clean_lines
from orderloom.operators.prices import price_bands
from orderloom.operators.products import resolve_products
from orderloom.plans.inputs import read_clean
from orderloom.sources.tables import read_table
from tests.support import make_multiset, make_df, make_order, collect_row_multiset


def assert_bands_equal_brute_force(clean_df):
    prices_by_key = defaultdict(list)
    for sku, currency, price in collect_row_multiset(
        clean_df, "sku", "currency", "unit_price"
    ).elements():
        if sku and currency:
            prices_by_key[sku, currency].append(Fraction(price))
    expected = {}
    for key, prices in prices_by_key.items():
        retained_prices, iterations = prices, 0
        while True:
            mean_price, variance = mean(retained_prices), pvariance(retained_prices)
            inliers = [
                price
                for price in retained_prices
                if (price - mean_price) ** 2 <= Fraction(49, 4) * variance
            ]
            if len(inliers) == len(retained_prices):
                break
            retained_prices, iterations = inliers, iterations + 1
        band = (
            min(retained_prices),
            max(retained_prices),
            pytest.approx(float(mean_price)),
        )
        expected[key] = (
            len(prices),
            len(prices) - len(retained_prices),
            iterations,
            *band,
        )
    assert {
        row[:2]: row[2:] for row in collect_row_multiset(price_bands(clean_df))
    } == expected
    return expected


def test_price_bands_match_brute_force_on_sample_data(spark, sample_dir):
    assert_bands_equal_brute_force(read_clean(spark, sample_dir))


def test_price_bands_match_brute_force_on_edge_case_and_empty_tables(
    strained_spark, awkward_dir, empty_dir
):
    assert assert_bands_equal_brute_force(read_clean(strained_spark, awkward_dir))
    assert not assert_bands_equal_brute_force(read_clean(strained_spark, empty_dir))


def test_price_bands_are_exact_at_outlier_threshold_and_within_a_bin(strained_spark):
    rng = Random(6)
    prices_by_sku = {
        "on the limit": ["0.0001"] * 49 + ["99999999999999.9999"] * 4,
        "past the limit": ["10"] * 50 + ["20"] * 4,
        "cascade": ["1"] * 30 + [str(10**power) for power in range(1, 13)],
        "one bin": ["1000000.0001"] * 30 + ["1000000.01", "1000001", "1000100"],
        "heavy tails": [
            f"{50000 + rng.gauss(0, 1) / max(rng.random(), 0.001):.4f}"
            for _ in range(1500)
        ],
    }
    lines = [
        make_order(order_id=str(n), sku=sku, unit_price=price)
        for sku in prices_by_sku
        for n, price in enumerate(prices_by_sku[sku])
    ]
    bands = assert_bands_equal_brute_force(
        clean_lines(make_df(strained_spark, "orders_raw", lines))
    )
    assert [bands[sku, "EUR"][1:3] for sku in list(prices_by_sku)[:4]] == [
        (0, 0),
        (4, 1),
        (12, 12),
        (3, 3),
    ]


def make_basket_lines_df(spark, basket_skus):
    lines = [
        make_order(order_id=str(n), sku=sku)
        for n, skus in enumerate(basket_skus)
        for sku in skus
    ]
    return make_df(spark, "orders_raw", lines)


@pytest.mark.parametrize(("min_orders", "tile_width"), [(1, 4), (2, 1), (3, 5), (5, 3)])
def test_frequent_pairs_match_brute_force_for_any_tile_width(
    spark, min_orders, tile_width
):
    rng = Random(min_orders)
    basket_skus = [
        rng.sample([f"S{n}" for n in range(40)], rng.choice([1, 2, 3, 6, 6, 20]))
        for _ in range(45)
    ]
    pair_counts = Counter(
        pair for skus in basket_skus for pair in combinations(sorted(skus), 2)
    )
    pairs_df = frequent_pairs(
        make_basket_lines_df(spark, basket_skus), min_orders, tile_width
    )
    expected = make_multiset(
        *(
            (*pair, order_count)
            for pair, order_count in pair_counts.items()
            if order_count >= min_orders
        )
    )
    assert (
        expected
        and collect_row_multiset(pairs_df, "sku_a", "sku_b", "pair_orders") == expected
    )


def test_two_large_baskets_are_not_exploded_into_pairs(spark, monkeypatch):
    skus = [f"S{n:04d}" for n in range(4000)]
    sku_pairs = list(zip(skus[::2], skus[1::2]))
    captured_dfs = []
    original_count_in_tiles = baskets._count_in_tiles
    monkeypatch.setattr(
        baskets,
        "_count_in_tiles",
        lambda *args: captured_dfs.append(original_count_in_tiles(*args))
        or captured_dfs[-1],
    )
    pairs_df = frequent_pairs(make_basket_lines_df(spark, [skus, skus, *sku_pairs]))
    assert collect_row_multiset(
        pairs_df, "sku_a", "sku_b", "pair_orders"
    ) == make_multiset(*((*pair, 3) for pair in sku_pairs))
    assert captured_dfs[0].count() == len(sku_pairs)


def test_less_frequent_adjacent_sku_with_same_name_remains_a_distinct_product(spark):
    raw_df = make_df(
        spark,
        "orders_raw",
        [make_order(sku="ART-20")] * 500
        + [make_order(sku="ART-21")] * 50
        + [make_order(sku="ART-2O")],
    )
    expected = make_multiset(
        ("ART-20", "ART-20"), ("ART-21", "ART-21"), ("ART-2O", "ART-20")
    )
    assert (
        collect_row_multiset(resolve_products(raw_df), "sku", "resolved_sku")
        == expected
    )


def test_sku_and_name_variants_resolve_to_canonical_product(strained_spark):
    canonical_name = "Brisk Amber Speaker 72"
    expected_by_variant = {
        ("ART-10", canonical_name): (40, "ART-10", "same", "same"),
        (" art-10", canonical_name): (1, "ART-10", "formatting", "same"),
        ("ART-10", "BRISK amber-speaker  72"): (1, "ART-10", "same", "formatting"),
        ("ART-10", "Brisk Ambr Speaker 72"): (1, "ART-10", "same", "misspelt"),
        ("ART-10", "Brisk Amber Speaker 73"): (1, "ART-10", "same", "different"),
        ("ART-10", None): (1, "ART-10", "same", "missing"),
        ("ART-1O", canonical_name): (2, "ART-10", "misspelt", "same"),
        (None, canonical_name.upper()): (1, "ART-10", "inferred", "formatting"),
        ("ART-20", "Plain Mug"): (5, "ART-20", "same", "same"),
        ("ART-21", "Plain Mug"): (4, "ART-21", "same", "same"),
        ("", "Plain Mug"): (1, None, "unknown", "unknown"),
        ("ART-30", ""): (1, "ART-30", "same", "missing"),
    }
    rows = [
        make_order(sku=sku, product_name=product_name)
        for (sku, product_name), (n, *_) in expected_by_variant.items()
        for _ in range(n)
    ]
    resolved_df = resolve_products(make_df(strained_spark, "orders_raw", rows))
    assert {
        row[:2]: row[2:]
        for row in collect_row_multiset(resolved_df.drop("resolved_name"))
    } == expected_by_variant
    expected_products = {
        ("ART-10", canonical_name),
        ("ART-20", "Plain Mug"),
        ("ART-21", "Plain Mug"),
        ("ART-30", None),
        (None, None),
    }
    assert (
        set(collect_row_multiset(resolved_df, "resolved_sku", "resolved_name"))
        == expected_products
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_resolution_covers_every_row_and_gives_each_product_one_name(
    request, spark, tables
):
    raw_df = read_table(spark, request.getfixturevalue(tables), "orders_raw")
    resolved_rows = list(collect_row_multiset(resolve_products(raw_df)).elements())
    assert sorted(map(str, (row[:3] for row in resolved_rows))) == sorted(
        str((*variant, n))
        for variant, n in collect_row_multiset(raw_df, "sku", "product_name").items()
    )
    products = {row[3:5] for row in resolved_rows}
    assert len(products) == len({sku for sku, _ in products})
