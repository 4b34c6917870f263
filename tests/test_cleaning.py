"""Tests for order line cleaning, using inputs small enough to verify by hand."""

import pytest

from orderloom.errors import UnparseableValueError
from orderloom.jobs.clean import build_clean_table, load_batches_strictly
from orderloom.operators.cleaning import clean_lines, rejected_lines
from orderloom.sources.tables import read_table
from tests.support import (
    make_multiset,
    make_feed_row,
    make_df,
    make_order,
    collect_row_multiset,
)


def test_deduplicates_only_lines_that_are_equal_after_parsing(spark):
    duplicates = [
        make_order(unit_price="10.0"),
        make_order(unit_price="9.99995"),
        make_order(qty=" +1"),
        make_order(order_ts="1787223486"),
    ]
    variants = [
        make_order(customer_email="A@shop.example"),
        *(make_order(category=name) for name in (None, "Unknown", "")),
    ]
    clean_df = clean_lines(make_df(spark, "orders_raw", duplicates + variants))
    assert collect_row_multiset(clean_df, "category", "line_total") == make_multiset(
        ("Books", 10), ("Books", 10), ("Unknown", 10), ("", 10)
    )


def test_rejected_rows_get_first_matching_reason(spark):
    rows_by_reason = {
        "status": [make_order(status="test", qty="0"), make_order(status=None)],
        "qty": [make_order(qty="0", unit_price="0"), make_order(qty="1.5")],
        "price": [
            make_order(unit_price="0.00004", order_ts=None),
            make_order(unit_price="12,50"),
        ],
        "sentinel": [make_order(unit_price="999999.00", order_ts=None)],
        "timestamp": [make_order(order_ts="31/02/2026 10:50")] * 2,
        "total": [make_order(qty="1000", unit_price="10000000000000")],
    }
    rows = [
        {**row, "order_id": reason}
        for reason, invalid_rows in rows_by_reason.items()
        for row in invalid_rows
    ]
    rejected_df = rejected_lines(
        make_df(
            spark,
            "orders_raw",
            [*rows, make_order(), make_order(), make_order(fx_reference_date="soon")],
        )
    )
    assert collect_row_multiset(rejected_df, "order_id", "reason") == make_multiset(
        *((row["order_id"],) * 2 for row in rows)
    )


def test_every_row_is_cleaned_or_quarantined(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "orders_raw")
    accepted_df = raw_df.exceptAll(rejected_lines(raw_df).drop("reason"))
    assert rejected_lines(accepted_df).isEmpty()
    assert collect_row_multiset(clean_lines(accepted_df)) == collect_row_multiset(
        clean_lines(raw_df.union(raw_df).repartition(3))
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"qty": ""},
        {"unit_price": "abc"},
        {"order_ts": "2026-13-01T00:00:00"},
        {"fx_reference_date": "soon"},
    ],
    ids=str,
)
def test_strict_build_fails_on_unparseable_test_order_and_preserves_existing_table(
    spark, warehouse, fault
):
    with warehouse.release() as release:
        build_clean_table(
            release,
            make_df(
                spark,
                "orders_raw",
                [make_order(), make_order(order_ts="n/a"), make_order(qty=None)],
            ),
            True,
        )
    with pytest.raises(
        UnparseableValueError, match=next(iter(fault))
    ), warehouse.release() as release:
        build_clean_table(
            release,
            make_df(spark, "orders_raw", [make_order(status="test", **fault)]),
            strict=True,
        )
    assert warehouse.read("orders_clean").count() == 1
    assert warehouse.latest().notes["reports"]["orders_clean"]["dropped_rows"] == 2


def test_batch_load_is_atomic_idempotent_and_retryable_after_rejection(
    spark, warehouse
):
    def load_batches(rows):
        with warehouse.release() as release:
            load_batches_strictly(release, make_df(spark, "order_feed", rows))
        return collect_row_multiset(
            warehouse.read("batch_lines"), "batch_id", "sku"
        ), collect_row_multiset(warehouse.read("batch_bad_values"))

    valid_rows = [
        make_feed_row(1),
        make_feed_row(2),
        make_feed_row(3, batch_id=2, sku="S2"),
    ]
    assert load_batches([*valid_rows, make_feed_row(4, batch_id=2, qty="two")]) == (
        make_multiset((1, "S1")),
        make_multiset((2, 4, "qty", "two")),
    )
    assert load_batches([*valid_rows, make_feed_row(4, batch_id=2, qty="2")]) == (
        make_multiset((1, "S1"), (2, "S1"), (2, "S2")),
        make_multiset(),
    )
    assert collect_row_multiset(warehouse.read("batch_verdicts")) == make_multiset(
        (1, 2, 0, True, 1), (2, 2, 0, True, 2)
    )
