"""Tests that incremental feed merges match a full rebuild and touch only the affected data."""

from datetime import date

from orderloom.jobs import feed
from orderloom.operators.totals import customer_spend
from orderloom.plans.feed import merge_order_feed
from tests.support import (
    make_multiset,
    make_feed_row,
    make_order,
    collect_row_multiset,
    write_input_tables,
)


def test_merge_ignores_late_arriving_stale_version(spark, tmp_path):
    delete_input_dir = write_input_tables(
        tmp_path / "first",
        orders_raw=[make_order()],
        order_feed=[make_feed_row(5, qty="0")],
    )
    assert merge_order_feed(spark, delete_input_dir, str(tmp_path / "out")).isEmpty()
    late_input_dir = write_input_tables(
        tmp_path / "second",
        order_feed=[make_feed_row(4, qty="2"), make_feed_row(3, sku="S2")],
    )
    assert collect_row_multiset(
        merge_order_feed(spark, late_input_dir, str(tmp_path / "out")), "sku"
    ) == make_multiset(("S2",))
