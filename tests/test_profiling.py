"""Tests for profiling raw orders, using a small dataset with manually calculated results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.plans import profiling as plans
from orderloom.sources.warehouse import Warehouse
from tests.support import (
    make_multiset,
    make_order,
    rows_moved,
    collect_row_multiset,
    write_input_tables,
)

RAW_ORDERS = [
    make_order(),
    make_order(),
    make_order(channel="app ", product_name="Other"),
    make_order(
        sku="S2", customer_id="K-2", qty="0", unit_price="999999", category=None
    ),
    make_order(
        order_id=None, sku="S3", qty="two", unit_price="-1", order_ts="20/08/2026 10:58"
    ),
    make_order(order_id=None, sku="S3", qty="7", customer_id=""),
]

REPORTS = {
    "profile_columns": plans.column_profile,
    "profile_sample": plans.sample_raw_lines,
    "profile_values": plans.categorical_domains,
    "profile_malformed_values": plans.malformed_values,
    "profile_duplicate_keys": plans.duplicate_key_rows,
    "profile_exact_duplicates": plans.exact_duplicates,
    "profile_conflicts": plans.dependency_conflicts,
    "profile_hygiene": plans.categorical_hygiene,
    "profile_ranges": plans.numeric_ranges,
    "profile_price_outliers": plans.price_outliers,
}


def test_all_profile_reports_match_expected_results(spark, warehouse, tmp_path):
    counts_df = plans.profile_raw_orders(
        spark,
        write_input_tables(tmp_path / "in", orders_raw=RAW_ORDERS),
        warehouse.root,
    )

    def read_report(name, *columns):
        return collect_row_multiset(warehouse.read(f"profile_{name}"), *columns)

    assert {check: n for check, n in collect_row_multiset(counts_df) if n} == {
        "rows": 6,
        "null_order_id": 2,
        "null_category": 1,
        "nonpositive_qty": 1,
        "nonpositive_price": 1,
        "sentinel_price": 1,
        "fx_after_order": 5,
        "duplicate_key_groups": 2,
    }
    assert make_multiset(
        (1, "order_id", "string", 2, 0, 1, 2), (2, "customer_id", "string", 0, 1, 3, 3)
    ) <= read_report("columns")
    assert read_report("sample").total() == 5 and read_report(
        "sample"
    ) <= make_multiset(*(tuple(row.values()) for row in RAW_ORDERS))
    assert make_multiset(
        ("category", None, 1), ("category", "Books", 5), ("channel", "app ", 1)
    ) <= read_report("values")
    assert read_report("malformed_values", "column_name", "value") == make_multiset(
        ("customer_id", "K-2"),
        ("customer_id", ""),
        ("qty", "two"),
        ("order_ts", "20/08/2026 10:58"),
    )
    assert read_report(
        "duplicate_keys", "order_id", "sku", "group_rows"
    ) == make_multiset(*[("o1", "S1", 3)] * 3)
    assert read_report(
        "exact_duplicates", "sku", "copies", "full_row_variants"
    ) == make_multiset(("S1", 3, 2))
    assert read_report("conflicts") == make_multiset(
        ("order_customer", "o1", 2), ("order_customer", None, 2), ("sku_name", "S1", 2)
    )
    assert read_report("hygiene") == make_multiset(
        ("EUR", "completed", "app ", "RO", 1)
    )
    assert read_report("ranges") == make_multiset((5, 10, 999999, 0, 7))
    assert read_report("price_outliers", "position", "sku") == make_multiset((1, "S2"))


@pytest.fixture(scope="module")
def awkward_profile(strained_spark, awkward_dir):
    warehouse = Warehouse(strained_spark)
    plans.profile_raw_orders(strained_spark, awkward_dir, warehouse.root)
    return warehouse


@pytest.mark.parametrize("table", REPORTS)
def test_shared_scan_reports_match_standalone_reports(
    spark, awkward_dir, awkward_profile, table
):
    assert collect_row_multiset(awkward_profile.read(table)) == collect_row_multiset(
        REPORTS[table](spark, awkward_dir)
    )


def test_profiling_scans_raw_orders_five_times(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, orders_raw=[make_order(order_id=f"o{n}") for n in range(10_000)]
    )
    with rows_moved(spark) as metrics:
        plans.profile_raw_orders(spark, input_dir)
    assert metrics["read"] // 10_000 == 5


def test_profiling_avoids_full_shuffle_when_keys_exceed_broadcast_threshold(
    spark, strained_spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        orders_raw=[make_order(order_id=f"o{n % 9950}") for n in range(10_000)],
    )
    with rows_moved(spark) as broadcast_metrics:
        expected = collect_row_multiset(plans.profile_raw_orders(spark, input_dir))
    with rows_moved(strained_spark) as shuffle_join_metrics:
        assert (
            collect_row_multiset(plans.profile_raw_orders(strained_spark, input_dir))
            == expected
        )
    assert shuffle_join_metrics["shuffled"] - broadcast_metrics["shuffled"] < 2000


def test_sample_is_independent_of_row_order_and_varies_with_seed(spark, tmp_path):
    rows = [make_order(order_id=f"o{n}") for n in range(200)]
    input_dirs = [
        write_input_tables(tmp_path / f"{step}", orders_raw=rows[::step])
        for step in (1, -1)
    ]
    forward_sample, reversed_sample = (
        collect_row_multiset(plans.sample_raw_lines(spark, input_dir))
        for input_dir in input_dirs
    )
    assert (
        forward_sample == reversed_sample
        and len(forward_sample) == 5
        and forward_sample <= make_multiset(*(tuple(row.values()) for row in rows))
    )
    assert (
        collect_row_multiset(plans.sample_raw_lines(spark, input_dirs[0], seed=1))
        != forward_sample
    )


def test_schema_audit_reports_stored_rather_than_declared_schema(spark, tmp_path):
    table = pa.table(
        {"qty": [1, None], "SKU": ["", "a"], "a.b": [0.5, 1], "id": ["", None]}
    )
    pq.write_table(table, tmp_path / "t.parquet")
    audit_df = plans.stored_schema_audit(
        spark, str(tmp_path), tables=["t"], declared="id string, sku string, qty string"
    )
    assert collect_row_multiset(audit_df.drop("table_name")) == make_multiset(
        ("qty", 1, "bigint", 1, "retyped"),
        ("SKU", 2, "string", 2, "extra"),
        ("a.b", 3, "double", 2, "extra"),
        ("id", 4, "string", 1, "ok"),
        ("sku", None, None, None, "missing"),
    )
