"""Tests for scheduled refresh jobs: published output, run logs and recovery after an interruption."""

from datetime import date

import pytest
from orderloom.plans import refresh as plans
from orderloom.plans.cleaning import clean_orders
from orderloom.sources.tables import read_table
from tests.support import (
    make_timestamp,
    make_multiset,
    make_order,
    payload,
    collect_row_multiset,
    write_input_tables,
)

ORDERS = [
    make_order(currency="RON", unit_price="240000", fx_reference_date="2026-09-01")
]


def make_rate_payload(payload_id, rate, fetched_at=None):
    return payload(payload_id, {"2026-08-24": {"RON": rate}}, fetched_at)


def read_refresh_log(warehouse):
    return sorted(
        collect_row_multiset(warehouse.read("refresh_runs"), "id", "status", "detail")
    )


def test_catch_up_processes_all_payloads_when_run_log_is_empty(
    spark, tmp_path, empty_dir
):
    input_dir = write_input_tables(
        tmp_path, rate_payloads=[payload(7, "{"), payload(3, {})]
    )
    assert collect_row_multiset(
        plans.refresh_catch_up(spark, input_dir), "id", "run_at"
    ) == make_multiset((1, make_timestamp(hours=3)), (2, make_timestamp(hours=7)))
    assert plans.refresh_catch_up(spark, empty_dir).isEmpty()
