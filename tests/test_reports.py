"""Tests for report boundary conditions, using small inputs with manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from orderloom.cli import PLANS
from tests.support import (
    make_timestamp,
    make_multiset,
    make_feed_row,
    make_order,
    make_page,
    payload,
    make_fx_rate,
    rows_moved,
    collect_row_multiset,
    write_input_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, options=None, **tables):
        return PLANS[name](
            spark, write_input_tables(tmp_path, **tables), **(options or {})
        )

    return run_plan


def test_snapshot_with_exactly_half_the_previous_rows_is_not_flagged(run):
    snapshots = [
        [make_order(sku=sku) for sku in skus] for skus in ("aabcdefg", "abcx", "a")
    ]
    pages = [
        make_page(0, rows, fetched_at=make_timestamp(hours=n), page_size=9)
        for n, rows in enumerate(snapshots)
    ]
    diff_df = run("snapshot_diff", order_pages=pages)
    assert collect_row_multiset(diff_df, *diff_df.columns[3:]) == make_multiset(
        (8, 4, 1, 5, False), (4, 1, 0, 3, True)
    )


def test_line_history_versions_each_change_and_ignores_redelivered_rows(run):
    feed = [
        make_feed_row(1),
        make_feed_row(2, channel="app"),
        make_feed_row(4, make_timestamp(seconds=3)),
        make_feed_row(3, qty="x"),
    ]
    assert collect_row_multiset(
        run("order_line_history", order_feed=feed),
        "version",
        "qty",
        "valid_from",
        "valid_to",
    ) == make_multiset(
        (1, 1, make_timestamp(seconds=1), make_timestamp(seconds=3)),
        (2, None, make_timestamp(seconds=3), make_timestamp(seconds=3)),
        (3, 1, make_timestamp(seconds=3), None),
    )


def test_subtotals_count_distinct_customers_and_sum_unrounded_amounts(run):
    lines = [make_order(currency="RON", country=country) for country in ("RO", None)]
    cube_df = run(
        "revenue_cube", orders_raw=lines, fx_rates=[make_fx_rate("2026-08-01", "3")]
    ).where("rolled_up IN (11, 15)")
    assert collect_row_multiset(
        cube_df, "rolled_up", "country", "lines", "customers", "revenue_eur"
    ) == make_multiset(
        (11, "RO", 1, 1, Decimal("3.33")),
        (11, None, 1, 1, Decimal("3.33")),
        (15, None, 2, 1, Decimal("6.67")),
    )


def test_cohorts_are_grouped_by_calendar_month(run):
    orders = [
        ("1", "2025-12-31T23:59"),
        ("2", "2025-12-01T00:00"),
        ("1", "2026-01-01T00:00"),
    ]
    orders += [(None, "2025-01-01T00:00")]
    cohorts_df = run(
        "cohort_revenue",
        orders_raw=[
            make_order(customer_id=customer_id, order_ts=order_ts)
            for customer_id, order_ts in orders
        ],
    )
    assert collect_row_multiset(cohorts_df) == make_multiset(
        (date(2025, 12, 1), 0, 2, 1.0, 20), (date(2025, 12, 1), 1, 1, 0.5, 10)
    )


def test_running_revenue_uses_seven_day_window_and_exclusive_threshold(run):
    price_by_day = {1: "39990", 7: "10", 8: "1"}
    lines = [
        make_order(order_ts=f"2026-08-0{day}T10:00", unit_price=price)
        for day, price in price_by_day.items()
    ]
    daily_revenue_df = run("country_running_revenue", orders_raw=lines)
    assert collect_row_multiset(
        daily_revenue_df, "week_eur", "running_eur", "crossed"
    ) == make_multiset((39990, 39990, False), (40000, 40000, False), (11, 40001, True))


def test_resubmission_window_includes_exactly_600_seconds(run):
    time_by_order_id = {"a": "10:00:00", "b": "10:10:00", "c": "10:20:01"}
    lines = [
        make_order(order_id=order_id, order_ts=f"2026-08-20T{time}")
        for order_id, time in time_by_order_id.items()
    ]
    lines += [make_order(order_id="d", order_ts="2026-08-20T10:05:00", qty="2")]
    assert collect_row_multiset(
        run("resubmitted_orders", orders_raw=lines)
    ) == make_multiset(("1", "b", "a", 600))


def test_missing_customer_id_is_recovered_only_from_unambiguous_match(run):
    known_customer_rows = [
        ("o1", "1", "a@x.example"),
        ("o2", "2", "b@x.example"),
        ("o2", "3", "a@x.example"),
    ]
    missing_customer_rows = [
        ("o1", None, "b@x.example"),
        ("o2", "", " B@X.example "),
        ("", None, "a@x.example"),
    ]
    lines = [
        make_order(order_id=order_id, customer_id=customer_id, customer_email=email)
        for order_id, customer_id, email in known_customer_rows + missing_customer_rows
    ]
    recovered_df = run("recover_missing_customers", orders_raw=lines)
    assert collect_row_multiset(
        recovered_df, "order_id", "recovered_customer_id", "method"
    ) == make_multiset(("o1", "1", "order"), ("o2", "2", "email"), ("", None, "none"))


def test_customer_recovery_scans_raw_orders_once_without_broadcast_joins(
    strained_spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        orders_raw=[make_order(), make_order(sku="S2", customer_id=None)] * 5000,
    )
    with rows_moved(strained_spark) as metrics:
        assert collect_row_multiset(
            PLANS["recover_missing_customers"](strained_spark, input_dir), "method"
        ) == make_multiset(("order",))
    assert metrics["read"] // 10_000 == 1


def test_sentinel_price_is_at_least_twenty_times_typical_price(run):
    category_by_sku = {"S1": "Books", "S2": "Books", "S3": "Toys"}
    prices = ["10", "10", "199.99", "200"]
    lines = [
        make_order(sku=sku, category=category, unit_price=price)
        for sku, category in category_by_sku.items()
        for price in prices
    ]
    assert collect_row_multiset(
        run("sentinel_price_discovery", orders_raw=lines)
    ) == make_multiset((200, 3, 3, 2))


def test_refresh_is_stale_from_second_day_without_success(run):
    runs = [
        {"id": 1, "run_at": make_timestamp(), "status": "success"},
        {"id": 2, "run_at": make_timestamp(hours=36), "status": "failure"},
    ]
    staleness_df = run("run_staleness", {"today": date(2026, 8, 22)}, refresh_runs=runs)
    assert collect_row_multiset(staleness_df.drop("day")) == make_multiset(
        (1, 1, 0, 0, False), (0, 0, 1, 1, False), (1, 0, 0, 2, True)
    )


def test_sale_arriving_after_exactly_48_hours_is_not_late(run):
    feed = [
        make_feed_row(
            n, make_timestamp(hours=48, seconds=n), order_ts="2026-08-20T12:00:00"
        )
        for n in (0, 1)
    ]
    delays_df = run("feed_delays", order_feed=feed).where("within_hours = 48")
    assert collect_row_multiset(delays_df) == make_multiset(("webshop", 48, 1, 1, 0.5))


def test_double_counted_amount_excludes_highest_value_duplicate(run):
    lines = [
        make_order(),
        make_order(unit_price="10.0"),
        make_order(qty="3", channel="app"),
        make_order(sku="S2"),
    ]
    assert collect_row_multiset(
        run("double_counted_lines", orders_raw=lines)
    ) == make_multiset(("o1", "S1", 2, "channel,qty", 40, 10))


def test_repairing_decimal_comma_can_push_revenue_over_threshold(run):
    lines = [
        make_order(unit_price="40000"),
        make_order(sku="S2", unit_price="0,50", country="ro "),
        make_order(unit_price="1,234"),
    ]
    assert collect_row_multiset(
        run("recoverable_revenue", orders_raw=lines)
    ) == make_multiset(("RO", 40000, 40000.5, 0.5, True))


def test_duplicate_rates_do_not_fan_out_lines_or_apply_retroactively(run):
    rates = [
        make_fx_rate("2026-08-21", "2"),
        make_fx_rate("2026-08-24", "4"),
        make_fx_rate("2026-08-24", "5"),
    ]
    lines = [
        make_order(currency="RON", fx_reference_date=f"2026-08-{day}")
        for day in (23, 24)
    ]
    assert collect_row_multiset(
        run("convert_lines_eur", orders_raw=lines, fx_rates=rates), "rate_to_eur"
    ) == make_multiset((2,), (5,))


def test_rate_deviation_of_exactly_one_percent_is_not_a_spike(run):
    rates = [
        make_fx_rate(f"2026-08-{day}", rate)
        for day, rate in enumerate(["4", "4.04", "4", "0", "4", "4", "5"], 10)
    ]
    spikes_df = run(
        "rate_spike_exposure", orders_raw=[make_order(currency="RON")], fx_rates=rates
    )
    assert collect_row_multiset(spikes_df) == make_multiset(
        ("RON", date(2026, 8, 16), 5, 4, 0.25, 1, 2, 2.5, -0.5)
    )


def test_revenue_bridge_reconciles_opening_and_closing_totals(run):
    bridge_df = run(
        "revenue_change_bridge",
        orders_raw=[
            make_order(sku="stays", currency="RON"),
            make_order(sku="voided"),
            make_order(sku="corrected"),
        ],
        order_feed=[
            make_feed_row(1, sku="voided", qty="0"),
            make_feed_row(2, sku="corrected", qty="3"),
            make_feed_row(3, qty="7"),
        ],
        fx_rates=[make_fx_rate("2026-08-01", "5")],
        rate_payloads=[payload(1, {"2026-08-01": {"RON": 2}})],
    )
    assert collect_row_multiset(bridge_df) == make_multiset(
        ("RO", 22, 70, -10, 20, 3, 105)
    )
