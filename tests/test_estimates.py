"""Tests that compare sketches with exact counts and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.models.categories import predict_categories
from orderloom.models.forecast import forecast_revenue
from orderloom.models.refunds import refund_risk
from orderloom.operators.sketches import column_cardinalities
from orderloom.plans import estimates
from orderloom.plans.inputs import read_clean, read_converted
from orderloom.plans.sql import render_statement
from orderloom.sources.tables import read_table
from tests.support import (
    make_multiset,
    make_order,
    collect_row_multiset,
    run_sql,
    write_input_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def read_completed_sales(input_dir):
    return run_sql(
        input_dir, f"FROM ({render_statement('eur_lines')}) WHERE status = 'completed'"
    ).to_pylist()


def test_cardinalities_are_within_five_percent(spark, any_dir):
    raw_table = run_sql(any_dir, "FROM orders_raw")
    cardinalities = collect_row_multiset(
        estimates.approx_column_cardinality(spark, any_dir)
    )
    assert sorted(name for name, *_ in cardinalities) == sorted(raw_table.column_names)
    for name, non_null_rows, approx_distinct in cardinalities:
        values = raw_table[name].drop_null()
        assert (non_null_rows, approx_distinct) == (
            len(values),
            pytest.approx(len(values.unique()), rel=0.05, abs=2),
        )


def test_cardinalities_are_unaffected_by_duplicates_and_repartitioning(
    spark, sample_dir
):
    raw_df = read_table(spark, sample_dir, "orders_raw")
    baseline_df = column_cardinalities(raw_df)
    duplicated_df = column_cardinalities(raw_df.union(raw_df).repartition(5))
    assert collect_row_multiset(
        baseline_df, "column_name", "approx_distinct"
    ) == collect_row_multiset(duplicated_df, "column_name", "approx_distinct")


def test_heavy_keys_match_exact_counts_at_one_percent_threshold(spark, any_dir):
    heavy_keys_sql = f"""
        SELECT column_name, value, count(*) FROM ({render_statement("raw_values")})
        WHERE column_name IN ('customer_id', 'order_id', 'sku') AND value IS NOT NULL
        GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM orders_raw)"""
    expected = make_multiset(
        *(tuple(row.values()) for row in run_sql(any_dir, heavy_keys_sql).to_pylist())
    )
    assert collect_row_multiset(estimates.approx_heavy_keys(spark, any_dir)) == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    amounts = defaultdict(list)
    for sale in read_completed_sales(any_dir):
        if sale["eur"] is not None:
            amounts[sale["country"]].append(float(sale["eur"]))
    quantiles = collect_row_multiset(
        estimates.approx_line_value_quantiles(spark, any_dir)
    )
    assert {row[:3] for row in quantiles} == {
        (c, p, len(amounts[c])) for c in amounts for p in (1, 50, 90, 99)
    }
    for country, percentile, n, amount in quantiles:
        sorted_amounts = sorted(amounts[country])
        target_rank = n * percentile / 100
        tolerance = 0.002 * n + 1
        min_rank = bisect_left(sorted_amounts, amount * (1 - 1e-9)) + 1
        max_rank = bisect_right(sorted_amounts, amount * (1 + 1e-9))
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_rolling_customer_counts_are_within_five_percent(spark, any_dir):
    daily_customers = defaultdict(list)
    for sale in read_completed_sales(any_dir):
        if sale["customer_id"] is not None:
            daily_customers[sale["country"], sale["order_ts"].toordinal()].append(
                sale["customer_id"]
            )
    rolling_counts = collect_row_multiset(
        estimates.approx_rolling_customers(spark, any_dir)
    )
    assert {
        (country, day.toordinal()): line_count
        for country, day, line_count, _ in rolling_counts
    } == {key: len(customers) for key, customers in daily_customers.items()}
    for country, day, _, estimate in rolling_counts:
        active_customers = {
            customer
            for days_ago in range(30)
            for customer in daily_customers.get(
                (country, day.toordinal() - days_ago), []
            )
        }
        assert estimate >= 1 and estimate == pytest.approx(
            len(active_customers), rel=0.05, abs=3
        )


def test_predicts_held_out_sku_categories_without_label_leakage(spark, sample_dir):
    predictions_df = estimates.predict_missing_category(spark, sample_dir)
    predictions_pdf = predictions_df.toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (
        len(test_pdf) >= 100
        and (test_pdf.label == test_pdf.predicted_category).mean() >= 0.8
    )
    assert predictions_pdf.confidence.between(0, 1).all() and set(
        predictions_pdf.split
    ) == {"test", "unlabelled"}

    masked_category = F.expr(
        "if(right(sku, 1) IN ('0', '5') AND category NOT IN ('Unknown', ''), 'Other', category)"
    )
    masked_predictions_df = predict_categories(
        read_clean(spark, sample_dir).withColumn("category", masked_category)
    )
    assert collect_row_multiset(
        masked_predictions_df, "sku", "predicted_category"
    ) == collect_row_multiset(predictions_df, "sku", "predicted_category")


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], (None, None)),
        ([make_order(product_name=None)], ("Books", 1)),
        ([make_order(product_name="12")], ("Books", 1)),
    ],
    ids=["no training sku", "no name", "no word"],
)
def test_category_prediction_with_minimal_training_data(
    spark, tmp_path, training, expected
):
    scoring_rows = [
        make_order(sku="S0", product_name=None),
        make_order(sku="S7", category=""),
    ]
    input_dir = write_input_tables(tmp_path, orders_raw=training + scoring_rows)
    predictions = collect_row_multiset(
        estimates.predict_missing_category(spark, input_dir)
    )
    assert predictions == make_multiset(
        ("S0", "test", "Books", *expected), ("S7", "unlabelled", None, *expected)
    )


def test_refund_risk_meets_auc_and_calibration_targets_without_label_leakage(
    spark, sample_dir
):
    scores_pdf = estimates.refund_risk_scores(spark, sample_dir).toPandas()
    num_refunds = scores_pdf.refunded.sum()
    num_sales = (~scores_pdf.refunded).sum()
    auc = (
        scores_pdf.risk.rank()[scores_pdf.refunded].sum()
        - num_refunds * (num_refunds + 1) / 2
    ) / (num_refunds * num_sales)
    assert num_refunds >= 150 and auc >= 0.7
    assert 0.7 <= scores_pdf.risk.mean() / scores_pdf.refunded.mean() <= 1.4

    masked_status = F.expr(
        "if(to_date(order_ts) >= '2026-05-01' AND status = 'completed', 'refunded', status)"
    )
    masked_scores_pdf = refund_risk(
        read_clean(spark, sample_dir).withColumn("status", masked_status),
        date(2026, 5, 1),
    ).toPandas()
    assert np.sort(masked_scores_pdf.risk) == pytest.approx(
        np.sort(scores_pdf.risk), rel=1e-6
    )


def test_forecast_error_is_comparable_to_four_week_mean_baseline(spark, sample_dir):
    start = date(2026, 7, 20)
    baseline = defaultdict(float)
    for sale in read_completed_sales(sample_dir):
        if start - timedelta(28) <= sale["order_ts"].date() < start:
            baseline[sale["country"]] += float(sale["eur"] or 0) / 28
    forecast_pdf = estimates.forecast_country_revenue(spark, sample_dir).toPandas()
    total_abs_error = (forecast_pdf.forecast_eur - forecast_pdf.actual_eur).abs().sum()
    assert (
        total_abs_error
        <= 1.1
        * (forecast_pdf.country.map(baseline) - forecast_pdf.actual_eur).abs().sum()
    )
    assert forecast_pdf.forecast_eur.sum() == pytest.approx(
        forecast_pdf.actual_eur.sum(), rel=0.4
    )

    history_only_forecast_pdf = forecast_revenue(
        read_converted(spark, sample_dir).where(F.to_date("order_ts") < start), start
    ).toPandas()
    assert np.sort(history_only_forecast_pdf.forecast_eur) == pytest.approx(
        np.sort(forecast_pdf.forecast_eur)
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outlier(spark, tmp_path):
    days = [date(2026, 7, 19) - timedelta(days_ago) for days_ago in range(140)]
    daily_sales = {day: 10 if day.weekday() == 6 else 40 for day in days}
    lines = [
        make_order(sku=str(n), order_ts=f"{day}T10:00")
        for day in days
        for n in range(daily_sales[day])
    ]
    input_dir = write_input_tables(
        tmp_path,
        orders_raw=[
            *lines,
            make_order(order_ts="2026-07-15T10:00", unit_price="90000000"),
        ],
    )
    forecast_df = estimates.forecast_country_revenue(spark, input_dir, days=7)
    forecast = dict(collect_row_multiset(forecast_df, "day", "forecast_eur").elements())
    assert [forecast[day] for day in sorted(forecast)] == pytest.approx(
        [400] * 6 + [100], rel=0.1
    )


@pytest.mark.parametrize(
    ("plan", "in_range"),
    [
        (estimates.predict_missing_category, "confidence BETWEEN 0 AND 1"),
        (estimates.refund_risk_scores, "risk BETWEEN 0 AND 1"),
        (estimates.customer_segments, "segment BETWEEN 0 AND 4"),
        (estimates.forecast_country_revenue, "forecast_eur BETWEEN 0 AND 1e300"),
    ],
    ids=["categories", "refunds", "segments", "forecast"],
)
def test_models_handle_edge_case_tiny_and_empty_tables(
    strained_spark, awkward_dir, empty_dir, tmp_path, plan, in_range
):
    tiny_dir = write_input_tables(
        tmp_path,
        orders_raw=[make_order(order_ts="2026-01-01T10:00"), make_order(sku="S5")],
    )
    for input_dir in (awkward_dir, tiny_dir):
        assert set(
            collect_row_multiset(plan(strained_spark, input_dir).selectExpr(in_range))
        ) == {(True,)}
    assert plan(strained_spark, empty_dir).isEmpty()


def test_category_prediction_uses_rare_token_from_rare_name_in_large_vocabulary(spark):
    shared_names_df = spark.range(270_000).selectExpr(
        "translate(id, '0123456789', 'abcdefghij') AS product_name"
    )
    catalogue_df = shared_names_df.selectExpr(
        "stack(2, 'A1', 'Books', 'A2', 'Toys') AS (sku, category)", "product_name"
    )
    extra_rows = [
        ("A2", "Toys", "yoyo"),
        ("A1", "Books", "novel"),
        *[("A3", "Unknown", "x")] * 5,
        ("A3", "Unknown", "yoyo"),
    ]
    lines_df = catalogue_df.union(
        spark.createDataFrame(extra_rows, catalogue_df.schema)
    )
    assert collect_row_multiset(
        predict_categories(lines_df), "sku", "predicted_category"
    ) == make_multiset(("A3", "Toys"))
