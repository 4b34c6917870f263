"""Tests for currency conversion and customer and country totals, using inputs small enough to verify by hand."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.defaults import TODAY
from orderloom.operators import rate_audit, totals
from orderloom.operators.cleaning import clean_lines
from orderloom.operators.conversion import convert_to_eur
from orderloom.plans.inputs import read_converted
from tests.support import (
    make_multiset,
    make_df,
    make_order,
    get_physical_plan,
    make_fx_rate,
    collect_row_multiset,
)

RATES = [
    make_fx_rate("2026-08-21", "5"),
    make_fx_rate("2026-08-24", "5.25"),
    make_fx_rate("2026-08-25", "0"),
    make_fx_rate("2026-08-28", "3"),
]


def clean_and_convert_to_eur(spark, *lines, rates=RATES):
    lines_with_ids = [{**line, "order_id": str(n)} for n, line in enumerate(lines)]
    return convert_to_eur(
        clean_lines(make_df(spark, "orders_raw", lines_with_ids)),
        make_df(spark, "fx_rates", rates),
    )


def make_ron_order(price, reference_date, **overrides):
    return make_order(
        currency="RON", unit_price=price, fx_reference_date=reference_date, **overrides
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_conversion_uses_latest_valid_rate_on_or_before_reference_date(
    request, session
):
    cases = [
        (make_ron_order("52.50", "2026-08-24"), 10),
        (make_ron_order("50", "2026-08-23"), 10),
        (make_ron_order("52.50", "2026-08-26"), 10),
        (make_ron_order("30", "9999-12-31"), 10),
        (make_ron_order("50", "2026-08-20"), None),
        (make_ron_order("50", None), None),
        (make_order(fx_reference_date=None), 10),
        (make_order(currency="ron"), None),
        (make_order(currency=None), None),
    ]
    converted_df = clean_and_convert_to_eur(
        request.getfixturevalue(session), *(line for line, _ in cases)
    )
    assert collect_row_multiset(
        converted_df, "order_id", "amount_eur"
    ) == make_multiset(
        *((str(n), expected_eur) for n, (_, expected_eur) in enumerate(cases))
    )


def test_rates_with_mistyped_years_do_not_explode_date_range_or_shuffle_lines(spark):
    rates = [*RATES, make_fx_rate("0026-08-21", "2"), make_fx_rate("9026-08-21", "1")]
    reference_dates = (
        "0025-01-01",
        "2026-01-01",
        "2026-08-21",
        "2026-08-23",
        "9026-08-20",
        "9999-01-01",
        None,
    )
    converted_df = clean_and_convert_to_eur(
        spark, *(make_ron_order("30", day) for day in reference_dates), rates=rates
    )
    assert collect_row_multiset(
        converted_df, "order_id", "amount_eur"
    ) == make_multiset(*zip("0123456", (None, 15, 6, 6, 10, 30, None)))
    assert "sequence" not in get_physical_plan(
        converted_df
    ) and "SortMergeJoin" not in get_physical_plan(converted_df)


DATE_STRATEGY = st.integers(0, 40).map(
    lambda offset: date(2026, 7, 20) + timedelta(offset)
)
CURRENCY_DATE_STRATEGY = st.tuples(st.sampled_from(["RON", "HUF"]), DATE_STRATEGY)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rates=st.dictionaries(CURRENCY_DATE_STRATEGY, st.integers(-1, 9)),
    wanted=st.lists(CURRENCY_DATE_STRATEGY, min_size=20, max_size=40),
)
def test_as_of_join_preserves_all_lines_and_matches_brute_force(spark, rates, wanted):
    def find_latest_rate_date(currency, day):
        valid_dates = [
            rate_date
            for (rate_currency, rate_date), rate in rates.items()
            if rate_currency == currency and rate > 0
        ]
        return max(
            (rate_date for rate_date in valid_dates if rate_date <= day), default=None
        )

    converted_df = clean_and_convert_to_eur(
        spark,
        *(
            make_order(currency=currency, fx_reference_date=str(day))
            for currency, day in wanted
        ),
        rates=[
            make_fx_rate(str(day), str(rate), currency)
            for (currency, day), rate in rates.items()
        ],
    )
    expected = make_multiset(
        *(
            (currency, day, find_latest_rate_date(currency, day))
            for currency, day in wanted
        )
    )
    assert (
        collect_row_multiset(converted_df, "currency", "fx_reference_date", "rate_date")
        == expected
    )


def test_country_revenue_categories_and_threshold_are_configurable(spark):
    converted_df = clean_and_convert_to_eur(
        spark, make_order(category="Garden"), make_order(country="HU")
    )
    assert collect_row_multiset(
        totals.country_revenue(converted_df, ["Garden"], threshold=9)
    ) == make_multiset(("RO", 10, True))


def test_audit_sample_is_deterministic_and_draws_input_lines_from_every_stratum(
    spark, strained_spark, awkward_dir
):
    converted_df = read_converted(spark, awkward_dir)
    sample_df = rate_audit.audit_sample(converted_df, TODAY)
    draws_by_stratum = defaultdict(list)
    for currency, match_type, draw_no, stratum_size, *_ in collect_row_multiset(
        sample_df
    ).elements():
        draws_by_stratum[currency, match_type, stratum_size].append(draw_no)
    audit_df = rate_audit.fallback_audit(converted_df, TODAY).where(
        "match_kind <> 'base'"
    )
    strata = collect_row_multiset(audit_df, "currency", "match_kind", "lines")
    assert {
        stratum: sorted(draw_numbers)
        for stratum, draw_numbers in draws_by_stratum.items()
    } == {stratum: list(range(1, min(stratum[2], 20) + 1)) for stratum in strata}
    line_columns = ("currency", *sample_df.columns[4:])
    assert (
        collect_row_multiset(sample_df, *line_columns)
        - collect_row_multiset(rate_audit.converted_lines(converted_df), *line_columns)
        == Counter()
    )

    repartitioned_df = read_converted(strained_spark, awkward_dir).repartition(7)
    assert collect_row_multiset(
        rate_audit.audit_sample(repartitioned_df, TODAY)
    ) == collect_row_multiset(sample_df)
    assert collect_row_multiset(
        rate_audit.audit_sample(converted_df, TODAY, seed=1)
    ) != collect_row_multiset(sample_df)
