"""Tests for validating and loading rate provider responses. Bodies are synthetic, and many are deliberately malformed."""

from datetime import date
from decimal import Decimal

from orderloom.jobs.rates import load_rates, upsert_rates
from orderloom.operators.rates import rates_between
from orderloom.sources.payloads import latest_valid_rates, validate_payloads
from tests.support import (
    make_timestamp,
    make_multiset,
    make_df,
    payload,
    make_fx_rate,
    collect_row_multiset,
)

MONDAY = date(2026, 8, 24)


def make_rates_body(quotes: str) -> str:
    return f'{{"rates": {{"2026-08-24": {quotes}}}}}'


EXPECTED_STATUS_BY_BODY = {
    make_rates_body('{"RON": 5}'): "ok",
    make_rates_body('{"RON": 0.0000005, "HUF": 999999.9999994, "": 1E2}'): "ok",
    make_rates_body(r'{"\u0052ON": 5}'): "ok",
    '{"a": {"k": 1, "k": 2}, "corrupt": 1, "rates": {"2026-08-24": {"RON": 5}}}\n': "ok",
    "": "bad_json",
    "null": "bad_json",
    "[" + make_rates_body('{"RON": 5}') + "]": "bad_json",
    make_rates_body('{"RON": 5}') + "}": "bad_json",
    make_rates_body('{"RON": 5}') * 2: "bad_json",
    make_rates_body('{"RON": NaN}'): "bad_json",
    make_rates_body('{"RON": 05}'): "bad_json",
    make_rates_body("{5: 5}"): "bad_json",
    '{"Rates": {"2026-08-24": {"RON": 5}}}': "no_rates",
    '{"rates": null}': "no_rates",
    '{"rates": 7}': "no_rates",
    '{"rates": [{"2026-08-24": {"RON": 5}}]}': "no_rates",
    r'{"rates": "{\"2026-08-24\": {\"RON\": 5}}"}': "no_rates",
    make_rates_body(r'"{\"RON\": 5}"'): "no_rates",
    make_rates_body('[{"RON": 5}]'): "no_rates",
    make_rates_body('null, "never": {}'): "no_rates",
    make_rates_body('{}, "2026-8-25": {"RON": 5}'): "bad_date",
    make_rates_body('{"RON": 5}, "0000-01-01": {"RON": 5}'): "bad_date",
    make_rates_body(
        '{"RON": 0, "RON": 0}, "2026-08-25": {"RON ": 5}'
    ): "missing_currency",
    make_rates_body('{"RON": 0, "RON": 0}'): "duplicate_key",
    make_rates_body('{"RON": 5}, "2026-08-24": {"RON": 5}'): "duplicate_key",
    **{
        make_rates_body(f'{{"RON": 5, "HUF": {value}}}'): "bad_rate"
        for value in (
            '"5"',
            "null",
            "true",
            "[5]",
            "-1",
            "0.00000049",
            "999999.9999995",
            "1e999999999",
            "1e-999999999",
        )
    },
}


def test_verdict_reports_first_failed_validation_check(spark):
    bodies = list(EXPECTED_STATUS_BY_BODY)
    validated_df = validate_payloads(
        make_df(
            spark, "rate_payloads", [payload(n, body) for n, body in enumerate(bodies)]
        )
    )
    assert {
        bodies[payload_id]: verdict
        for payload_id, verdict in collect_row_multiset(
            validated_df, "payload_id", "verdict"
        )
    } == EXPECTED_STATUS_BY_BODY


def test_rejects_json_injection_into_parsing_envelope(spark):
    # Deliberately malformed: each suffix tries to close the JSON envelope used for parsing.
    suffixes = ['],"x":[1', '],"closed":true}', '],"x":[]}}', ']},"sealed":{"x":[{}']
    payloads = [
        payload(n, '{"rates":{"2026-08-24":{"RON":9}}}' + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    assert collect_row_multiset(
        validate_payloads(make_df(spark, "rate_payloads", payloads)), "verdict"
    ) == make_multiset(*[("bad_json",)] * 4)


def test_rates_are_rounded_from_exact_decimal_values(spark):
    body = make_rates_body(
        '{"RON": 1.0000005, "HUF": 1.00000049999999999999999, "ron": 25e-1}'
    )
    rates_df = latest_valid_rates(make_df(spark, "rate_payloads", [payload(1, body)]))
    assert collect_row_multiset(rates_df, "currency", "rate_to_eur") == make_multiset(
        ("RON", Decimal("1.000001")), ("HUF", 1), ("ron", 2.5)
    )


def test_rejected_payload_is_reported_and_leaves_rates_unchanged(spark, warehouse):
    same_timestamp_payloads = [
        payload(2, make_rates_body('{"RON": 6}'), make_timestamp()),
        payload(1, make_rates_body('{"RON": 5}'), make_timestamp()),
    ]
    with warehouse.release() as release:
        assert load_rates(
            release, make_df(spark, "rate_payloads", same_timestamp_payloads)
        )
    with warehouse.release() as release:
        assert not load_rates(
            release,
            make_df(
                spark, "rate_payloads", [payload(3, make_rates_body('{"RON": 0}'))]
            ),
        )
    assert collect_row_multiset(warehouse.read("fx_rates")) == make_multiset(
        (MONDAY, "RON", 6)
    )
    assert warehouse.latest().notes["reports"]["fx_rates"] == {
        "payload_id": None,
        "refused": {"bad_rate": 1},
    }


def test_upsert_rates_is_idempotent(spark, warehouse):
    payloads_df = make_df(
        spark, "rate_payloads", [payload(1, make_rates_body('{"RON": 6, "HUF": 400}'))]
    )
    existing_df = make_df(
        spark,
        "fx_rates",
        [make_fx_rate("2026-08-21", "0"), make_fx_rate("2026-08-24", "5")],
    )
    for expected_actions in (
        ("kept", "updated", "inserted"),
        ("kept", "unchanged", "unchanged"),
    ):
        with warehouse.release() as release:
            upsert_rates(release, existing_df, payloads_df)
        assert collect_row_multiset(
            warehouse.read("fx_rate_merge"), "rate_to_eur", "action"
        ) == make_multiset(*zip((0, 6, 400), expected_actions))
        existing_df = warehouse.read("fx_rates")


def test_date_range_includes_rate_effective_at_start_without_duplicates(spark):
    rates_df = make_df(
        spark,
        "fx_rates",
        [make_fx_rate(f"2026-08-{day}", str(day)) for day in (20, 21, 24, 25, 31)],
    )
    for start_date, expected_rates in (
        (date(2026, 8, 23), (21, 24, 25)),
        (MONDAY, (24, 25)),
    ):
        result_df = rates_between(rates_df, "RON", start_date, date(2026, 8, 30))
        assert collect_row_multiset(
            result_df, "position", "rate_to_eur"
        ) == make_multiset(*enumerate(expected_rates, start=1))
