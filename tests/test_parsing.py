"""Tests that compare the string parsers with pure Python reference implementations on synthetic and fuzzed values."""

import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest

from orderloom.functions.parsing import (
    parse_date,
    parse_order_time,
    parse_price,
    parse_quantity,
    detect_timestamp_format,
)
from tests.support import corrupt_text, evaluate_expression


def python_time(text):
    if iso_match := re.fullmatch(
        r"(\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,6})?)?)(Z|[+-]\d\d:\d\d)?",
        text,
        re.ASCII,
    ):
        return (
            datetime.fromisoformat(iso_match[1])
            if iso_match[1][11:13] != "24"
            else None
        )
    if re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d", text, re.ASCII):
        return datetime.strptime(text, "%d/%m/%Y %H:%M")
    return (
        datetime(1970, 1, 1) + timedelta(seconds=int(text))
        if re.fullmatch(r"\d+", text, re.ASCII)
        else None
    )


def python_date(text):
    return (
        date.fromisoformat(text)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
        else None
    )


def python_quantity(text):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
        and -(2**31) <= int(text) < 2**31
        else None
    )


def python_price(text):
    if not re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text, re.ASCII):
        return None
    price = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=100))
    return price if abs(price) < 10**14 else None


def parse_or_none(parser, text):
    try:
        return parser(text)
    except (ValueError, OverflowError):
        return None


@pytest.mark.parametrize(
    ("parse", "read", "seeds"),
    [
        (
            parse_order_time,
            python_time,
            [
                "2026-03-08T02:30:59.120+02:00",
                "0001-02-28T23:59Z",
                "29/02/2024 10:50",
                "253402300799",
                "0" * 25 + "9",
            ],
        ),
        (
            parse_date,
            python_date,
            ["2026-02-28", "0001-01-01", "1582-10-10", "9999-12-31"],
        ),
        (
            parse_quantity,
            python_quantity,
            ["2", " +17 ", "-2147483648", "2147483647", "0" * 45 + "3"],
        ),
        (
            parse_price,
            python_price,
            ["10.00", " -0.00005 ", "99999999999999.99994", "0" * 45 + "3." + "4" * 45],
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_match_python_reference_regardless_of_timezone_and_ansi_mode(
    spark, parse, read, seeds, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rng = Random(1)
    alphabet = "0123456789" * 3 + " \n\t+-.,:/TZe２"
    texts = seeds + [
        corrupt_text(rng, rng.choice(seeds), alphabet) for _ in range(3000)
    ]
    assert evaluate_expression(session, parse("text"), texts) == [
        parse_or_none(read, text) for text in texts
    ]


def test_parses_iso_day_first_and_epoch_timestamps(spark):
    texts = [
        "2026-01-12T10:58:06+02:00",
        "02/04/2026 10:50",
        "1781474381",
        "2026",
        "1781474381000",
    ]
    assert evaluate_expression(spark, parse_order_time("text"), texts) == [
        datetime(2026, 1, 12, 10, 58, 6),
        datetime(2026, 4, 2, 10, 50),
        datetime(2026, 6, 14, 21, 59, 41),
        datetime(1970, 1, 1, 0, 33, 46),
        None,
    ]


def test_detects_timestamp_format_without_validating_values(spark):
    texts = ["2026-13-45Tnoon", "31/02/2026 99:99", "9" * 30, "17\n", "", None]
    assert evaluate_expression(spark, detect_timestamp_format("text"), texts) == [
        "iso",
        "day_first",
        "epoch",
        "other",
        "other",
        "other",
    ]
