"""Small synthetic input tables covering edge cases, with many deliberately malformed values.

Includes duplicate keys, tied timestamps, type boundary values, and skewed keys holding about a third of the rows.
"""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.support import (
    DEFAULT_ORDER,
    make_timestamp,
    make_feed_row,
    make_order,
    make_page,
    payload,
    make_fx_rate,
)

_EDGE_CASE_VALUES = {
    "order_id": [None, "", " o1", "O1", "ö\U0001f600", "～"],
    "customer_id": [None, None, "", " ", "007", "7", "K-7", "7\n", "\U0001f600", "～"],
    "customer_email": [
        None,
        "",
        "  ",
        " C3@SHOP.example ",
        "É@shop.example",
        "é@shop.example",
    ],
    "order_ts": [
        *(
            None,
            "",
            "soon",
            "2026",
            "0",
            "00000000000000000000017",
            "1755341998000",
            "9" * 30,
        ),
        *(
            "253402300799",
            "253402300800",
            "2026-03-08T02:30",
            "08/03/2026 02:30",
            "2026-03-08 02:30:00",
        ),
        *(
            "2026-02-30T10:00:00",
            "31/02/2026 10:50",
            "2026-01-01T24:00:00",
            "2026-01-01T23:59:60",
            "01/01/2026 24:00",
        ),
        *(
            "2026-01-01T10:00:00.123456Z",
            "2026-01-01T10:00:00.1234567",
            "2026-01-01T10:00-11:30",
            "2026-01-01T10",
        ),
        *(
            "2026-01-01T10:00:00\n",
            "0000-01-01T00:00",
            "01/01/0000 10:00",
            "0001-01-01T00:00",
            "1582-10-10T12:00",
        ),
        *(
            "1969-12-31T23:59:59.5",
            "2026-01-01T10:00:00+0200",
            "２０２６-01-01T10:00",
            "2024-02-29T00:00:00",
        ),
    ],
    "status": [
        None,
        "",
        "test",
        "Test",
        "pending",
        "completed ",
        "refunded",
        "refunded",
    ],
    "channel": [None, "", " app", "app\t", "App"],
    "sku": [None, "", "s1", "S1 "],
    "product_name": [
        None,
        "",
        'A "12:30, {x}" \\ one\nline',
        "Novél",
        "Novél",
        "x" * 5000,
    ],
    "category": [None, None, "", "Unknown", "books", "Books "],
    "qty": [
        None,
        "",
        "0",
        "-0",
        "-2",
        "+2",
        " 2 ",
        "2\n",
        "1.5",
        "two",
        "２",
        "2147483647",
        "2147483648",
        "9" * 40,
    ],
    "unit_price": [
        *(
            None,
            "",
            "0",
            "0.00004",
            "0.00005",
            "-1",
            "+3.5",
            " 3.5 ",
            "3,5",
            ".5",
            "5.",
            "1e3",
            "NaN",
            "\t3",
        ),
        *(
            "999999",
            "999999",
            "999999.00",
            "999998.99995",
            "0.01",
            "0.01",
            "40000",
            "10000.0001",
        ),
        *("99999999999999.9999", "99999999999999.99995", "1" * 45, "1." + "3" * 50),
    ],
    "currency": [None, "", "eur", "RON ", "XXX", "ß"],
    "country": [None, "", "ro", "RO ", "É", "é"],
    "fx_reference_date": [
        *(None, "", "open", "2026-02-30", "2026-8-1"),
        *("0000-01-01", "0001-01-01", "9999-12-31", "2026-08-24\n"),
    ],
}


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "orders_raw": _make_raw_orders(rng),
        "order_feed": _make_feed(rng),
        "order_pages": _make_pages(rng),
        "fx_rates": _make_stored_rates(rng),
        "rate_payloads": _make_payloads(rng),
        **_generate_run_history(rng),
    }


def _make_line(rng: Random, **overrides) -> dict:
    customer = rng.randrange(60)
    sku = rng.randrange(12)
    ordered_at = datetime(2026, 1, 1) + timedelta(
        days=rng.randrange(230), minutes=rng.randrange(3) * 5
    )
    line = make_order(
        order_id=f"o{rng.randrange(250)}",
        customer_id=str(customer),
        customer_email=f"c{customer + (rng.random() < 0.04)}@shop.example",
        order_ts=rng.choice(
            [
                ordered_at.isoformat(),
                f"{ordered_at:%d/%m/%Y %H:%M}",
                str(int(ordered_at.replace(tzinfo=UTC).timestamp())),
            ]
        ),
        channel=rng.choice(["webshop", "app"]),
        sku=f"S{sku}",
        category=["Books", "Electronics", "Garden"][sku % 3],
        qty=str(rng.randint(1, 3)),
        unit_price=rng.choice(
            [f"{20 + sku}.50", f"{20 + sku}.5", f"{rng.uniform(15, 40):.2f}"]
        ),
        currency=rng.choice(["EUR", "RON", "HUF"]),
        country=rng.choice(["RO", "RO", "HU", "DE"]),
        fx_reference_date=str(date(2026, 7, 25) + timedelta(rng.randrange(45))),
    )
    edge_values = {
        column: rng.choice(values)
        for column, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.06
    }
    return {**line, **overrides, **edge_values}


def _make_raw_orders(rng: Random) -> list[dict]:
    rows = [_make_line(rng) for _ in range(700)]
    rows += [
        _make_line(rng, order_id="busy", sku="S1", customer_id="7", currency="RON")
        for _ in range(700)
    ]
    rows += [make_order(order_id="copied", customer_id=None)] * 500
    rows += [
        {**_make_line(rng), column: value}
        for column, values in _EDGE_CASE_VALUES.items()
        for value in values * 2
    ]
    rows += [dict.fromkeys(DEFAULT_ORDER)] * 2
    for i, seconds in enumerate(
        [0, 0, 600, 1200.5, 1800.25, 1801, *range(5000, 65000, 300)]
    ):
        ordered_at = datetime(2026, 3, 8, 1, 55) + timedelta(seconds=seconds)
        rows.append(
            make_order(
                order_id=f"again{i}",
                customer_id="9",
                order_ts=ordered_at.isoformat(),
                sku=None,
            )
        )
    for i in range(40):
        rows += [
            make_order(
                customer_id=f"chain{i * 17 % 40}", customer_email=f"link{i + offset}"
            )
            for offset in (0, 1)
        ]
    for i in range(5):
        rows += [
            make_order(order_id=f"wide{i}", sku=f"S{sku}")
            for sku in rng.sample(range(110), 70 + 5 * i)
        ]
    rng.shuffle(rows)
    return rows


def _make_feed(rng: Random) -> list[dict]:
    lines = []
    for _ in range(600):
        received_at = make_timestamp(
            hours=rng.choice([0, 3, 6.5, 48, 168, 171, 200, 400]),
            microseconds=rng.choice([0, 0, 1]),
        )
        ordered_at = received_at.replace(tzinfo=None, microsecond=0) - timedelta(
            hours=rng.choice([-1, 1, 48, 49, 4000])
        )
        hot_key_fields = (
            {"order_id": "busy", "sku": "S1", "customer_id": "7", "qty": "1"}
            if rng.random() < 0.35
            else {}
        )
        status = rng.choice(["completed", "completed", "refunded"])
        lines.append(
            (
                received_at,
                _make_line(
                    rng,
                    order_ts=ordered_at.isoformat(),
                    status=status,
                    **hot_key_fields,
                ),
            )
        )
    lines += [
        (received_at + timedelta(hours=rng.randrange(3)), line)
        for received_at, line in rng.sample(lines, 60)
    ]
    lines += [
        (
            datetime(2026, 3, 8, 5, 45, tzinfo=UTC),
            make_order(order_id="gap", order_ts="2026-03-08T02:30"),
        )
    ]
    lines += [
        (make_timestamp(), make_order(order_id="fresh", customer_id="new")),
        (make_timestamp(), make_order(qty="0")),
    ]
    rng.shuffle(lines)
    return [
        make_feed_row(feed_id, received_at, feed_id // 4, **line)
        for feed_id, (received_at, line) in enumerate(lines)
    ]


def _make_pages(rng: Random) -> list[dict]:
    faults = [
        {"status": 503},
        {"status": None},
        *({"body": body} for body in (None, '[{"qty": 1}', "{}", "[1, 2]")),
    ]
    pages = []
    for source_id in range(16):
        export = [
            _make_line(rng) for _ in range(240 if source_id == 0 else rng.randrange(9))
        ]
        for fetch_no in range(3):
            export = (
                rng.sample(export, len(export) // rng.choice([1, 1, 3])) + export[:1]
            )
            records = [_to_export_record(rng, line) for line in export]
            for page_no in range(len(records) // 2 + 1 + (source_id % 4 == 1)):
                response = {
                    "body": records[2 * page_no : 2 * page_no + 2],
                    "status": rng.choice([200, 206]),
                }
                fault = rng.choice(faults) if source_id and rng.random() < 0.08 else {}
                num_copies = rng.choice([1] * 12 + [2, 3] + [0] * bool(source_id))
                fetched_at = make_timestamp(hours=11 * fetch_no, microseconds=source_id)
                pages += [
                    make_page(
                        page_no,
                        source_id=source_id,
                        fetched_at=fetched_at,
                        **{**response, **fault},
                    )
                ] * num_copies
    rng.shuffle(pages)
    return [*pages, make_page(-1, [make_order()], source_id=99)]


def _to_export_record(rng: Random, line: dict) -> dict:
    record = {
        key: value
        for key, value in line.items()
        if value is not None or rng.random() < 0.5
    }
    nested_fields = [{"voucher": {"tags": ["a]", 1.5]}}, {"": []}]
    extra_fields = [
        {},
        {},
        {"qty": 2, "unit_price": 12.5},
        {"gift": True, "QTY": 9},
        *nested_fields,
    ]
    return {**record, **rng.choice(extra_fields)}


def _make_stored_rates(rng: Random) -> list[dict]:
    days = [
        date(2026, 8, 1) + timedelta(offset)
        for offset in range(33)
        if rng.random() < 0.6
    ]
    rates = [
        make_fx_rate(
            str(day), rng.choice([f"{rng.uniform(5, 6):.4f}"] * 5 + ["0", "-1"])
        )
        for day in days
    ]
    rates += [
        make_fx_rate(str(day), f"{rng.uniform(380, 400):.2f}", "HUF")
        for day in [date(2026, 3, 1), *days[:5]]
    ]
    return [
        *rates,
        make_fx_rate("2026-08-01", "2", "EUR"),
        make_fx_rate("2026-08-01", "0", "XXX"),
        make_fx_rate("2027-01-01", "3", ""),
    ]


def _make_payloads(rng: Random) -> list[dict]:
    def make_daily_rates() -> dict:
        days = [f"2026-08-{day:02d}" for day in range(1, 32) if rng.random() < 0.7]
        ron_rates = [5.2537, 5.25370004, 5.3]
        other_rates = [{}, {"HUF": 391}]
        return {
            day: {"RON": rng.choice(ron_rates), **rng.choice(other_rates)}
            for day in days
        }

    bodies = [make_daily_rates() for _ in range(5)]
    bodies += [None, "[]", json.dumps({"rates": make_daily_rates()})[:-5], "{}"]
    bodies += [
        {},
        {"2026-08-01": 5},
        {"2026-02-30": {"RON": 5}},
        {"2026-08-01": {}},
        {"2026-08-01": {"ron": 5}},
    ]
    bodies += [{"2026-08-01": {"RON": value}} for value in ("5", None, 4e-7, 1e6)]
    bodies += ['{"rates": {"2026-08-01": {"RON": 5}, "2026-08-01": {"RON": 5}}}']
    payloads = [
        payload(100 - i, body, make_timestamp(hours=i // 2))
        for i, body in enumerate(bodies, start=1)
    ]
    return [
        *payloads,
        payload(200, make_daily_rates(), status=500),
        payload(201, make_daily_rates(), status=None),
    ]


def _generate_run_history(rng: Random) -> dict[str, list[dict]]:
    runs = [
        {
            "id": run_id,
            "run_at": make_timestamp(
                days=rng.randrange(-20, 14), hours=rng.choice([-12, 0, 11.99])
            ),
            "status": rng.choice(["success", "success", "failure", "Success"]),
            "detail": None,
        }
        for run_id in rng.sample(range(100), 30)
    ]
    row_counts = [
        {
            "run_id": rng.randrange(100),
            "table_name": rng.choice("ab"),
            "row_count": rng.choice([None, 0, 49, 50, 100]),
        }
        for _ in range(400)
    ]
    return {"refresh_runs": runs, "run_row_counts": row_counts}
