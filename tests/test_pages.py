"""Tests for parsing paginated exports. The response bodies are synthetic, and many are deliberately malformed."""

import json
from random import Random

from pyspark.sql import functions as F

from orderloom.operators.exports import profile_json_keys
from orderloom.sources.pages import (
    fetch_outcomes,
    explode_pages,
    summarise_pages,
    trace_pagination,
)
from tests.support import (
    make_multiset,
    corrupt_text,
    make_df,
    make_page,
    collect_row_multiset,
)

EDGE_CASE_BODY = r'[{"qty": -0, "unit_price": 12.50, "sku": "a\":1.50,\\", "x": [1e2,{}]},{"unit_price":1E+2,"qty":true}]'


def parse_json_objects(body):
    """Parse one complete JSON array of objects, keeping numbers as their original text. Return None for anything else."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
        else None
    )


def parse_page_bodies(spark, bodies, *columns):
    pages_df = make_df(
        spark,
        "order_pages",
        [make_page(page_no, body) for page_no, body in enumerate(bodies)],
    )
    return collect_row_multiset(
        explode_pages(pages_df.withColumn("rows_before", F.lit(0)), "page_no"), *columns
    )


def test_page_is_valid_iff_body_is_single_json_array_of_objects(spark):
    rng = Random(2)
    bodies = ["", " [ ] ", "[{}] x", "[{}][{}]", "[{}],[{}]", "[{}]]}"]
    bodies += [
        '[{"sku":"a"}]],"x":[[1]',
        '[{"sku":"b"}]],"closed":true}<html>',
        '[{}]]},"sealed":{"a":[[{}]',
    ]
    bodies += ["{}", "[null]", "[{}, 1]", "[[{}]]", "null", '[""]']
    bodies += [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        "[{1: 2}]",
        "[{},]",
        '[{"a": "\t"}]',
        '[{"a": 1, "a": 2}]',
    ]
    bodies += [
        corrupt_text(rng, EDGE_CASE_BODY, '[]{}",:\\ 1.e-n') for _ in range(3000)
    ]
    summaries_df = summarise_pages(
        make_df(
            spark,
            "order_pages",
            [make_page(page_no, body) for page_no, body in enumerate(bodies)],
        )
    )
    object_counts = {
        bodies[page_no]: num_objects
        for page_no, num_objects in collect_row_multiset(
            summaries_df, "page_no", "objects"
        )
    }
    assert object_counts == {
        body: (
            None if parse_json_objects(body) is None else len(parse_json_objects(body))
        )
        for body in bodies
    }


def test_preserves_numeric_literals_regardless_of_string_contents(spark):
    rng = Random(3)
    bodies = [
        body
        for body in {
            corrupt_text(rng, EDGE_CASE_BODY, '",:\\ 1.e-0') for _ in range(3000)
        }
        if parse_json_objects(body)
    ]
    expected = [
        (page_no, row_no, item.get("unit_price"), item.get("sku"))
        for page_no, body in enumerate(bodies)
        for row_no, item in enumerate(parse_json_objects(body), start=1)
    ]
    assert len(bodies) > 200
    assert parse_page_bodies(
        spark, bodies, "page_no", "row_no", "unit_price", "sku"
    ) == make_multiset(*expected)


def test_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    body = r"""[{"qty": 1, "qty": 2.0, "SKU": "x", "status": "a", "status": null,
                 "\u0063ountry": "\u00e9\n", "channel": false}]"""
    expected = {
        "qty": "2.0",
        "sku": None,
        "status": None,
        "country": "é\n",
        "channel": "false",
    }
    assert parse_page_bodies(spark, [body], *expected) == make_multiset(
        tuple(expected.values())
    )


def test_nested_value_is_returned_as_json_string(spark):
    body = '[{"sku": {"a": [1, "2"]}, "qty": 1.10, "status": "[not nested]"}]'
    assert parse_page_bodies(spark, [body], "sku", "qty", "status") == make_multiset(
        ('{"a":[1,"2"]}', "1.10", "[not nested]")
    )


def test_preserves_nested_numeric_literals_and_json_like_strings(spark):
    body = r'[{"sku": {"n": 12.50}, "qty": [1e2, 0.12345678901234567890123, 1e999], "status": "[\"1.0\", 2.0]"}]'
    expected = '{"n":12.50}', "[1e2,0.12345678901234567890123,1e999]", '["1.0", 2.0]'
    assert parse_page_bodies(spark, [body], "sku", "qty", "status") == make_multiset(
        expected
    )


def test_1200_digit_number_is_valid_and_preserved_verbatim(spark):
    body = f'[{{"qty": {"9" * 1200}}}]'
    pages_df = make_df(spark, "order_pages", [make_page(0, body)])
    assert collect_row_multiset(
        profile_json_keys(pages_df), "key_name", "json_type"
    ) == make_multiset(("qty", "number"))
    assert parse_page_bodies(spark, [body], "qty") == make_multiset(("9" * 1200,))


def test_parses_large_page_without_truncation(spark):
    product_name = '\\"' * 200_000
    body = json.dumps(
        [{"sku": "s"}] * 20_000 + [{"product_name": product_name, "qty": 1.5}]
    )
    assert parse_page_bodies(spark, [body], "product_name", "qty") == make_multiset(
        *[(None, None)] * 20_000, (product_name, "1.5")
    )


def test_classifies_every_fetch_outcome(strained_spark):
    full_page, partial_page = [{}, {}], [{}]
    pages_by_source = {
        1: [
            make_page(0, full_page),
            make_page(0, full_page),
            make_page(1, partial_page),
            make_page(2, full_page),
            make_page(7, full_page),
        ],
        2: [make_page(0, full_page), make_page(1, [])],
        3: [make_page(0, [])],
        4: [make_page(0, full_page)],
        5: [make_page(1, partial_page)],
        6: [
            make_page(0, full_page),
            make_page(1, [], status=503),
            make_page(2, partial_page),
        ],
        7: [make_page(0, "<html>")],
    }
    pages = [
        {**page, "source_id": source_id}
        for source_id, source_pages in pages_by_source.items()
        for page in source_pages
    ]
    outcomes_df = fetch_outcomes(
        trace_pagination(summarise_pages(make_df(strained_spark, "order_pages", pages)))
    )
    assert collect_row_multiset(outcomes_df.drop("fetched_at")) == make_multiset(
        (1, "loaded", 1, 3, 2),
        (2, "loaded", 1, 2, 0),
        (3, "empty", 0, 0, 0),
        (4, "missing_page", 1, 2, 0),
        (5, "missing_page", 0, 0, 1),
        (6, "http_error", 1, 2, 1),
        (7, "bad_body", 0, 0, 0),
    )


def test_key_profile_distinguishes_types_and_counts_duplicate_keys_once(spark):
    body = '[{"qty": "1", "x": 1, "x": null}, {"qty": 1, "x": "null", "late": {"k": 1, "k": 2}}, {"qty": [true]}]'
    profile_df = profile_json_keys(
        make_df(spark, "order_pages", [make_page(0, body, page_size=9)])
    )
    assert collect_row_multiset(
        profile_df, "key_name", "json_type", "objects", "not_in_first_row", "declared"
    ) == make_multiset(
        ("qty", "string", 1, 0, True),
        ("qty", "number", 1, 0, True),
        ("qty", "array", 1, 0, True),
        ("x", "null", 1, 0, False),
        ("x", "string", 1, 0, False),
        ("late", "object", 1, 1, False),
    )
