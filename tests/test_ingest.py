"""Tests for ingesting exports, snapshots and paginated endpoints."""

import gzip
import io
import json
from pathlib import Path
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from orderloom.errors import PageError, PipelineError
from orderloom.jobs.ingest import ingest, restore_snapshot
from orderloom.plans import operations
from orderloom.search import count_present
from orderloom.sources import endpoint
from orderloom.sources.endpoint import (
    HttpTransport,
    fetch_pages,
    fetched_rows,
    page_ranges,
)
from orderloom.sources.tables import read_with_merged_schema, read_table
from orderloom.sources.warehouse import Warehouse
from tests.support import (
    make_timestamp,
    make_multiset,
    make_df,
    make_order,
    make_page,
    collect_row_multiset,
)


def test_source_is_replaced_only_by_newer_complete_fetch(spark, warehouse):
    def ingest_fetches(*fetches):
        pages = [
            make_page(0, body, source_id, make_timestamp(hours=hour), status=status)
            for source_id, hour, body, status in fetches
        ]
        with warehouse.release() as release:
            report = ingest(release, make_df(spark, "order_pages", pages))
        assert Path(release.notes["snapshot"]).is_dir()
        return report["fetches"], collect_row_multiset(
            warehouse.read("orders_raw"), "source_id", "sku"
        )

    old_rows = [make_order(sku="old")]
    new_rows = [make_order(sku="new")]
    assert ingest_fetches() == ({}, make_multiset())
    expected_initial = make_multiset(*((source_id, "old") for source_id in range(4)))
    assert ingest_fetches(
        *((source_id, 1, old_rows, 200) for source_id in range(4))
    ) == ({"loaded": 4}, expected_initial)
    assert ingest_fetches(
        (0, 2, new_rows, 200),
        (1, 2, [], 200),
        (2, 2, new_rows, 503),
        (3, 0, new_rows, 200),
    ) == (
        {"loaded": 2, "empty": 1, "http_error": 1},
        make_multiset((0, "new"), (1, "old"), (2, "old"), (3, "old")),
    )


def test_superseded_exports_are_soft_deleted_then_compacted_at_half_the_table(
    spark, strained_spark, warehouse
):
    def ingest_sources(hour, *source_ids):
        pages = [
            make_page(
                0,
                [make_order(sku=f"hour {hour}")],
                source_id,
                make_timestamp(hours=hour),
            )
            for source_id in source_ids
        ]
        with warehouse.release() as release:
            ingest(release, make_df(spark, "order_pages", pages))
        return spark.read.parquet(*release.folders("orders_raw")).count()

    assert [ingest_sources(1, 0, 1, 2), ingest_sources(2, 0)] == [3, 4]
    raw_dfs = (
        Warehouse(strained_spark, warehouse.root).read("orders_raw"),
        read_table(spark, warehouse.root, "orders_raw"),
        read_with_merged_schema(spark, warehouse.root, "orders_raw"),
    )
    assert [collect_row_multiset(raw_df, "sku") for raw_df in raw_dfs] == [
        make_multiset(("hour 2",), ("hour 1",), ("hour 1",))
    ] * 3
    assert ingest_sources(3, 0, 1) == 3 and not warehouse.latest().has(
        "orders_raw_withdrawn"
    )
    assert collect_row_multiset(
        warehouse.read("orders_raw"), "source_id", "sku"
    ) == make_multiset((0, "hour 3"), (1, "hour 3"), (2, "hour 1"))


def test_ingest_fails_when_existing_rows_have_no_source_id(spark, warehouse):
    with pytest.raises(
        PipelineError, match="which source"
    ), warehouse.release() as release:
        release.replace("orders_raw", make_df(spark, "orders_raw", [make_order()]))
        ingest(release, make_df(spark, "order_pages", [make_page(0, [make_order()])]))


def test_restore_accepts_json_array_and_preserves_table_on_empty_or_corrupt_snapshot(
    warehouse, tmp_path
):
    def restore(filename, text):
        (tmp_path / filename).write_text(text)
        with warehouse.release() as release:
            return restore_snapshot(release, str(tmp_path / filename))

    assert restore(
        "array.json", '\n [\n{"qty": 2, "unit_price": 12.50,\n "sku": ""},\n{}\n]'
    )
    assert not restore("empty.json", "[]")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        restore("cut.json", '{"qty": "1"}\n{"qty": ')
    assert collect_row_multiset(
        warehouse.read("orders_raw"), "qty", "unit_price", "sku"
    ) == make_multiset(("2", "12.50", ""), (None,) * 3)


@pytest.mark.parametrize("name", ["marked.json", "indented.json", "packed.json.gz"])
def test_detects_json_array_with_bom_leading_whitespace_or_gzip(
    warehouse, tmp_path, name
):
    json_array = b'[\n{"qty": 2},\n{"qty":\n3}\n]'
    contents_by_name = {
        "marked.json": b"\xef\xbb\xbf" + json_array,
        "indented.json": b" " * 5000 + b"\n" + json_array,
    }
    (tmp_path / name).write_bytes(contents_by_name.get(name, gzip.compress(json_array)))
    with warehouse.release() as release:
        assert restore_snapshot(release, str(tmp_path / name))
    assert collect_row_multiset(warehouse.read("orders_raw"), "qty") == make_multiset(
        ("2",), ("3",)
    )


def make_export_handler(
    num_rows: int, most_per_page: int = 100, broken_from: int | None = None
):
    def handle_request(start, end):
        row_ids = range(num_rows)[start : end + 1][:most_per_page]
        should_fail = start == broken_from and end > start
        return 503 if should_fail else 206, json.dumps(
            [{"order_id": f"{row_id:03d}", "qty": row_id} for row_id in row_ids]
        )

    return handle_request


@pytest.mark.parametrize(("size", "readers"), [(0, 2), (9, 1), (30, 2), (57, 4)])
def test_reads_every_row_once_regardless_of_last_page_size(spark, size, readers):
    pages_df = fetch_pages(
        spark, make_export_handler(size), page_size=10, readers=readers
    )
    rows_df = fetched_rows(pages_df)
    assert collect_row_multiset(rows_df, "row_no", "qty") == make_multiset(
        *((i + 1, str(i)) for i in range(size))
    )
    assert collect_row_multiset(
        page_ranges(pages_df, rows_df), "range_start", "range_end", "n_rows"
    ) == make_multiset(
        *((start, start + 9, min(size - start, 10)) for start in range(0, size + 1, 10))
    )


def test_ingests_endpoint_and_restores_from_snapshot(
    spark, warehouse, tmp_path, monkeypatch
):
    transport_calls = []
    monkeypatch.setattr(
        operations,
        "HttpTransport",
        lambda *args: transport_calls.append(args) or make_export_handler(25),
    )
    session = spark.newSession()
    # The URL and token are dummy test values.
    session.conf.set("spark.orderloom.secret.header.token", "made-up")
    operations.ingest_endpoint(
        session,
        "https://shop.example/orders",
        warehouse.root,
        source_id=4,
        page_size=10,
    )
    assert transport_calls == [("https://shop.example/orders", {"token": "made-up"})]
    assert collect_row_multiset(
        warehouse.read("orders_raw"), "source_id", "row_no"
    ) == make_multiset(*((4, n) for n in range(1, 26)))

    operations.restore_snapshot(
        spark, warehouse.latest().notes["snapshot"], str(tmp_path)
    )
    restored_df, ingested_df = (
        read_table(spark, root_dir, "orders_raw")
        for root_dir in (str(tmp_path), warehouse.root)
    )
    assert collect_row_multiset(restored_df) == collect_row_multiset(ingested_df)


@pytest.mark.parametrize(
    ("transport", "complaint"),
    [
        (make_export_handler(35, broken_from=20), "page 2 .* could not be read"),
        (make_export_handler(35, most_per_page=5), "page 0 .* holds 5 rows"),
        (make_export_handler(8, most_per_page=5), "page 0 .* holds 5 rows"),
        (lambda start, end: (401, "no entry"), "status 401"),
        (lambda start, end: (200, "[{}, {}]"), "at most one row"),
        (lambda start, end: (200, "[{}]"), "ignores"),
    ],
    ids=[
        "failed page",
        "capped pages",
        "capped last page",
        "refused",
        "ranges ignored",
        "endless",
    ],
)
def test_invalid_page_fails_entire_fetch(spark, transport, complaint):
    with pytest.raises(PageError, match=complaint):
        fetch_pages(spark, transport, page_size=10)


def test_http_transport_sends_range_header_and_treats_416_as_empty_page(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.get_header("Range") != "10-19":
            raise HTTPError(
                request.full_url,
                416 if request.get_header("Range") == "90-99" else 500,
                "Oops",
                {},
                None,
            )
        response = io.BytesIO(json.dumps([request.get_header("Token")]).encode())
        response.status = 206
        return response

    monkeypatch.setattr(endpoint, "urlopen", fake_urlopen)
    # The URL and token are dummy test values.
    transport = HttpTransport("https://shop.example/orders", {"token": "made-up"})
    assert [transport(10, 19), transport(90, 99), transport(0, 9)] == [
        (206, '["made-up"]'),
        (200, "[]"),
        (500, "Oops"),
    ]
    assert "made-up" not in repr(transport)


def test_finds_sequence_length_in_logarithmic_number_of_probes():
    for size in [*range(70), 10**9]:
        probes = []
        assert count_present(lambda index: probes.append(index) or index < size) == size
        assert len(probes) <= 2 * size.bit_length() + 1


def test_single_reader_writes_large_export_in_small_row_groups(spark):
    pages_df = fetch_pages(
        spark, make_export_handler(40_500, most_per_page=1000), readers=1
    )
    file_metadata = [
        pq.read_metadata(path.removeprefix("file:")) for path in pages_df.inputFiles()
    ]
    row_groups = [
        metadata.row_group(i)
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    assert [row_group.num_rows for row_group in row_groups] == [16, 16, 9]
    assert not any(
        row_group.column(pages_df.columns.index("body")).is_stats_set
        for row_group in row_groups
    )
    assert collect_row_multiset(fetched_rows(pages_df), "row_no") == make_multiset(
        *((i,) for i in range(1, 40_501))
    )
