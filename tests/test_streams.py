"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.cli import PLANS
from orderloom.operators.cleaning import rejected_lines
from orderloom.plans.sql import render_statement
from orderloom.sources.tables import read_table, stream_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import landing
from tests.awkward import make_edge_case_tables
from tests.support import (
    append_input_file,
    assert_tables_equal,
    make_timestamp,
    make_multiset,
    make_feed_row,
    make_order,
    make_page,
    rows_moved,
    collect_row_multiset,
    run_sql,
    write_input_tables,
)

STREAMS = [name for name in PLANS if name.startswith("stream_")]


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after publishing a batch, so Spark replays it."""
    commit_path = max(output_dir.glob("_streams/*/commits/[0-9]*"))
    commit_path.unlink()
    for checksum_path in commit_path.parent.glob(f".{commit_path.name}*.crc"):
        checksum_path.unlink()


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory):
    """Yield futures of each stream's result and warehouse after three out-of-order loads, a restart and a batch replay.

    The tables are compacted after the second and third loads.
    """
    tables = make_edge_case_tables()
    session = spark.newSession()
    session.conf.set("spark.orderloom.compactEvery", "1")

    def replay_stream(name, base_dir):
        append_input_file(base_dir / "in", "fx_rates", tables["fx_rates"])
        for load_index in range(3):
            for table in ("order_feed", "order_pages", "rate_payloads"):
                append_input_file(base_dir / "in", table, tables[table][load_index::3])
            if load_index == 2:
                remove_last_checkpoint_commit(base_dir / "out")
            result_df = PLANS[name](
                session, str(base_dir / "in"), str(base_dir / "out")
            )
        return result_df.toArrow(), Warehouse(spark, str(base_dir / "out"))

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(replay_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_matches_batch_result(replays, awkward_dir, name):
    result, _ = replays[name].result()
    assert_tables_equal(result, run_sql(awkward_dir, render_statement(name)))


def test_streaming_page_ingestion_matches_batch_ingestion(replays, awkward_dir):
    _, warehouse = replays["stream_ingest_pages"].result()
    assert_tables_equal(
        warehouse.read("orders_raw").toArrow(),
        run_sql(awkward_dir, render_statement("ingest_orders")),
    )


def test_each_invalid_row_is_quarantined_once(spark, replays, awkward_dir):
    _, warehouse = replays["stream_clean_orders"].result()
    expected_df = rejected_lines(read_table(spark, awkward_dir, "order_feed"))
    assert collect_row_multiset(
        warehouse.read("feed_lines_rejected")
    ) == collect_row_multiset(expected_df)


def test_running_stream_does_not_publish_incomplete_fetches(spark, warehouse, tmp_path):
    partial_fetch_pages = [
        make_page(0, [make_order(sku="old")] * 2),
        make_page(1, [], fetched_at=make_timestamp(hours=1)),
    ]
    input_dir = write_input_tables(tmp_path / "in", order_pages=partial_fetch_pages)
    query = landing.ingest_pages(stream_table(spark, input_dir, "order_pages")).start(
        warehouse, every="100 milliseconds"
    )

    def ingest_and_collect_skus(*pages):
        if pages:
            append_input_file(input_dir, "order_pages", list(pages))
        query.processAllAvailable()
        return collect_row_multiset(warehouse.read("orders_raw"), "sku")

    try:
        assert ingest_and_collect_skus() == make_multiset()
        assert ingest_and_collect_skus(
            make_page(
                0, [make_order(sku="new")] * 2, fetched_at=make_timestamp(hours=1)
            )
        ) == make_multiset(("new",), ("new",))
        assert ingest_and_collect_skus(make_page(1, [])) == make_multiset(
            ("new",), ("new",)
        )
    finally:
        query.stop()


def test_stream_fails_when_checkpoint_is_behind_output_tables(
    spark, warehouse, tmp_path
):
    with warehouse.release() as release:
        release.notes["last_batch_of_clean_orders"] = 5
    input_dir = write_input_tables(tmp_path / "in", order_feed=[make_feed_row(1)])
    with pytest.raises(
        StreamingQueryException, match="is at batch 0, but its tables at 5"
    ):
        PLANS["stream_clean_orders"](spark, input_dir, warehouse.root)


def test_stream_without_input_files_creates_empty_table(spark, tmp_path):
    (tmp_path / "order_feed.parquet").mkdir()
    assert PLANS["stream_quality_monitor"](spark, str(tmp_path)).isEmpty()


def test_ingesting_small_export_does_not_scan_other_sources(spark, tmp_path):
    historical_pages = [
        make_page(0, [make_order(sku="old")] * 30, source, page_size=100)
        for source in range(2000)
    ]
    input_dir = write_input_tables(tmp_path / "in", order_pages=historical_pages)
    output_dir = str(tmp_path / "out")
    PLANS["stream_ingest_pages"](spark, input_dir, output_dir)
    append_input_file(
        input_dir,
        "order_pages",
        [
            make_page(
                0,
                [make_order(sku="new")] * 40,
                7,
                make_timestamp(hours=1),
                page_size=100,
            )
        ],
    )
    with rows_moved(spark) as metrics:
        PLANS["stream_ingest_pages"](spark, input_dir, output_dir)
    assert (
        metrics["read"] < 1000
        and metrics["written"] < 40 * 4
        and metrics["shuffled"] < 40 * 4
    )
    counts_df = Warehouse(spark, output_dir).read("orders_raw").groupBy("sku").count()
    assert collect_row_multiset(counts_df) == make_multiset(
        ("old", 60_000 - 30), ("new", 40)
    )


def test_refund_matches_late_arriving_sale_from_exactly_168_hours_earlier(
    spark, tmp_path
):
    refunds = [
        make_feed_row(1, make_timestamp(hours=168), status="refunded"),
        make_feed_row(2, make_timestamp(hours=168, seconds=1), status="refunded"),
    ]
    input_dir = write_input_tables(
        tmp_path / "in",
        order_feed=[*refunds, make_feed_row(3, make_timestamp(), status="refunded")],
    )

    def run_refund_matching():
        matches_df = PLANS["stream_refund_matching"](
            spark, input_dir, str(tmp_path / "out")
        )
        return collect_row_multiset(
            matches_df, "refund_feed_id", "sale_feed_id", "delay_seconds"
        )

    assert run_refund_matching() == make_multiset(
        (1, None, None), (2, None, None), (3, None, None)
    )
    append_input_file(
        input_dir,
        "order_feed",
        [make_feed_row(4, make_timestamp()), make_feed_row(5, make_timestamp())],
    )
    assert run_refund_matching() == make_multiset(
        (1, 5, 168 * 3600), (2, None, None), (3, 5, 0)
    )
