import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.queries import shard_manifest
from orderloom.llm.sharding import shard_documents, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def assert_valid_shard_layout(rows, num_shards, tolerance=0.002):
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = shard_sizes.total() / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2)
    boundaries = accumulate(shard_sizes[shard] for shard in range(num_shards))
    assert all(
        abs(boundary - i * target_size) <= max_deviation + 1e-6
        for i, boundary in enumerate(boundaries, 1)
    )


def test_sample_manifest_is_balanced_and_matches_documents(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir).collect()
    assert_valid_shard_layout(manifest, 24)
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert (
        sorted((row.doc_id, row.size, row.text_crc32) for row in manifest) == expected
    )


def test_splits_only_large_duplicate_groups_and_is_independent_of_partitioning(
    spark, strained_spark
):
    rows = [
        (i * 10**15, prose(i // 2, 20) if i < 400 else prose(0, 20))
        for i in range(-400, 800)
    ]
    sharded_rows = shard_documents(documents(spark, rows), 7, part_bytes=8000).collect()
    assert_valid_shard_layout(sharded_rows, 7)
    shards_per_text = Counter(
        text for text, _ in {(record.row.text, record.shard) for record in sharded_rows}
    )
    assert (
        shards_per_text[prose(0, 20)] >= 3
        and max(
            count for text, count in shards_per_text.items() if text != prose(0, 20)
        )
        <= 2
    )
    rerun_rows = shard_documents(
        documents(strained_spark, rows[::-1], partitions=7), 7, part_bytes=8000
    ).collect()
    assert sorted(rerun_rows) == sorted(sharded_rows)


def test_uses_single_shuffle_and_writes_in_slot_order(spark, sample_dir, tmp_path):
    sharded_df = shard_documents(
        read_corpus_table(spark, sample_dir, "documents"), 3, part_bytes=300_000
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_handles_edge_case_rows_and_more_shards_than_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        (50, "b"),
        (50, "b"),
        (2**63 - 1, prose(1, 100_000)),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "key", "size", "part", "shard", "slot"
    )
    sharded_rows = shard_documents(df, 24).collect()
    assert_valid_shard_layout(sharded_rows, 24)
    assert Counter(record.row for record in sharded_rows) == Counter(df.collect())
    assert_valid_shard_layout(shard_documents(df, 1).collect(), 1)


def test_empty_table(spark):
    assert shard_documents(documents(spark, []), 24).collect() == []
