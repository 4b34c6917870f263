from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.mixing import assign_cyclic_weights, mix_sources
from orderloom.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def compute_redistributed_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source or "")),
            cycle((5, 2, 1)),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        size_per_weight = (source_sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: size_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source, target in targets.items()
            if target > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_valid_mixing_report(report, rows):
    source_by_doc_id = {row.doc_id: row.source for row in rows}
    assert Counter((r.doc_id, r.size) for r in report) == Counter(
        (r.doc_id, len(split_words(r.text))) for r in rows
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in report:
        source = source_by_doc_id[row.doc_id]
        source_sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = compute_redistributed_targets(source_sizes)
    for row in report:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert row.size == 0 or row.copies - row.target // row.source_size in (0, 1)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in source_sizes
    )


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir):
    report_df = source_mix(spark, sample_dir)
    assert_valid_mixing_report(
        report_df.collect(), read_corpus_table(spark, sample_dir, "documents").collect()
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_mixes_edge_case_rows_and_capped_sources_deterministically(
    spark, strained_spark
):
    sources = (
        ["big"] * 300 + ["A"] * 3 + ["Z"] * 20 + ["é"] * 30 + [None] * 60 + [""] * 9
    )
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (doc_id, text, "en", "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ]
    rows += [
        (2000, None, "en", "blank"),
        (None, prose(0, 20_000), "en", "big"),
        *[(2001, "a b", "en", "big")] * 2,
    ]
    df = with_conflicting_columns(
        documents(strained_spark, rows), "origin", "key", "size", "copies", "weight"
    )
    mixture = mix_sources(df, assign_cyclic_weights(df, (5, 2, 1)))
    report = mixture.report().collect()
    assert_valid_mixing_report(report, df.collect())
    assert mixture.documents().columns == df.columns
    expected = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixture.documents().collect()) == expected
    reordered_df = documents(spark, rows[::-1], partitions=7)
    assert Counter(
        mix_sources(reordered_df, assign_cyclic_weights(reordered_df, (5, 2, 1)))
        .report()
        .collect()
    ) == Counter(report)


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [
        (doc_id, "word", "en", "web" if doc_id < 9000 else "unweighted")
        for doc_id in range(9100)
    ]
    weights_df = spark.sql("SELECT 'web' AS source, 1 AS weight")
    quality = F.expr("CASE doc_id % 3 WHEN 1 THEN 1 WHEN 2 THEN 4 END")
    sampled_rows = (
        mix_sources(documents(spark, rows), weights_df, share=0.05, quality=quality)
        .documents()
        .collect()
    )
    counts = Counter(row.doc_id % 3 for row in sampled_rows if row.source == "web")
    assert (
        counts.total() == len(sampled_rows) == 455
        and counts[0] == 0
        and 3 < counts[2] / counts[1] < 5
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        mix_sources(empty_df, assign_cyclic_weights(empty_df, (5, 2, 1)))
        .report()
        .collect()
        == []
    )
