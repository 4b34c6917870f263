from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.quality_rules import (
    drop_outliers,
    evaluate_documents,
    sketch_documents,
)
from orderloom.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from orderloom.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def get_base_metrics(rows):
    return Counter(tuple(row[name] for name in BASE_COLUMNS) for row in rows)


def make_text_with_symbols(seed):
    return prose(seed, 100).replace(" ", " # ", 25 + seed % 10)


def test_sample_metrics_match_brute_force_and_clean_documents_pass(spark, sample_dir):
    results = quality_verdicts(spark, sample_dir).collect()
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert get_base_metrics(results) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    labels = dict(
        read_corpus_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    kept_by_label = {
        label: [
            r.kept
            for r in results
            if labels.get(r.doc_id) == label and not r.base_failed
        ]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.1


def test_handles_edge_case_rows_and_base_rule_boundaries(spark):
    def make_text(num_words):
        return " ".join(f"w{i}" for i in range(num_words))

    texts = [
        *EDGE_CASE_TEXTS,
        make_text(9),
        make_text(10),
        f"{make_text(45)} {make_text(5)}",
        f"{make_text(44)} {make_text(5)}",
        prose(0, 200_000),
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)] + [
        (None, prose(1), "en", None)
    ] * 2
    df = with_conflicting_columns(
        documents(spark, rows), "origin", "n", "kept", "n_words", "symbols"
    )
    results = evaluate_documents(df).collect()
    assert get_base_metrics(results) == Counter(
        brute_force_quality_metrics(*row[:2]) for row in rows
    )
    assert all(row.kept is False for row in results if row.base_failed)
    assert [row.kept for row in results if row.doc_id is None] == [True, True]


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(
    strained_spark,
):
    rows = [(seed, prose(seed, 100), "en", None) for seed in range(200)]
    rows += [
        (seed, make_text_with_symbols(seed), "sh", "forum") for seed in range(200, 260)
    ]
    cases = {
        1000: ("en", None),
        1001: ("sh", "forum"),
        1002: ("sh", "new"),
        1003: ("en", "new"),
        1004: ("xx", "new"),
    }
    rows += [
        (doc_id, make_text_with_symbols(5), *group_key)
        for doc_id, group_key in cases.items()
    ]
    dropped_rows = (
        evaluate_documents(documents(strained_spark, rows)).where("NOT kept").collect()
    )
    assert {row.doc_id: row.outside for row in dropped_rows} == dict.fromkeys(
        [1000, 1003, 1004], ["symbols"]
    )


def test_filters_new_batch_using_historical_and_current_sketches(spark):
    historical_sketches_df = sketch_documents(
        documents(spark, [(seed, prose(seed, 100)) for seed in range(60)])
    )
    batch = [
        (100, make_text_with_symbols(0)),
        (101, make_text_with_symbols(1)),
        (102, prose(102, 100)),
        (103, None),
    ]
    batch = with_conflicting_columns(documents(spark, batch), "kept", "origin")
    filtered_df = drop_outliers(
        batch, historical_sketches_df.union(sketch_documents(batch))
    )
    assert filtered_df.collect() == batch.where("doc_id = 102").collect()


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000))
    df = spark.createDataFrame(
        pa.table(
            {"all": np.ones(5000), "part": np.arange(5000) // 700, "value": values}
        )
    )
    merged_df = merge_sketches(build_sketches(df, ["all", "part"], "value"), ["all"])
    probabilities = {"a": 0.1, "b": 0.5, "c": 0.999}
    actual = sketch_quantiles(merged_df, ["all"], probabilities).first()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual["count"] == 5000 and [actual.a, actual.b, actual.c] == pytest.approx(
        expected, rel=RELATIVE_ERROR
    )


def test_empty_table(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
