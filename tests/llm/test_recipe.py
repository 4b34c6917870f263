"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from orderloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
)

SHARED_PASSAGE = prose("passage", 60)
CLEAN_DOCS = {doc_id: prose(doc_id, 200) for doc_id in range(100)}
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id, 200).upper().replace(" ", "!! ") for doc_id in range(100, 140)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: replace_random_words(CLEAN_DOCS[2], 0, 2)}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{prose(doc_id, 150)} {SHARED_PASSAGE}" for doc_id in (300, 301)
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | dict(enumerate(EDGE_CASE_TEXTS, 400))
    )
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, prose("no id"), None, "a")]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    stage_dfs = [with_conflicting_columns(documents(spark, rows), "block", "size")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    _, filtered, deduped, substring_deduped, mixed, pieces = (
        df.collect() for df in stage_dfs
    )

    def get_injected_ids(stage_rows):
        return sorted(row.doc_id for row in stage_rows if row.doc_id in range(400))

    assert get_injected_ids(filtered) == sorted(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS, 5]
    )
    assert (
        get_injected_ids(deduped)
        == get_injected_ids(substring_deduped)
        == [*CLEAN_DOCS, *SHARED_PASSAGE_DOCS]
    )
    deduped_texts = {
        row.doc_id: row.text
        for row in substring_deduped
        if row.n_chars == len(row.text or "")
    }
    assert (
        CLEAN_DOCS.items() <= deduped_texts.items()
        and SHARED_PASSAGE in deduped_texts[300]
        and SHARED_PASSAGE[:100] not in deduped_texts[301]
    )
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    assert [
        8 * word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ] == pytest.approx([5, 2, 1], abs=0.1)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_yields_no_pieces(spark, tmp_path):
    for table in ("documents", "labels"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
