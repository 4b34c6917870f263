from collections import defaultdict

from orderloom.llm.__main__ import main
from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    compute_phrase_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)


def test_fingerprints_match_iff_texts_match(spark):
    long_text = prose("long", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "aa",
        "ab",
        "ba",
        "aab",
        "abb",
        long_text,
        long_text + ".",
        *map(prose, range(200)),
    ]
    df = documents(spark, [(None, text) for text in texts + texts[::-1]], partitions=5)
    pairs = {
        (text or "", fp)
        for text, fp in df.select("text", fingerprint("text")).collect()
    }
    assert len(pairs) == len({fp for _, fp in pairs}) == len(texts) - 1


def test_estimated_similarity_reflects_text_overlap(spark):
    text = prose("text", 900)
    cases = {
        "same": (text, 1, 1),
        "shifted": ("Preface. " + text, 0.85, 1),
        "touched": (replace_random_words(text, 0, 5), 0.75, 0.99),
        "halves swapped": (text[2700:] + text[:2700], 0.8, 1),
        "half": (text[:2700] + prose("other", 450), 0.2, 0.45),
        "unrelated": (prose("other", 900), 0, 0.05),
        "empty": (None, 0, 0),
    }
    pairs_df = spark.createDataFrame(
        [(name, text, other) for name, (other, _, _) in cases.items()],
        ["name", "a", "b"],
    )
    for name, similarity in pairs_df.select(
        "name", estimate_similarity(fingerprint("a"), fingerprint("b"))
    ).collect():
        assert cases[name][1] <= similarity <= cases[name][2], name


def test_null_fingerprint_is_treated_as_empty_text(spark):
    df = spark.sql("SELECT '' AS text, string(NULL) AS missing")
    assert (
        df.select(estimate_similarity(fingerprint("text"), "missing")).first()[0] == 1
    )


def test_interior_phrase_signatures_are_independent_of_passage_offset(spark):
    passage = prose("passage", 1500).encode()
    texts = {
        doc_id: prose(doc_id)[:doc_id].encode() + passage + prose(-doc_id).encode()
        for doc_id in range(12)
    }
    df = with_conflicting_columns(
        documents(spark, [(n, text.decode()) for n, text in texts.items()]), "level"
    )
    interior_phrases = defaultdict(set)
    phrases_by_signature = defaultdict(set)
    for doc_id, level, start, length, signature in compute_phrase_signatures(
        df, shortest=1
    ).collect():
        phrases_by_signature[signature].add(texts[doc_id][start : start + length])
        offset = start - texts[doc_id].index(passage)
        if level <= 3 and 500 <= offset <= len(passage) - 500:
            interior_phrases[doc_id].add((level, offset, length, signature))
    assert len(interior_phrases[0]) > 1000 and all(
        interior_phrases[doc_id] == interior_phrases[0] for doc_id in texts
    )
    assert all(len(phrases) == 1 for phrases in phrases_by_signature.values())


def test_empty_texts_and_tables_have_no_phrases(spark):
    assert (
        compute_phrase_signatures(
            documents(spark, [(1, None), (2, "")]), shortest=1
        ).collect()
        == []
    )
    assert compute_phrase_signatures(documents(spark, [])).collect() == []
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_cli_writes_one_fingerprint_per_distinct_sample_text(
    spark, sample_dir, tmp_path
):
    main(["document_fingerprints", sample_dir, str(tmp_path / "out")])
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    rows = (
        spark.read.parquet(str(tmp_path / "out"))
        .join(sample_df, "doc_id")
        .select("text", "fingerprint")
        .collect()
    )
    assert len(rows) == sample_df.count()
    assert (
        len(set(rows))
        == len({row.text for row in rows})
        == len({row.fingerprint for row in rows})
    )
