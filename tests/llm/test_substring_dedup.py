import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.substring_dedup import deduplicate_substrings, drop_repeated_passages
from orderloom.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, min_length=100):
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        retained_bytes = (
            None
            if text is None
            else bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
        )
        expected.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\x01+", duplicate_mask)],
                retained_bytes,
            )
        )
    return expected


def result(df):
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in df.collect()
    )


def make_corpus():
    """Build rows with exact and near duplicates, a shared passage, and a common line below the minimum match length."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[prose("copied")] * 30,
        prose("twice") * 2,
    ]
    texts += [
        replace_random_words(prose(cluster, 150), variant, variant)
        for cluster in range(4)
        for variant in range(6)
    ]
    texts += [
        f"{prose(seed, seed % 30)} {prose('passage', 40)}é{prose(-seed, 20)}"
        for seed in range(100, 130)
    ]
    texts += [
        f"{prose(seed, 20)}\n{prose('line')[:85]}\n{prose(-seed, 20)}"
        for seed in range(200, 240)
    ]
    return [((index * 7919) % 1009 - 500, text) for index, text in enumerate(texts)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"abab", b"a" * 9]), max_size=90),
    st.integers(1, 45),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@given(
    st.lists(st.binary(min_size=3, max_size=3)),
    st.lists(st.binary(min_size=3, max_size=3)),
)
def test_merged_runs_are_sorted(first, second):
    merged = merge_runs(np.array(sorted(first), "S3"), np.array(sorted(second), "S3"))
    assert merged.tobytes() == b"".join(sorted(first + second))


def test_matches_brute_force(spark):
    assert result(
        deduplicate_substrings(documents(spark, make_corpus()))
    ) == brute_force_substring_dedup(make_corpus())


def test_matches_brute_force_with_many_shards_and_skewed_anchors(strained_spark):
    deduped_df = deduplicate_substrings(
        documents(strained_spark, make_corpus()),
        block_bytes=6000,
        shard_bytes=1500,
        busy_anchor=8,
    )
    assert result(deduped_df) == brute_force_substring_dedup(make_corpus())


def test_matches_brute_force_with_short_windows_on_binary_alphabet(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices("a\x00", k=rng.randrange(120))))
        for doc_id in range(300)
    ]
    deduped_df = deduplicate_substrings(
        documents(spark, rows),
        length=17,
        block_bytes=4000,
        shard_bytes=1000,
        busy_anchor=60,
    )
    assert result(deduped_df) == brute_force_substring_dedup(rows, 17)


def test_matches_brute_force_on_sample(spark, sample_dir):
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    assert result(deduplicate_substrings(sample_df)) == brute_force_substring_dedup(
        map(tuple, sample_df.select("doc_id", "text").collect())
    )


def test_handles_minimum_match_length_document_boundaries_and_long_texts(spark):
    digits = "".join(f"{i:03}" for i in range(200))
    long_text = prose("long", 200_000)
    rows = [
        (1, digits[:300]),
        (2, digits[300:]),
        (3, f"<{digits[:99]}>"),
        (4, f"[{digits[:100]}]"),
    ]
    rows += [
        (5, digits[240:360]),
        (6, long_text + long_text[:200_000]),
        (7, f"start {long_text[-5000:]}"),
        (8, "x" * 150_000),
    ]
    actual = result(deduplicate_substrings(documents(spark, rows)))
    assert [spans for _, _, spans, _ in actual[:5]] == [[], [], [], [(1, 101)], []]
    assert actual == brute_force_substring_dedup(rows)


def test_preserves_valid_utf8_and_other_columns(spark):
    shared, other = prose(1), prose(2)
    rows = [
        (1, f"ä{shared}é"),
        (2, f"Ĥ{shared}è"),
        (3, other),
        (3, other),
        (None, other),
        (4, None),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "block", "content", "kept", "spans"
    )
    deduped_df = drop_repeated_passages(df)
    assert deduped_df.columns == df.columns
    expected = [
        (1, f"ä{shared}é"),
        (2, "Ĥè"),
        (3, other),
        (3, ""),
        (None, ""),
        (4, None),
    ]
    assert sorted(
        (
            (row.doc_id, row.text)
            for row in deduped_df.where("kept = 'extra'").collect()
        ),
        key=str,
    ) == sorted(expected, key=str)


def test_empty_table(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []


def test_rejects_windows_too_short_for_anchor(spark):
    with pytest.raises(ValueError):
        deduplicate_substrings(documents(spark, []), length=8)
