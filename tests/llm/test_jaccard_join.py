from itertools import combinations

import pytest

from orderloom.llm import jaccard_join
from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
)


def brute_force_clusters(rows, width=5, percent=75):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    component_ids, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_root, max_root = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_corpus():
    """Build rows with exact and near duplicates, a chain of overlapping texts, and texts sharing only a template."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts += [
        replace_random_words(prose(cluster, 120), variant, variant % 6)
        for cluster in range(6)
        for variant in range(12)
    ]
    texts += [
        replace_random_words(prose("crowd"), variant, 1 + variant % 2)
        for variant in range(60)
    ] + [prose("copied")] * 70
    chain_words = prose("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{prose('template', 60)} {prose(seed, seed % 25)}" for seed in range(100, 150)
    ]
    return [((index * 7919) % 1009 - 500, text) for index, text in enumerate(texts)]


def result(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def found_pairs(monkeypatch):
    """Record the number of tile pairs multiplied by each join."""
    original_tile_pairs = jaccard_join._tile_pairs
    counts = []

    def tile_pairs_spy(tiles_df, ratio):
        pairs_df = original_tile_pairs(tiles_df, ratio)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_tile_pairs", tile_pairs_spy)
    return counts


def test_matches_brute_force(spark):
    assert result(
        jaccard_components(documents(spark, make_near_duplicate_corpus()))
    ) == brute_force_clusters(make_near_duplicate_corpus())


def test_matches_brute_force_with_small_blocks_and_tiles(strained_spark):
    components_df = jaccard_components(
        documents(strained_spark, make_near_duplicate_corpus()),
        block_bytes=8000,
        tile_rows=4,
    )
    assert result(components_df) == brute_force_clusters(make_near_duplicate_corpus())


def test_matches_brute_force_with_custom_width_and_threshold(spark):
    components_df = jaccard_components(
        documents(spark, make_near_duplicate_corpus()),
        width=2,
        threshold=0.4,
        tile_rows=16,
    )
    assert result(components_df) == brute_force_clusters(
        make_near_duplicate_corpus(), width=2, percent=40
    )


def test_matches_brute_force_on_sample(spark, sample_dir):
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    assert result(jaccard_components(sample_df)) == brute_force_clusters(
        sample_df.select("doc_id", "text").collect()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = prose("long", 60_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    rows += [
        (4, long_text),
        (5, long_text + " " + prose("tail", 30_000)),
        (6, replace_random_words(long_text, 0, 500)),
    ]
    components_df = jaccard_components(documents(spark, rows))
    assert {row.doc_id: row.component_id for row in components_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 4,
    }


@pytest.mark.parametrize("count_links", [True, False])
def test_overlapping_clusters_with_outliers_match_brute_force(spark, count_links):
    words = prose("crowd", 260).split(" ")
    originals = [" ".join(words[start : start + 200]) for start in (0, 24, 48)]
    texts = [
        replace_random_words(text, variant, variant % 7)
        for text in originals
        for variant in range(70)
    ]
    rows = list(enumerate(texts + texts[::9]))
    expected = [
        (*row, n_links if count_links else n_links > 0)
        for *row, n_links in brute_force_clusters(rows)
    ]
    assert (
        result(
            jaccard_components(
                documents(spark, rows), count_links=count_links, tile_rows=8
            )
        )
        == expected
    )


def test_counts_links_in_large_cluster_without_pairing_tiles(spark, found_pairs):
    words = prose("crowd", 100).split()
    cluster_size = 20_000
    rows = [
        (n, " ".join([*words[: n % 100], f"own{n}", *words[n % 100 + 1 :]]))
        for n in range(cluster_size)
    ]
    components_df = jaccard_components(documents(spark, rows))
    assert result(components_df.groupBy("component_id", "n_links").count()) == [
        (0, cluster_size - 1, cluster_size)
    ]
    assert found_pairs == [0]


def test_drops_near_duplicates_linked_through_original_without_pairing_tiles(
    spark, found_pairs
):
    original = " ".join(prose("crowd", 100).split())
    rows = [
        (0, original),
        *(
            (doc_id, replace_random_words(original, doc_id, 2))
            for doc_id in range(1, 10_000)
        ),
    ]
    assert [
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ] == [0]
    assert found_pairs == [0]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1)
    rows = [
        (3, text),
        (2, text),
        (2, text),
        (9, text + " more"),
        (None, text),
        (4, None),
        (5, None),
        (6, prose(2)),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "block", "content", "digest", "leading_rows", "n_links"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted((row.doc_id or 0, row.row) for row in deduped_df.collect()) == [
        (n, "extra") for n in (0, 2, 4, 5, 6)
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_threshold_must_be_positive(spark):
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), threshold=0)
