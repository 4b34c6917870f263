import os
import pickle
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.packing import (
    OpenWindows,
    Piece,
    pack_documents,
    pack_windows,
    build_training_sequences,
)
from orderloom.llm.queries import packed_pieces
from orderloom.llm.recipe import vocabulary_path
from orderloom.llm.tokenizing import PLAIN_LETTERS, TextEncoder, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return TextEncoder(load_tokenizer(path), {}), Tokenizer.from_file(path)


@pytest.fixture
def watched_tokenizer():
    """Return a spy on a tokenizer that has been pickled and unpickled, as it would be when sent to an executor."""
    tokenizer = pickle.loads(pickle.dumps(load_tokenizer(vocabulary_path())))
    return Mock(
        wraps=tokenizer,
        model=tokenizer.model,
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
    )


def piece_of(size):
    return Piece(0, 0, size, 0, np.zeros(size))


def get_contiguous_group_lengths(pieces, key_fn, offset_col):
    """Assert that each group's pieces are contiguous from offset 0 and return the total length per group."""
    groups = defaultdict(list)
    for piece in pieces:
        groups[key_fn(piece)].append((piece[offset_col], piece.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in groups.values()):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    return {key: sum(length for _, length in spans) for key, spans in groups.items()}


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\x0b\x1c\x85\xa0\u0301eΣİ'.7", "'s", "<|endoftext|>"])
            | st.text()
        )
    )
)
def test_encoding_matches_reference_tokenizer(encoders, parts):
    (encoder, tokenizer), texts = encoders, ["".join(text) for text in parts]
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_plain_letters_with_suffixes_match_reference_tokenizer(encoders):
    # The test words are synthetic.
    encoder, tokenizer = encoders
    suffixes = ["", *".,;:!?", "..", ".a", "'s", "7", "\u0301", "İ", "<|endoftext|>"]
    texts = [
        f"{letter}{suffix} {letter}aB{letter * 2}{suffix} {suffix}"
        for letter in PLAIN_LETTERS
        for suffix in suffixes
    ]
    actual = [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.large_string()))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["ardv"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("a", "o")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
)
def test_plain_word_encoding_respects_custom_tokenizer_config(change):
    tokenizer = load_tokenizer(vocabulary_path())
    text = "Aardvark, café and buffalo."
    change(tokenizer)
    [actual] = TextEncoder(tokenizer, {}).encode(pa.array([text]))
    assert actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_bypass_tokenizer_pipeline(watched_tokenizer, ids_of):
    text = "Aardvark, café and R2D2."
    [actual] = TextEncoder(watched_tokenizer, {}).encode(pa.array([text]))
    assert actual.tolist() == ids_of(text)[:-1].tolist()
    assert [
        word
        for word in text.split()
        if word in str(watched_tokenizer.encode.mock_calls)
    ] == ["R2D2."]


def test_encodes_word_once_per_block_when_cache_is_full(
    monkeypatch, watched_tokenizer, ids_of
):
    monkeypatch.setattr("orderloom.llm.tokenizing._CACHED_WORDS", 2)
    text = "1aardvark 2buffalo 3capercaillie " * 1000
    cache = {}
    for _ in range(2):
        actual = [
            ids.tobytes()
            for ids in TextEncoder(watched_tokenizer, cache).encode(
                pa.array([text] * 120)
            )
        ]
        assert actual == [ids_of(text)[:-1].tobytes()] * 120
    assert [
        str(watched_tokenizer.encode.mock_calls).count(word)
        for word in ("aardvark", "capercaillie")
    ] == [1, 2]


@given(st.lists(st.integers(1, 12), max_size=60))
def test_every_placement_minimizes_sum_of_squares(sizes):
    windows = OpenWindows(12)
    for size in sizes:
        counts = Counter(dict(enumerate(windows.counts.tolist())))
        levels = [level for level in range(13 - size) if level == 0 or counts[level]]
        outcomes = [
            counts - Counter([level]) + Counter([level + size]) for level in levels
        ]
        windows.place(piece_of(size))
        assert (windows.counts**2).sum() == min(
            sum(outcome[h] ** 2 for h in range(1, 12)) for outcome in outcomes
        )


def test_padding_does_not_scale_with_stream_length_without_splitting():
    def compute_padding(num_pieces):
        sizes = random.Random(0).choices(range(1, 200), k=num_pieces)
        windows = list(pack_windows(map(piece_of, sizes), window=256, smallest_gap=256))
        assert sorted(
            len(piece.ids) for pieces in windows for piece in pieces
        ) == sorted(sizes)
        return 256 * len(windows) - sum(sizes)

    assert compute_padding(40_000) < 2 * compute_padding(5000) < 2 * 256 * 30


def test_sample_packing_is_lossless_and_efficient(spark, sample_dir, ids_of):
    pieces = packed_pieces(spark, sample_dir).collect()
    tokens_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    assert get_contiguous_group_lengths(
        pieces, lambda piece: piece.doc_id, "start"
    ) == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens[piece.start :][: piece.length]),
            len(tokens),
        )
    lengths = get_contiguous_group_lengths(
        pieces, lambda piece: piece.sequence_id, "offset"
    ).values()
    assert max(lengths) == 2048 and sum(lengths) / (2048 * len(lengths)) > 0.995


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (None, "c"),
        (50, prose(1)),
        (50, prose(1)),
        (51, prose(2, 20_000)),
    ]
    df = with_conflicting_columns(documents(spark, rows), "block", "ids", "copy")
    packed_df = pack_documents(df, vocabulary_path(), 1, window=100, block_bytes=30_000)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in build_training_sequences(packed_df, pad_id=7, window=100).collect()
    }
    rebuilt = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        rebuilt[piece.doc_id, piece.copy] += sequences[piece.sequence_id].ids[
            4 * piece.offset :
        ][: 4 * piece.length]
    expected = Counter((doc_id, ids_of(text).tobytes()) for doc_id, text in rows)
    assert Counter((doc_id, ids) for (doc_id, _), ids in rebuilt.items()) == expected
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[num_tokens:].tolist() == [7] * (
            100 - num_tokens
        ) * (num_tokens.bit_count() > 1)
    rerun_df = pack_documents(
        documents(spark, rows[::-1], 5),
        vocabulary_path(),
        1,
        window=100,
        block_bytes=30_000,
    )
    assert Counter(rerun_df.collect()) == Counter(pieces)


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), vocabulary_path(), 1).collect() == []
