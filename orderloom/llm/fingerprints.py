"""Document fingerprinting using locally consistent parsing.

A text's bytes are grouped into phrases, each phrase is hashed, and the hashes are parsed again until one remains.
Phrase boundaries come from deterministic coin tossing (Cole and Vishkin, 1986; Mehlhorn, Sundar and Uhrig, 1997),
which depends on only a few neighbours. A passage therefore produces the same phrases and hashes regardless of its
position, except for a few at either end on each level.

A fingerprint is the root hash of the whole text followed by a MinHash sketch of its phrase hashes. Texts are
processed independently, so every job here runs in a single pass without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    flag_run_starts,
    bounds_to_row_indices,
    mix64,
    iter_text_chunks,
    unpack_arrays,
)

# Shorter phrases are often shared by unrelated texts in the same language.
MIN_PHRASE_BYTES = 12
SKETCH_SLOTS = 128

_FINGERPRINT = np.dtype([("root", ">u8"), ("slots", ">u2", SKETCH_SLOTS)])
_ROOT_DIGITS = 2 * _FINGERPRINT["root"].itemsize
_EMPTY_SLOT = np.iinfo(np.uint64).max
# Four rounds reduce 64-bit hashes to labels 0 to 5, whose local maxima are at most ten positions apart.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(
    np.arange(16, dtype=np.uint64) + np.uint64(256)
) | np.uint64(1)
_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))
_CHUNK_BYTES = 128 << 10


class _Phrases(NamedTuple):
    """One parse level for a batch: each phrase's hash (`names`), byte offset (`starts`) and text index (`texts`)."""

    names: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def take(self, selection: np.ndarray) -> "_Phrases":
        return _Phrases(*(values[selection] for values in self))

    def lengths(self, bounds: np.ndarray) -> np.ndarray:
        return (
            np.minimum(np.append(self.starts[1:], bounds[-1]), bounds[self.texts + 1])
            - self.starts
        )


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the whole text as 528 hexadecimal digits. Null is treated as an empty string."""

    def compute_hex_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = map(_compute_fingerprints, iter_text_chunks(texts, _CHUNK_BYTES))
        return pa.array(
            [record.tobytes().hex() for chunk in chunks for record in chunk],
            pa.string(),
        )

    return F.arrow_udf(compute_hex_fingerprints, "string")(text)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Identical texts score 1. A null fingerprint is treated as that of an empty text, which matches no other text.
    """
    sides = [
        F.coalesce(side, F.lit("00" * _FINGERPRINT.itemsize)) for side in (left, right)
    ]
    left_root, right_root = (F.substring(side, 1, _ROOT_DIGITS) for side in sides)
    slots = (
        F.regexp_extract_all(F.substr(side, F.lit(_ROOT_DIGITS + 1)), F.lit("...."), 0)
        for side in sides
    )
    slot_matches = F.zip_with(
        *slots, lambda x, y: F.when((x != "0000") | (y != "0000"), x == y)
    )

    def compute_match_ratio(matches: Column) -> Column:
        return F.size(F.array_remove(matches, False)) / F.greatest(
            F.size(matches), F.lit(1)
        )

    return F.when(left_root == right_root, 1.0).otherwise(
        F.transform(F.array(F.array_compact(slot_matches)), compute_match_ratio)[0]
    )


def compute_phrase_signatures(documents: DataFrame, shortest: int = 64) -> DataFrame:
    """Return `doc_id`, `level`, byte `start`, `length` and `signature` for each phrase of at least `shortest` bytes.

    Join on `signature` to find passages shared between documents. Null and empty texts produce no rows, duplicate
    rows produce duplicate phrases, and other input columns are ignored.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                yield from _iter_signature_batches(doc_ids, chunk, shortest)
                doc_ids = doc_ids[len(chunk) :]

    schema = (
        "doc_id bigint, level bigint, start bigint, length bigint, signature bigint"
    )
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        compute_signatures, schema
    )


def _iter_signature_batches(
    doc_ids: pa.Array, texts: pa.Array, shortest: int
) -> Iterator[pa.RecordBatch]:
    data, bounds = unpack_arrays(texts)
    for level, phrases in enumerate(_iter_parse_levels(data, bounds), 1):
        lengths = phrases.lengths(bounds)
        long_phrases = phrases.take(lengths >= shortest)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(long_phrases.texts),
                "level": np.full(len(long_phrases.names), level),
                "start": long_phrases.starts - bounds[long_phrases.texts],
                "length": lengths[lengths >= shortest],
                "signature": long_phrases.names.view(np.int64),
            }
        )


def _iter_parse_levels(data: np.ndarray, bounds: np.ndarray) -> Iterator[_Phrases]:
    """Yield parse levels bottom-up. Once a text is reduced to a single phrase, it is excluded from later levels."""
    phrases = _Phrases(
        _BYTE_HASHES[data],
        np.arange(len(data), dtype=np.int32),
        bounds_to_row_indices(bounds).astype(np.int32),
    )
    while len(phrases.names):
        phrases = _group_phrases(_collapse_runs(phrases))
        yield phrases
        is_text_start = flag_run_starts(phrases.texts)
        if (is_root := is_text_start & np.roll(is_text_start, -1)).any():
            phrases = phrases.take(~is_root)


def _collapse_runs(phrases: _Phrases) -> _Phrases:
    """Collapse each run of equal hashes into a single hash, since coin tossing requires adjacent values to differ."""
    run_starts = np.flatnonzero(
        flag_run_starts(phrases.names) | flag_run_starts(phrases.texts)
    )
    runs = phrases.take(run_starts)
    lengths = np.diff(run_starts, append=len(phrases.names))
    repeat_indices = np.flatnonzero(lengths > 1)
    runs.names[repeat_indices] = mix64(
        runs.names[repeat_indices] + lengths[repeat_indices].view(np.uint64)
    )
    return runs


def _group_phrases(phrases: _Phrases) -> _Phrases:
    """Start a new phrase at each local maximum of the labels and compute an order-sensitive hash of its parts."""
    is_start = flag_run_starts(phrases.texts)
    labels = _toss_coins(phrases.names, np.flatnonzero(is_start))
    is_local_max = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_start[1:-1] |= is_local_max & ~is_start[:-2] & ~is_start[2:]
    group_starts = np.flatnonzero(is_start)
    positions = np.arange(len(is_start)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(is_start))
    )
    hashes = mix64(
        np.add.reduceat(phrases.names * _POSITION_MULTIPLIERS[positions], group_starts)
    )
    return _Phrases(hashes, phrases.starts[group_starts], phrases.texts[group_starts])


def _toss_coins(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the index and value of the lowest bit differing from the previous label. Neighbours stay distinct."""
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    return labels


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Compute the root hash and MinHash sketch of each text.

    The low bits of a hash select its slot. Each slot stores 16 other bits of its minimum hash, or 0 if it is empty.
    """
    data, bounds = unpack_arrays(texts)
    roots = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * SKETCH_SLOTS, _EMPTY_SLOT)
    min_lengths = np.minimum(np.diff(bounds), MIN_PHRASE_BYTES)
    for phrases in _iter_parse_levels(data, bounds):
        long_phrases = phrases.take(
            np.flatnonzero(phrases.lengths(bounds) >= min_lengths[phrases.texts])
        )
        roots[long_phrases.texts] = long_phrases.names
        np.minimum.at(
            min_hashes,
            long_phrases.texts * SKETCH_SLOTS
            + (long_phrases.names % SKETCH_SLOTS).view(np.int64),
            long_phrases.names,
        )
    fingerprints = np.empty(len(texts), _FINGERPRINT)
    fingerprints["root"] = roots
    fingerprints["slots"] = np.where(
        min_hashes == _EMPTY_SLOT, 0, (min_hashes >> 8) % 0xFFFF + 1
    ).reshape(-1, SKETCH_SLOTS)
    return fingerprints
