"""Split texts into passages and extract a feature vector per passage for the quality classifier."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    bounds_to_row_indices,
    ranges,
    row_sums,
    unpack_arrays,
)
from orderloom.llm.words import (
    flag_repeated_ngrams,
    split_words,
    flag_consecutive_duplicates,
)

PASSAGE_WORDS = 64

# Byte classes for the histogram. Each punctuation mark has its own class, and all unlisted bytes are class 0.
_BYTE_GROUPS = [
    b" ",
    b"\n",
    b"\t\x0b\x0c\r",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
    *(char.encode() for char in string.punctuation),
]
_BYTE_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, group in enumerate(_BYTE_GROUPS, 1)
                if byte in group
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 32
_NUM_SUMMARY_FEATURES = 5

NUM_FEATURES = _BYTE_CLASSES + _MAX_WORD_LENGTH + _WORD_BUCKETS + _NUM_SUMMARY_FEATURES


class Bags(NamedTuple):
    """One row of `features` per passage. Text i spans rows `bounds[i]` to `bounds[i + 1]` and has at least one row."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, texts: np.ndarray) -> "Bags":
        passage_counts = np.diff(self.bounds)[texts]
        return Bags(
            self.features[ranges(self.bounds[texts], passage_counts)],
            lengths_to_bounds(passage_counts),
        )


def describe_passages(texts: pa.Array) -> Bags:
    """Split each text into evenly sized passages of at most `PASSAGE_WORDS` words and extract their features.

    The features are normalized histograms of byte classes, word lengths and hashed words, repetition rates within the
    passage and across its text, and the passage and text lengths. A text with no words has one empty passage.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_ids = bounds_to_row_indices(lengths_to_bounds(passage_counts))
    positions = ranges(np.zeros_like(passage_counts), passage_counts)
    word_bounds = np.append(
        words.bounds[text_ids]
        + positions * word_counts[text_ids] // passage_counts[text_ids],
        len(words.ids),
    )
    passage_ids = bounds_to_row_indices(word_bounds)
    passage_lengths = np.diff(word_bounds)

    data, text_bounds = unpack_arrays(texts)
    byte_starts = np.where(
        positions == 0,
        text_bounds[text_ids],
        _find_word_starts(data, text_bounds)[word_bounds[:-1]],
    )
    repeat_flags = [
        flag_consecutive_duplicates(words),
        flag_repeated_ngrams(words, 5),
        ~flag_run_starts(np.sort(passage_ids << 32 | words.ids)),
    ]
    features = [
        _normalized_histograms(
            bounds_to_row_indices(np.append(byte_starts, len(data))),
            _BYTE_CLASS[data],
            len(text_ids),
            _BYTE_CLASSES,
        )
        ** 0.5,
        _normalized_histograms(
            passage_ids,
            np.minimum(words.byte_lengths(), _MAX_WORD_LENGTH) - 1,
            len(text_ids),
            _MAX_WORD_LENGTH,
        ),
        _normalized_histograms(
            passage_ids,
            (words.hashes() % _WORD_BUCKETS).view(np.int64),
            len(text_ids),
            _WORD_BUCKETS,
        ),
        *(
            row_sums(flags, word_bounds) / np.maximum(passage_lengths, 1)
            for flags in repeat_flags
        ),
        passage_lengths / PASSAGE_WORDS,
        np.log1p(word_counts[text_ids]) / 10,
    ]
    return Bags(
        np.column_stack(features).astype(np.float16), lengths_to_bounds(passage_counts)
    )


def _find_word_starts(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of `data`."""
    is_whitespace = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_boundary = np.append(True, is_whitespace)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary & np.append(~is_whitespace, True))


def _normalized_histograms(
    passage_ids: np.ndarray, bin_ids: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
