"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderloom.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    bounds_to_row_indices,
    ranges,
    row_sums,
    mix64,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words encoded as indices into `vocabulary`. The words of text i are `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def byte_lengths(self) -> np.ndarray:
        return pc.binary_length(self.vocabulary).to_numpy()[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    return TokenizedTexts(
        encoded.dictionary,
        ids[is_word],
        lengths_to_bounds(row_sums(is_word, tokens.offsets.to_numpy())),
    )


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram within each text, and the bounds of each text's n-grams."""
    counts = np.maximum(np.diff(bounds) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes[ranges(bounds[:-1], counts)], lengths_to_bounds(counts)


def flag_repeated_ngrams(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Flag words that belong to an n-gram occurring more than once in the same text."""
    ngram_hashes, bounds = window_hashes(
        mix64(words.ids.astype(np.uint64)), words.bounds, ngram_size
    )
    ngram_hashes += bounds_to_row_indices(bounds).astype(np.uint64)
    sort_order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(~flag_run_starts(ngram_hashes[sort_order]))
    starts = ranges(words.bounds[:-1], np.diff(bounds))[
        sort_order[np.concatenate([duplicates - 1, duplicates])]
    ]
    flags = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        flags[starts + offset] = True
    return flags


def flag_consecutive_duplicates(words: TokenizedTexts) -> np.ndarray:
    """Flag words that equal the previous word in the same text."""
    return ~flag_run_starts(words.ids) & ~flag_run_starts(
        bounds_to_row_indices(words.bounds)
    )
