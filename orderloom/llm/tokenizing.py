"""Batch tokenization of texts with a `tokenizers` vocabulary."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from orderloom.llm.arrays import (
    ArrowColumn,
    lengths_to_bounds,
    pack_arrays,
    iter_text_chunks,
    unpack_arrays,
)
from orderloom.llm.words import split_words

TOKEN_DTYPE = np.dtype("<u4")

# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
PLAIN_LETTERS = "".join(
    filter(
        str.isalpha,
        map(
            chr,
            [
                *range(0x130),
                *range(0x131, 0x180),
                *range(0x386, 0x3CF),
                *range(0x400, 0x460),
            ],
        ),
    )
)

_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 500
_BATCH_BYTES = 32 << 20
_PUNCTUATION = ".,;:!?"
_SPACING_PROBE = " It's  two\twords,\n\n3 4 .\r\né \u0301e\x0bend "


def load_tokenizer(vocabulary_path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes full texts without adding special tokens.

    A tokenizer that discards whitespace gives a word the same token ids regardless of context. In that case, each
    distinct word in a batch is encoded once, which is several times faster than encoding the full text. Up to a fixed
    number of words are stored in `cache` for later batches. The cache starts empty and can be reused by another encoder.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, pa.Array]):
        self._tokenizer, self._known = tokenizer, cache
        if not cache:
            cache.update(
                words=pa.array([], pa.string()), ids=pa.array([], pa.large_binary())
            )
        per_word_ids = [
            token_id for word in _SPACING_PROBE.split() for token_id in self._ids(word)
        ]
        self._ignores_spacing = per_word_ids == self._ids(_SPACING_PROBE)

    def encode(self, texts: ArrowColumn) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, or an empty array for null."""
        for batch in iter_text_chunks(texts, _BATCH_BYTES):
            if self._ignores_spacing:
                yield from self._encode_by_word(batch)
            else:
                yield from (
                    np.array(self._ids(text.as_py()), TOKEN_DTYPE) for text in batch
                )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        chunks = [split_words(chunk) for chunk in iter_text_chunks(texts)]
        encoded, indices_by_chunk = self._look_up(
            [words.vocabulary.cast(pa.string()) for words in chunks]
        )
        for words, indices in zip(chunks, indices_by_chunk):
            ids, word_bounds = unpack_arrays(
                encoded.take(indices).take(words.ids), TOKEN_DTYPE
            )
            yield from (
                ids[start:end]
                for start, end in pairwise(word_bounds[words.bounds].tolist())
            )

    def _look_up(
        self, vocabularies: list[pa.Array]
    ) -> tuple[pa.Array, list[np.ndarray]]:
        """Return the token ids of all cached and new words, and each vocabulary's indices into that array."""
        parts = [self._known["words"], *vocabularies]
        # Dictionary indices follow first occurrence, so cached words keep their indices and new words are appended.
        dict_array = pa.concat_arrays(parts).dictionary_encode()
        new_ids = self._encode_words(dict_array.dictionary[len(parts[0]) :])
        ids = pa.concat_arrays([self._known["ids"], new_ids.cast(pa.large_binary())])
        self._known.update(
            words=dict_array.dictionary[:_CACHED_WORDS], ids=ids[:_CACHED_WORDS]
        )
        return (
            ids,
            np.split(
                dict_array.indices.to_numpy(), np.cumsum([len(part) for part in parts])
            )[1:-1],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Normalization and pre-tokenization cost more than the BPE merges, so plain words skip both. A plain word
        consists of `PLAIN_LETTERS` followed by at most one punctuation mark.
        """
        if not _splits_into_letter_runs(self._tokenizer):
            return _encode_distinct_words(self._pipeline_ids, words)
        suffixes = pc.utf8_ltrim(words, PLAIN_LETTERS)
        is_plain = pc.is_in(suffixes, pa.array(["", *_PUNCTUATION]))
        letter_ids = _encode_distinct_words(
            self._model_ids,
            pc.if_else(
                is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
            ),
        )
        remainder_ids = _encode_distinct_words(
            self._pipeline_ids, pc.if_else(is_plain, suffixes, words)
        )
        return pc.binary_join_element_wise(letter_ids, remainder_ids, b"")

    def _pipeline_ids(self, words: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return pack_arrays(
            np.array(encoded.ids, TOKEN_DTYPE), lengths_to_bounds(lengths)
        )

    def _model_ids(self, words: list[str]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        to_byte_level = normalizers.ByteLevel().normalize_str
        ids, bounds = [], [0]
        for word in words:
            ids += [
                token.id
                for token in tokenize(word if word.isascii() else to_byte_level(word))
            ]
            bounds.append(len(ids))
        return pack_arrays(np.array(ids, TOKEN_DTYPE), np.array(bounds))


def _encode_distinct_words(
    encode: Callable[[list[str]], pa.Array], words: pa.Array
) -> pa.Array:
    """Return the token ids of each word, calling `encode` on batches of distinct words."""
    dict_array = words.dictionary_encode()
    batches = [pa.array([], pa.binary())]
    for start in range(0, len(dict_array.dictionary), _WORDS_PER_CALL):
        batches.append(
            encode(
                dict_array.dictionary[start : start + _WORDS_PER_CALL]
                .to_numpy(False)
                .tolist()
            )
        )
    return pa.concat_arrays(batches).take(dict_array.indices)


def _splits_into_letter_runs(tokenizer: Tokenizer) -> bool:
    """Check for CLIP's exact configuration, which passes each run of letters to the model unsplit and lowercased."""
    split_pattern = Regex(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    expected_pre_tokenizers = [
        pre_tokenizers.Split(split_pattern, "removed", invert=True),
        byte_level,
    ]
    expected_normalizers = [
        normalizers.NFC(),
        normalizers.Replace(Regex(r"\s+"), " "),
        normalizers.Lowercase(),
    ]
    return (
        isinstance(tokenizer.model, models.BPE)
        and repr(tokenizer.normalizer)
        == repr(normalizers.Sequence(expected_normalizers))
        and repr(tokenizer.pre_tokenizer)
        == repr(pre_tokenizers.Sequence(expected_pre_tokenizers))
        and all(
            "<" in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
