"""Partition documents into size-bounded blocks and find which of each block's keys repeat in the corpus.

Most shingles and substrings in a corpus occur once and cannot produce a match. Identifying them shuffles about
four bytes per key, after which the deduplication operators process only the small remainder.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_bounds,
    pack_arrays,
    row_sums,
    run_bounds,
    unpack_arrays,
)
from orderloom.llm.corpus import byte_size
from orderloom.operators.joins import BYTES_PER_VALUE, lookup_join
from orderloom.sources.scratch import materialize

BLOCK_BYTES = 8 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

_MIN_BLOCK_BYTES = 256 << 10
_KEYS_PER_RANGE = 1 << 20
_COUNTS_SCHEMA = "block bigint, key_range bigint, keys binary, counts binary"
_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class Blocks:
    """Rows with an assigned `block` id. All uses within one query plan reuse a single shuffle of the texts."""

    rows: DataFrame
    total_bytes: int

    def apply_with(self, other: DataFrame, func: Callable, schema) -> DataFrame:
        """Cogroup the rows with `other` by block and apply `func` to each group."""
        return (
            self.rows.groupBy("block")
            .cogroup(other.groupBy("block"))
            .applyInArrow(func, schema)
        )


def assign_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Assign rows with `doc_id` and `text` to blocks of about `block_bytes`.

    Identical texts are co-located in one block, so they can be deduplicated without another shuffle. A duplicate
    group larger than a quarter of a block is salted across as many blocks as it needs.
    """
    skew_limit = max(block_bytes // 4, 1)
    content_hash = F.xxhash64("text").alias("content")
    groups = materialize(
        df.groupBy(content_hash).agg(
            F.sum(byte_size("text") + ROW_BYTES).alias("bytes")
        )
    )
    total_bytes, num_skewed = groups.agg(
        F.coalesce(F.sum("bytes"), F.lit(0)), F.count_if(F.col("bytes") > skew_limit)
    ).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(total_bytes / block_bytes),
        min(total_bytes // _MIN_BLOCK_BYTES, parallelism),
        1,
    )
    hashed = df.select("*", content_hash)
    salt = F.lit(0)
    if num_skewed:
        salts = groups.where(F.col("bytes") > skew_limit).select(
            "content", F.ceil(F.col("bytes") / skew_limit).alias("salts")
        )
        hashed = lookup_join(
            hashed, salts, ["content"], lookup_bytes=2 * BYTES_PER_VALUE * num_skewed
        )
        salt = F.pmod(F.xxhash64("doc_id"), "salts")
    block_id = F.pmod(F.xxhash64("content", salt), F.lit(num_blocks))
    return Blocks(hashed.select(block_id.alias("block"), *df.columns), total_bytes)


@dataclass(frozen=True)
class KeyCounter:
    """Counts 64-bit hashes across all blocks. Each task handles one of `ranges` equal-width hash ranges.

    Keys are truncated to 32 bits within a range, so collisions inflate the count for about one key in 4,000. Counts
    are never too low and are consistent across blocks. Each block pre-aggregates its keys, so even a hot key sends
    only one entry per block to its task.
    """

    ranges: int

    @classmethod
    def sized_for(cls, expected_keys: int) -> "KeyCounter":
        return cls(expected_keys // _KEYS_PER_RANGE + 1)

    def repeated(
        self, blocks: Blocks, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return, for each block, the global counts of its keys that occur more than once in the corpus."""

        def count_in_block(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                self._shorten(extract_keys(block)), return_counts=True
            )
            bounds = run_bounds(keys >> 32)
            block_ids = np.full(len(bounds) - 1, block["block"][0].as_py())
            return _build_counts_table(
                block_ids, keys[bounds[:-1]] >> 32, keys, counts, bounds
            )

        partial = blocks.rows.groupBy("block").applyInArrow(
            count_in_block, _COUNTS_SCHEMA
        )
        return partial.groupBy("key_range").applyInArrow(
            _count_keys_in_range, _COUNTS_SCHEMA
        )

    def counts(self, keys: np.ndarray, repeated: pa.Table) -> np.ndarray:
        """Look up the global count of each key in a block, given that block's rows from `repeated`."""
        if not repeated.num_rows:
            return np.ones(len(keys), np.uint32)
        repeated = repeated.sort_by("key_range")
        sorted_keys, bounds = unpack_arrays(repeated["keys"], np.uint32)
        sorted_keys = (
            np.repeat(repeated["key_range"].to_numpy(), np.diff(bounds)) << 32
            | sorted_keys
        )
        probe_keys = self._shorten(keys)
        indices = np.minimum(
            np.searchsorted(sorted_keys, probe_keys), len(sorted_keys) - 1
        )
        return np.where(
            sorted_keys[indices] == probe_keys,
            unpack_arrays(repeated["counts"], np.uint32)[0][indices],
            1,
        )

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        """Replace the upper 32 bits of each key with its range index, keeping the lower 32 bits."""
        return (
            (keys >> 32) * np.uint64(self.ranges) >> 32 << 32 | keys & 0xFFFFFFFF
        ).view(np.int64)


def _count_keys_in_range(partial: pa.Table) -> pa.Table:
    keys, bounds = unpack_arrays(partial["keys"], np.uint32)
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, unpack_arrays(partial["counts"], np.uint32)[0]).clip(
        max=_MAX_COUNT
    )[inverse]
    is_repeated = totals > 1
    lengths = row_sums(is_repeated, bounds)
    repeated_counts = _build_counts_table(
        partial["block"],
        partial["key_range"],
        keys[is_repeated],
        totals[is_repeated],
        lengths_to_bounds(lengths),
    )
    return repeated_counts.filter(lengths > 0)


def _build_counts_table(
    block_ids, key_ranges, keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    packed = {
        "keys": pack_arrays(keys.astype(np.uint32), bounds),
        "counts": pack_arrays(counts.astype(np.uint32), bounds),
    }
    return pa.table({"block": block_ids, "key_range": key_ranges, **packed})
