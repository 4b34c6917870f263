"""Partition documents into shards of roughly equal byte size using histogram sort.

See Kalé and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (ICPP 1993). Documents are ordered by text
hash and then by id, which randomizes the corpus order and keeps identical texts adjacent. Each pass counts the exact
bytes between candidate boundaries and refines the probes wherever a splitter is still too far from its target.
The passes read only materialized keys and sizes. Once all splitters are found, the documents are shuffled once.
"""

from collections import Counter
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_bounds, unpack_arrays
from orderloom.llm.corpus import byte_size, row_struct
from orderloom.sources.scratch import materialize

ID_BYTES = 8
PART_BYTES = 32 << 20

# A sort key is 32 hexadecimal digits: the 64-bit text hash followed by the 64-bit id.
_KEY_DTYPE = "S32"
_ID_BITS = 64
_PROBES_PER_SPLITTER = 16


class _Histogram(NamedTuple):
    """Sorted, non-empty key intervals, with cumulative byte and row counts before each one and after the last."""

    least: list[int]
    greatest: list[int]
    bytes_below: np.ndarray
    rows_below: np.ndarray

    def may_split(self, interval: int, even_copies: bool) -> bool:
        shift = 0 if even_copies else _ID_BITS
        return self.least[interval] >> shift < self.greatest[interval] >> shift


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.002,
    part_bytes: int = PART_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return each input row's `shard`, consecutive `slot` within the shard, `size` and original columns as `row`.

    The size is the text's UTF-8 byte length (0 for null) plus 8. Each shard boundary deviates from its ideal position
    by at most `tolerance` times the shard size, or half the largest document if that is greater. Identical texts are
    separated only when needed to meet this bound. Each shard is sorted in partitions of about `part_bytes`, one task
    per partition, so the number of shards does not limit parallelism.

    The result depends only on the rows and the `seed`. Null ids sort first, and duplicate rows stay together.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = documents.select(
        _sort_key(seed).alias("key"),
        (byte_size("text") + ID_BYTES).alias("size"),
        row_struct(),
    )
    sizes_df = materialize(keyed_df.drop("row"))
    total_size, max_size = sizes_df.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    parts_per_shard = max(ceil(total_size / num_shards / part_bytes), 1)
    targets = np.linspace(0, total_size, num_shards * parts_per_shard + 1)[1:-1]
    splitters, rows_below = _find_splitters(
        sizes_df,
        targets,
        tolerance * total_size / num_shards / parts_per_shard,
        max_size / 2,
    )
    part_starts = np.append(0, rows_below)
    first_slots = part_starts - np.repeat(
        part_starts[::parts_per_shard], parts_per_shard
    )

    assigned_df = keyed_df.withColumns(
        {"part": _look_up(splitters), "first_slot": _look_up(splitters, first_slots)}
    )
    partitioned_df = assigned_df.withColumn(
        "part", F.col("part").cast("int")
    ).repartitionById(num_shards * parts_per_shard, "part")
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("part").orderBy("key"))
        - 1
    )
    return partitioned_df.select(
        F.expr(f"int(part div {parts_per_shard})").alias("shard"),
        slot.alias("slot"),
        "size",
        "row",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `shard_documents` to a new directory, partitioned by `shard`.

    Rows and files are in slot order. Input columns named `shard` or `slot` are replaced.
    """
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    output_df = sharded_df.select(row.alias("row")).select("row.*")
    output_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(seed: int) -> Column:
    unsigned_id = F.coalesce(
        F.col("doc_id").cast("bigint").bitwiseXOR(F.lit(-(2**63))), F.lit(0)
    )
    return F.format_string(
        "%016x%016x",
        F.xxhash64(F.lit(seed), F.coalesce("text", F.lit(""))),
        unsigned_id,
    )


def _look_up(boundaries: list[int], values: np.ndarray | None = None) -> Column:
    """Return the number of sorted `boundaries` at or below each row's key, or the entry of `values` at that index."""
    boundary_keys = np.array(
        [f"{boundary:032x}" for boundary in boundaries], _KEY_DTYPE
    )

    def search_boundaries(row_keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(
            boundary_keys, unpack_arrays(row_keys, _KEY_DTYPE)[0], "right"
        )
        return pa.array(indices if values is None else values[indices])

    return F.arrow_udf(search_boundaries, "bigint")("key")


def _build_histogram(sizes_df: DataFrame, probes: set[int]) -> _Histogram:
    intervals = sizes_df.groupBy(_look_up(sorted(probes)).alias("interval"))
    stats = (
        intervals.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
        .toArrow()
        .sort_by("interval")
    )
    _, min_keys, max_keys, byte_counts, row_counts = (
        column.to_pylist() for column in stats.columns
    )
    key_bounds = ([int(key, 16) for key in column] for column in (min_keys, max_keys))
    return _Histogram(
        *key_bounds, lengths_to_bounds(byte_counts), lengths_to_bounds(row_counts)
    )


def _find_splitters(
    sizes_df: DataFrame,
    targets: np.ndarray,
    allowed_error: float,
    unavoidable_error: float,
) -> tuple[list[int], np.ndarray]:
    """Return splitter keys near the cumulative byte offsets in `targets`, and the exact row count below each.

    Splitters that would fall after the last key are omitted from the returned keys.
    """
    probes = _generate_probes(0, 2**128 - 1, len(targets))
    while True:
        histogram = _build_histogram(sizes_df, probes)
        if not histogram.least:
            return [], np.zeros(len(targets), np.int64)
        intervals = np.searchsorted(histogram.bytes_below, targets, "right") - 1
        undershoot, overshoot = (
            targets - histogram.bytes_below[intervals],
            histogram.bytes_below[intervals + 1] - targets,
        )
        unresolved = Counter(
            interval
            for interval, error in zip(
                intervals.tolist(), np.minimum(undershoot, overshoot).tolist()
            )
            if error > allowed_error
            and histogram.may_split(interval, even_copies=error > unavoidable_error)
        )
        if not unresolved:
            nearest = intervals + (overshoot < undershoot)
            return [
                histogram.least[i] for i in nearest if i < len(histogram.least)
            ], histogram.rows_below[nearest]
        probes = {
            key
            for interval in intervals.tolist()
            for key in histogram.least[interval : interval + 2]
        }
        for interval, num_splitters in unresolved.items():
            probes |= _generate_probes(
                histogram.least[interval], histogram.greatest[interval], num_splitters
            )


def _generate_probes(min_key: int, max_key: int, num_splitters: int) -> set[int]:
    """Return evenly spaced keys in (`min_key`, `max_key`], on text hash boundaries if the range has several hashes."""
    shift = _ID_BITS if min_key >> _ID_BITS < max_key >> _ID_BITS else 0
    low = min_key >> shift
    high = max_key >> shift
    num_probes = _PROBES_PER_SPLITTER * num_splitters
    return {
        (high - (high - low) * step // num_probes) << shift
        for step in range(num_probes)
    }
