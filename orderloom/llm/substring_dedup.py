"""Exact substring deduplication using per-shard suffix arrays merged with binary search.

A *window* is `length` consecutive bytes of one document. It is a duplicate if an identical window starts earlier in
the corpus. The job processes blocks of documents in four steps:

1. Select an *anchor* for each window: a minimizer half as long that depends only on content, so identical windows
   have identical anchors. Count anchors across the corpus and skip indexing windows whose anchor is unique.
2. Split each block's remaining text into shards. Group a shard's identical windows using its suffix array and
   longest common prefix (LCP) array, and mark all but the first of each group as duplicates.
3. Partition the first occurrences into buckets by anchor, so adjacent windows are shuffled as one text segment,
   preserving their suffix order. Merge the sorted runs from all shards within each bucket, which makes identical
   windows adjacent. Windows with a hot anchor are partitioned by their full content instead, to avoid skew.
4. Remove the bytes covered by duplicate windows from each block.

Hashes only determine where bytes are compared, so a hash collision never causes text to be removed.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    sliding_uint64,
    pack_arrays,
    ranges,
    row_sums,
    run_bounds,
    mix64,
    slices_by_size,
    unpack_arrays,
)
from orderloom.llm.blocks import BLOCK_BYTES, Blocks, KeyCounter, assign_blocks
from orderloom.llm.corpus import row_struct
from orderloom.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array

WINDOW_BYTES = 100
SHARD_BYTES = 1 << 20
HOT_ANCHOR_THRESHOLD = 4096

# Anchors are selected for this many windows at a time, so that byte offsets within the batch fit in 16 bits.
_STRIDE = 60_000
_WINDOW_LENGTHS = range(16, 4097)
_MAX_DOC_ID = 2**63 - 1

# Each row holds either a sorted run of windows or the duplicate `spans` found within a single shard.
_RUNS_SCHEMA = "bucket bigint, block bigint, text binary, stretches binary, suffixes binary, spans binary"
_RUNS_ARROW_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("block", pa.int64())]
    + [(name, pa.binary()) for name in ("text", "stretches", "suffixes", "spans")]
)
_SPANS_SCHEMA = "block bigint, spans binary"
_CUTS_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def deduplicate_substrings(
    documents: DataFrame,
    *,
    length: int = WINDOW_BYTES,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    busy_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every `length`-byte substring that also starts earlier in the same document or in one with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (maximal spans, as half-open byte ranges), `kept`
    (the remaining bytes) and `row` (the input row with its text set to null). Matches never cross document boundaries
    and are evaluated against the original input. With `whole_characters`, partially covered characters are preserved,
    so `kept` is valid UTF-8.

    Null text is treated as empty, except that its `kept` is null. Null ids sort last. Rows with the same id are
    ordered arbitrarily, and duplicates are removed from whichever comes later. `block_bytes`, `shard_bytes` (at most
    1 MiB) and `busy_anchor` (the hot anchor threshold) control task sizes and never affect the result.
    """
    if length not in _WINDOW_LENGTHS:
        raise ValueError(f"length must lie in {_WINDOW_LENGTHS}")
    other_columns = (
        row_struct().withField("text", F.lit(None).cast("string")).alias("row")
    )
    blocks = assign_blocks(
        documents.select(F.col("doc_id").cast("bigint"), "text", other_columns),
        block_bytes,
    )
    spans_df = _find_duplicate_spans(
        blocks, length, min(shard_bytes, SHARD_BYTES), busy_anchor
    )
    schema = StructType.fromDDL(_CUTS_SCHEMA).add(
        "row", blocks.rows.schema["row"].dataType
    )
    return blocks.apply_with(
        spans_df,
        lambda block, spans: _remove_spans(block, spans, whole_characters),
        schema,
    )


def drop_repeated_passages(documents: DataFrame, **options) -> DataFrame:
    """Apply `deduplicate_substrings` to `text` on character boundaries, preserving all rows and columns."""
    deduped_df = deduplicate_substrings(documents, whole_characters=True, **options)
    return deduped_df.select(
        F.col("row").withField("text", F.col("kept").cast("string")).alias("row")
    ).select("row.*")


class _Fragments(NamedTuple):
    """Runs of consecutive windows sharing an anchor, stored as start positions, window counts and anchor hashes."""

    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Fragments":
        return _Fragments(*(values[selection] for values in self))


class _Block:
    """A block's texts concatenated in id order, so that byte positions follow corpus order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.bounds = unpack_arrays(self.rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.rows["doc_id"]
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[self.row_at(positions)]
        )

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        view = memoryview(self.data)
        return np.frombuffer(
            b"".join(view[a:b] for a, b in zip(starts.tolist(), ends.tolist())),
            np.uint8,
        )


def _find_duplicate_spans(
    blocks: Blocks, length: int, shard_bytes: int, busy_anchor: int
) -> DataFrame:
    """Return rows of `block` and `spans`, the start and end positions of the bytes covered by duplicate windows."""
    counter = KeyCounter.sized_for(4 * blocks.total_bytes // length)
    num_buckets = blocks.total_bytes // shard_bytes + 1

    def index_block(rows: pa.Table, repeated_keys: pa.Table) -> pa.Table:
        block = _Block(rows)
        fragments = _split_into_fragments(block, length)
        global_counts = counter.counts(fragments.anchors, repeated_keys)
        fragments, global_counts = (
            fragments.take(global_counts > 1),
            global_counts[global_counts > 1],
        )
        new_bytes = np.minimum(
            np.diff(fragments.firsts, append=len(block.data)), fragments.counts + length
        )
        shard_batches = [
            _index_shard(
                block,
                fragments.take(shard),
                global_counts[shard],
                length,
                num_buckets,
                busy_anchor,
            )
            for shard in slices_by_size(new_bytes, shard_bytes)
        ]
        return pa.Table.from_batches(shard_batches, _RUNS_ARROW_SCHEMA)

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_bucket(batches, length, shard_bytes // 8)

    repeated_anchors = counter.repeated(
        blocks, lambda rows: _split_into_fragments(_Block(rows), length).anchors
    )
    return (
        blocks.apply_with(repeated_anchors, index_block, _RUNS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_batches, _SPANS_SCHEMA)
    )


def _split_into_fragments(block: _Block, length: int) -> _Fragments:
    """Group a block's windows into runs that share an anchor, excluding windows that cross document boundaries."""
    window_counts = np.maximum(np.diff(block.bounds) - length + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, np.diff(block.bounds) - window_counts]
    ).ravel()
    is_window = np.repeat(np.tile([True, False], len(window_counts)), run_lengths)
    batches = [
        _Fragments(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for offset in range(0, len(block.data) - length + 1, _STRIDE):
        words = sliding_uint64(block.data[offset : offset + _STRIDE + length - 1])
        minimizers = _find_minimizers(
            words[: len(words) - length // 2 + 1], length - length // 2 + 1
        )
        is_valid = is_window[offset : offset + len(minimizers)]
        starts = np.flatnonzero(flag_run_starts(minimizers) | flag_run_starts(is_valid))
        anchors = _hash_windows(words, minimizers[starts], length // 2)
        # Periodic text repeats the same anchor many times. Two fragments are enough to mark it as non-unique.
        is_run_start = flag_run_starts(anchors) | flag_run_starts(is_valid[starts])
        keep_mask = is_run_start | np.roll(is_run_start, 1)
        starts = starts[keep_mask]
        anchors = anchors[keep_mask]
        batches.append(
            _Fragments(
                offset + starts, np.diff(starts, append=len(minimizers)), anchors
            ).take(is_valid[starts])
        )
    return _Fragments(*map(np.concatenate, zip(*batches)))


def _find_minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum 16-bit hash in each sliding window of `window_size` words."""
    hashes = (words * np.uint64(0x9E3779B97F4A7C15) >> 48).astype(np.uint32)
    minima = hashes << 16 | np.arange(len(words), dtype=np.uint32)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & 0xFFFF


def _hash_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    starts = starts.astype(np.int64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes


def _merge_overlapping_windows(
    starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the merged segments, and each window's offset in the concatenated segments."""
    steps = np.minimum(np.diff(starts, prepend=starts[:1] - length), length)
    is_segment_start = steps == length
    return (
        starts[is_segment_start],
        starts[np.roll(is_segment_start, -1)] + length,
        np.cumsum(steps) - length,
    )


def _encode_spans(starts: np.ndarray, length: int) -> bytes:
    return (
        np.column_stack(_merge_overlapping_windows(np.sort(starts), length)[:2])
        .astype(np.uint32)
        .tobytes()
    )


def _index_shard(
    block: _Block,
    fragments: _Fragments,
    global_counts: np.ndarray,
    length: int,
    num_buckets: int,
    busy_anchor: int,
) -> pa.RecordBatch:
    """Return a shard's local duplicate spans, and sorted runs of remaining windows that may occur in other shards."""
    positions = ranges(fragments.firsts, fragments.counts)
    starts, ends, offsets = _merge_overlapping_windows(positions, length)
    text = block.joined(starts, ends)
    first_idx = _find_first_occurrences(text, offsets, length)
    local_spans = _encode_spans(np.delete(positions, first_idx), length)

    _, anchor_idx, local_counts = np.unique(
        fragments.anchors, return_inverse=True, return_counts=True
    )
    fragment_idx = np.repeat(
        np.arange(len(global_counts), dtype=np.int32), fragments.counts
    )[first_idx]
    in_other_shards = (global_counts > local_counts[anchor_idx])[fragment_idx]
    first_idx = first_idx[in_other_shards]
    fragment_idx = fragment_idx[in_other_shards]
    bucket_keys = fragments.anchors[fragment_idx]
    is_hot = (global_counts > busy_anchor)[fragment_idx]
    bucket_keys[is_hot] = _hash_windows(
        sliding_uint64(text), offsets[first_idx[is_hot]], length
    )
    runs = _build_sorted_runs(
        block,
        positions[first_idx],
        (bucket_keys % np.uint64(num_buckets)).view(np.int64),
        length,
    )
    spans_row = {
        "bucket": block.number % num_buckets,
        "block": block.number,
        "spans": local_spans,
    }
    return pa.RecordBatch.from_pylist([spans_row, *runs], _RUNS_ARROW_SCHEMA)


def _find_first_occurrences(
    text: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the index in `offsets` of the first occurrence of each distinct window, in suffix order."""
    suffix_array = build_suffix_array(text, length)
    groups = np.cumsum(
        build_lcp_array(text, suffix_array, length) < length, dtype=np.int32
    )
    window_idx = np.full(len(text), -1, np.int32)
    window_idx[offsets] = np.arange(len(offsets))
    window_idx = window_idx[suffix_array]
    return np.minimum.reduceat(
        window_idx[window_idx >= 0],
        np.flatnonzero(flag_run_starts(groups[window_idx >= 0])),
    )


def _build_sorted_runs(
    block: _Block, positions: np.ndarray, bucket_ids: np.ndarray, length: int
) -> Iterator[dict]:
    """Yield one run per bucket: the text its windows cover, each segment's origin, and offsets in suffix order."""
    sorted_keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    for run_start, run_end in pairwise(run_bounds(sorted_keys >> 32).tolist()):
        run_positions = positions[sorted_keys[run_start:run_end] & 0xFFFFFFFF]
        position_order = np.argsort(run_positions)
        starts, ends, _ = _merge_overlapping_windows(
            run_positions[position_order], length
        )
        bounds = lengths_to_bounds(ends - starts)
        segment_idx = np.searchsorted(starts, run_positions, "right") - 1
        offsets = run_positions + (bounds[:-1] - starts)[segment_idx]
        yield {
            "bucket": int(sorted_keys[run_start] >> 32),
            "block": block.number,
            "text": block.joined(starts, ends).tobytes(),
            "stretches": np.array(
                [block.id_at(starts), starts, ends - starts]
            ).tobytes(),
            "suffixes": offsets.astype(np.min_scalar_type(bounds[-1])).tobytes(),
        }


def _window_dtype(length: int) -> np.dtype:
    """Return a dtype of window bytes followed by their origin, so raw records sort by content, then corpus order."""
    return np.dtype(
        [("bytes", f"S{length}"), ("doc", ">u8"), ("block", ">u4"), ("position", ">u4")]
    )


def _read_run(run: dict, length: int) -> np.ndarray:
    text = run["text"]
    doc_ids, starts, sizes = np.frombuffer(run["stretches"], np.int64).reshape(3, -1)
    offsets = np.frombuffer(run["suffixes"], np.min_scalar_type(len(text))).astype(
        np.int64
    )
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)[offsets]
    windows = np.empty(len(offsets), _window_dtype(length))
    windows["bytes"] = np.ndarray(
        len(text) - length + 1, f"S{length}", text, strides=(1,)
    )[offsets]
    windows["doc"] = (doc_ids.view(np.uint64) ^ np.uint64(1 << 63))[segment_idx]
    windows["block"] = run["block"]
    windows["position"] = (
        offsets + (starts - lengths_to_bounds(sizes)[:-1])[segment_idx]
    )
    return windows.view(f"S{windows.itemsize}")


def _merge_bucket(
    batches: Iterator[pa.RecordBatch], length: int, dedup_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Merge similarly sized runs as they arrive and yield the duplicate spans.

    Large runs are deduplicated early, so memory usage scales with the number of distinct windows.
    """
    stack: list[np.ndarray] = []
    for batch in batches:
        has_spans = batch["spans"].is_valid()
        yield batch.filter(has_spans).select(["block", "spans"])
        for row_idx in np.flatnonzero(~has_spans.to_numpy(zero_copy_only=False)):
            run = _read_run(batch.slice(row_idx, 1).to_pylist()[0], length)
            while stack and len(stack[-1]) < 2 * len(run):
                run = merge_runs(stack.pop(), run)
                if len(run) > dedup_threshold:
                    run, duplicate_spans = _deduplicate_run(run, length)
                    yield duplicate_spans
            stack.append(run)
    while len(stack) > 1:
        stack.append(merge_runs(stack.pop(), stack.pop()))
    if stack:
        yield _deduplicate_run(stack.pop(), length)[1]


def _deduplicate_run(run: np.ndarray, length: int) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the deduplicated run and the spans of its duplicates, grouped by block."""
    windows = run.view(_window_dtype(length))
    is_first = flag_run_starts(windows["bytes"])
    positions = np.sort(
        windows["block"][~is_first].astype(np.int64) << 32
        | windows["position"][~is_first]
    )
    starts, ends, _ = _merge_overlapping_windows(positions, length)
    bounds = run_bounds(starts >> 32)
    spans = pack_arrays(
        np.column_stack([starts, ends]).astype(np.uint32).ravel(), 2 * bounds
    )
    return run[is_first], pa.record_batch(
        {"block": starts[bounds[:-1]] >> 32, "spans": spans}
    )


def _remove_spans(rows: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    block = _Block(rows)
    starts, ends = _merge_spans(
        block,
        *unpack_arrays(spans["spans"], np.uint32)[0].astype(np.int64).reshape(-1, 2).T,
    )
    if whole_characters:
        starts, ends = _align_to_char_boundaries(block.data, starts, ends)
    span_bounds = np.searchsorted(starts, block.bounds)
    doc_starts = block.bounds[block.row_at(starts)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    sizes = np.diff(block.bounds)
    remaining_bytes = block.joined(
        np.append(0, ends), np.append(starts, len(block.data))
    )
    deduped_texts = pack_arrays(
        remaining_bytes, lengths_to_bounds(sizes - row_sums(ends - starts, span_bounds))
    )
    nullable_idx = pa.array(
        np.arange(len(sizes)), mask=block.rows["text"].is_null().to_numpy()
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": sizes,
            "removed": pa.ListArray.from_arrays(
                span_bounds.astype(np.int32), removed_spans
            ),
            "kept": deduped_texts.take(nullable_idx),
            "row": block.rows["row"],
        }
    )


def _merge_spans(
    block: _Block, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = flag_run_starts(block.row_at(starts)) | (starts > np.roll(ends, 1))
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _align_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans until neither end lies on a UTF-8 continuation byte."""
    is_continuation = np.append(data >> 6 == 0b10, False)
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts, ends
