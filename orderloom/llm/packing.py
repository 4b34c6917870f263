"""Pack tokenized documents into training windows with the Sum-of-Squares bin packing algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). Let N[h] be the number of open
windows filled to level h. Each document is placed at the level that minimizes the sum of N[h] squared. This keeps
many different gap sizes available, so most windows are closed by an exact fit.

Documents are hash-partitioned into blocks by id, and each block is tokenized and packed by a single task.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.blocks import ROW_BYTES
from orderloom.llm.corpus import byte_size
from orderloom.llm.tokenizing import TOKEN_DTYPE, TextEncoder, load_tokenizer

WINDOW_TOKENS = 2048
PACKING_BLOCK_BYTES = 16 << 20

_NUMERIC_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECES_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
)
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset `start`."""

    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str,
    eos_id: int,
    *,
    window: int = WINDOW_TOKENS,
    smallest_gap: int = 16,
    block_bytes: int = PACKING_BLOCK_BYTES,
) -> DataFrame:
    """Pack each document's token ids, followed by `eos_id`, into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`, `copy`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` (contiguous
    from 0) and `ids` (little-endian uint32). Every token belongs to exactly one piece; see `pack_windows` for how
    documents are split. Sequence ids are unique but not consecutive, and the result is deterministic given the rows.

    A null or empty text is encoded as just `eos_id`. Rows that share a `doc_id`, including null, are packed separately
    and numbered by `copy`. Other columns are ignored. The vocabulary is read on the driver and broadcast to executors.
    """
    # Workers reuse broadcast values across tasks, so the cache of encoded words is reused as well.
    encoder_state = documents.sparkSession.sparkContext.broadcast(
        (load_tokenizer(vocabulary_path), {})
    )
    total_bytes = documents.agg(F.sum(byte_size("text") + ROW_BYTES)).first()[0] or 1
    doc_id = F.col("doc_id").cast("bigint")
    block = F.pmod(F.xxhash64(doc_id), F.lit(ceil(total_bytes / block_bytes)))

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        block_id = table["block"][0].as_py()
        encoder = TextEncoder(*encoder_state.value)
        windows = pack_windows(
            _iter_shuffled_documents(table, block_id, encoder, eos_id),
            window,
            smallest_gap,
        )
        yield from map(
            _build_piece_batch,
            batched(enumerate(windows, block_id << 32), _SEQUENCES_PER_BATCH),
        )

    return (
        documents.select(block.alias("block"), doc_id, "text")
        .groupBy("block")
        .applyInArrow(pack_block, _PIECES_SCHEMA)
    )


def build_training_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Return the concatenated token `ids` and the piece `lengths` for each `sequence_id`.

    A sequence is padded to `window` unless its length is already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids,
        window * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    output_ids = F.when(F.bit_count("tokens") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id", output_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def pack_windows(
    documents: Iterable[Piece], window: int, smallest_gap: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each window as soon as the window is complete.

    A document longer than `window` is split into full windows, and the remainder is packed like any other document.
    At the end, the emptiest open windows are split to fill gaps of at least `smallest_gap` tokens in the others. Set
    `smallest_gap` to `window` to split only oversized documents.
    """
    open_windows = OpenWindows(window)
    for piece in documents:
        while len(piece.ids) > window:
            head, piece = piece.cut(window)
            yield [head]
        if full_window := open_windows.place(piece):
            yield full_window
    yield from _fill_window_gaps(open_windows.fullest_first(), window, smallest_gap)


class OpenWindows:
    """Partially filled windows. `counts[h]` is the number at fill level h, excluding empty and full windows."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the level where adding `size` tokens minimizes the sum of squared counts. Ties go to the highest."""
        level_counts = self.counts[1 : self.capacity - size + 1]
        cost_delta = 2 * self.counts[size:] + 1
        cost_delta[-1] = 0
        cost_delta[1:] += np.where(level_counts > 0, 1 - 2 * level_counts, 1 << 30)
        return self.capacity - size - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a window at the best level. Return the window if it is now full, otherwise None."""
        level = self.best_level(len(piece.ids))
        pieces = []
        if level:
            pieces = self._at_level[level].pop()
            self.counts[level] -= 1
        pieces.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return pieces
        self._at_level[level].append(pieces)
        self.counts[level] += 1
        return None

    def fullest_first(self) -> deque[list[Piece]]:
        return deque(
            pieces
            for level in sorted(self._at_level, reverse=True)
            for pieces in self._at_level[level]
        )


def _fill_window_gaps(
    windows: deque[list[Piece]], capacity: int, smallest_gap: int
) -> Iterator[list[Piece]]:
    while windows:
        pieces = windows.popleft()
        gap = capacity - sum(len(piece.ids) for piece in pieces)
        while gap >= max(smallest_gap, 1) and windows:
            head, remainder = windows[-1].pop().cut(gap)
            pieces.append(head)
            gap -= len(head.ids)
            if len(remainder.ids):
                windows[-1].append(remainder)
            elif not windows[-1]:
                windows.pop()
        yield pieces


def _iter_shuffled_documents(
    table: pa.Table, seed: int, encoder: TextEncoder, eos_id: int
) -> Iterator[Piece]:
    """Yield a block's tokenized documents in a seeded random order to avoid runs of similar lengths or duplicates."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    table = table.take(np.random.default_rng(seed).permutation(len(table)))
    copy_counts = defaultdict(int)
    eos = np.array([eos_id], TOKEN_DTYPE)
    for doc_id, ids in zip(table["doc_id"].to_pylist(), encoder.encode(table["text"])):
        yield Piece(
            doc_id, copy_counts[doc_id], len(ids) + 1, 0, np.concatenate([ids, eos])
        )
        copy_counts[doc_id] += 1


def _build_piece_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = [
        (
            piece.doc_id,
            piece.copy,
            piece.start,
            len(piece.ids),
            piece.doc_tokens,
            sequence_id,
            offset,
            piece.ids.tobytes(),
        )
        for sequence_id, pieces in sequences
        for piece, offset in zip(
            pieces, accumulate((len(piece.ids) for piece in pieces), initial=0)
        )
    ]
    *numeric_columns, ids = zip(*rows)
    return pa.record_batch(
        [*(pa.array(column, pa.int64()) for column in numeric_columns), pa.array(ids)],
        [*_NUMERIC_COLUMNS, "ids"],
    )
