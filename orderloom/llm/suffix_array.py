"""Build depth-limited suffix arrays and longest common prefix (LCP) arrays for a shard, and merge sorted runs."""

import numpy as np

from orderloom.llm.arrays import flag_run_starts, sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
MAX_SHARD_BYTES = _POSITION_MASK

_INITIAL_DEPTH = 5
_LANE_LENGTH = 32


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of `data`, sorted by at least the first `depth` bytes of each suffix.

    Uses prefix doubling from Larsson and Sadakane, "Faster Suffix Sorting" (2007). A suffix's rank is the one-based
    start index of its group. Each pass sorts only the groups that still have ties, by the rank of the suffix
    `prefix_length` bytes ahead, which doubles the sorted prefix length.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + depth, np.int32)
    indices = suffixes = np.arange(size)
    keys = _initial_sort_keys(data)
    prefix_length = _INITIAL_DEPTH
    while True:
        keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffix_array[indices] = suffixes = keys & _POSITION_MASK
        is_group_start = flag_run_starts(keys >> _POSITION_BITS)
        if prefix_length >= depth or is_group_start.all():
            return suffix_array
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(indices * is_group_start) + 1
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << _POSITION_BITS | ranks[suffixes + prefix_length]
        prefix_length *= 2


def _initial_sort_keys(data: np.ndarray) -> np.ndarray:
    """Pack each suffix's prefix and prefix length into a signed 43-bit key, so end of input sorts before a zero byte."""
    prefixes = (sliding_uint64(data).byteswap() >> (64 - 8 * _INITIAL_DEPTH)).view(
        np.int64
    )
    return (prefixes << 3 | np.minimum(np.arange(len(data), 0, -1), _INITIAL_DEPTH)) - (
        1 << 42
    )


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_array` and its predecessor, capped at `depth` bytes.

    Uses the algorithm of Kasai et al. (CPM 2001): in text order, the LCP decreases by at most one per suffix, so each
    comparison resumes from there. The text is split into lanes for vectorized processing. Suffixes that match to the
    full depth may be in any order, so their LCP carries over only when the predecessor also advances by one byte.
    """
    size = len(data)
    words = sliding_uint64(data, depth + 1)
    lcp = np.zeros(size, np.int32)
    predecessors = np.full(size + 1, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lower_bounds = np.zeros(size // _LANE_LENGTH + 1, np.int64)
    for step in range(_LANE_LENGTH):
        current = np.arange(step, size, _LANE_LENGTH)
        previous = predecessors[current]
        lengths = lower_bounds[: len(current)]
        lanes = np.arange(len(current))
        while len(lanes):
            diff_bits = (
                words[current[lanes] + lengths[lanes]]
                ^ words[previous[lanes] + lengths[lanes]]
            )
            lengths[lanes] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            lanes = lanes[(diff_bits == 0) & (lengths[lanes] < depth)]
        lcp[current] = lengths = np.minimum(
            np.minimum(lengths, depth), size - np.maximum(current, previous)
        )
        lower_bounds = np.maximum(lengths - 1, 0) * (
            (lengths < depth) | (predecessors[current + 1] == previous + 1)
        )
    return lcp[suffix_array]


def merge_runs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sorted arrays of byte strings by binary searching the longer for each element of the shorter."""
    shorter, longer = sorted((left, right), key=len)
    indices = np.searchsorted(longer, shorter) + np.arange(len(shorter))
    merged = np.empty(len(left) + len(right), left.dtype)
    is_free = np.ones(len(left) + len(right), bool)
    merged[indices], is_free[indices] = shorter, False
    merged[is_free] = longer
    return merged
