"""Exponential search for the length of a sequence that can only be probed one index at a time."""

from bisect import bisect_left
from collections.abc import Callable


def count_present(exists: Callable[[int], bool]) -> int:
    """Return n such that exactly the indices 0 .. n-1 exist, using O(log n) probes."""
    low, high = 0, 0
    while exists(high):
        low, high = high + 1, 2 * high + 1
    return bisect_left(range(high), True, lo=low, key=lambda index: not exists(index))
