"""Find repeated substrings in a block of bytes using the Burrows-Wheeler transform.

The block is treated as cyclic, so it needs no end marker and may contain any byte value.
"""

import numpy as np

from tillhouse.llm.batches import is_run_start, read_uint64_windows, expand_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BLOCK_BYTES = 1 << _POSITION_BITS


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array, sorted by at least the first ``depth`` bytes of each suffix.

    Uses prefix doubling, skipping a suffix in later rounds once its rank is unique.
    """
    size, prefix_length = len(data), 5
    if size > MAX_BLOCK_BYTES:
        raise ValueError(f"a block has at most {MAX_BLOCK_BYTES} bytes, not {size}")
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    rows = positions = np.arange(size)
    keys = (
        read_uint64_windows(np.resize(data, size + 8))[:size] >> 64 - 8 * prefix_length
    ).view(np.int64)
    while len(rows):
        packed = keys << _POSITION_BITS | positions
        packed.sort()
        order[rows] = positions = packed & MAX_BLOCK_BYTES - 1
        if prefix_length >= depth:
            break
        is_group_start = is_run_start(packed >> _POSITION_BITS)
        rank[positions] = ranks = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = ranks[tied] << _POSITION_BITS | rank.take(
            positions + prefix_length, mode="wrap"
        )
        prefix_length *= 2
    return order


class BurrowsWheeler:
    """A Burrows-Wheeler transform indexed for backward extension of suffix array intervals."""

    def __init__(self, data: np.ndarray, order: np.ndarray):
        last_column = data[order - 1]
        rows = np.argsort(last_column, kind="stable")
        is_new_byte = is_run_start(last_column[rows])
        # Per row: its LF mapping, and the previous and next rows with the same byte.
        self.extended, self.previous, self.following = np.empty(
            (3, len(data)), np.int32
        )
        self.extended[rows] = np.arange(len(data))
        self.previous[rows] = np.where(is_new_byte, -1, np.roll(rows, 1))
        self.following[rows] = np.where(
            np.roll(is_new_byte, -1), len(data), np.roll(rows, -1)
        )
        self.run = np.cumsum(is_run_start(last_column), dtype=np.int32)

    def extend(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the disjoint row intervals of strings w to those of every cw that occurs."""
        mixed = self.run.take(first) != self.run.take(last)
        uniform = np.flatnonzero(~mixed)
        mixed = np.flatnonzero(mixed)
        sizes = last[mixed] - first[mixed] + 1
        rows = expand_ranges(first[mixed], sizes)
        first_rows = rows[self.previous[rows] < np.repeat(first[mixed], sizes)]
        last_rows = rows[self.following[rows] > np.repeat(last[mixed], sizes)]
        # The new intervals are also disjoint, so sorting aligns each start with its end.
        return (
            np.sort(self.extended[np.concatenate([first[uniform], first_rows])]),
            np.sort(self.extended[np.concatenate([last[uniform], last_rows])]),
        )


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) lengths of adjacent suffixes, capped at ``limit``.

    Backward extension derives the intervals of strings of length n + 1 from those of length n.
    The first interval to end at a row sets that row's LCP to n, and only those intervals are
    extended further; see Beller et al. (2013), "Computing the longest common prefix array based on
    the Burrows-Wheeler transform". Values are found in increasing order, so the search can stop
    at ``limit``.
    """
    transform = BurrowsWheeler(data, order)
    lcp = np.full(len(data), limit, np.int32)
    lcp[-1] = 0
    first = np.array([0])
    last = np.array([len(data) - 1])
    for length in range(limit):
        if not len(first):
            break
        first, last = transform.extend(first, last)
        unvisited = np.flatnonzero(lcp.take(last) == limit)
        first, last = first[unvisited], last[unvisited]
        lcp[last] = length
    return lcp


def count_weighted_occurrences(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """For each position, sum the weights of all positions starting with the same ``length`` bytes."""
    order = sort_suffixes(data, length)
    ends = np.flatnonzero(compute_lcp_array(data, order, length) < length)
    totals = np.diff(np.cumsum(weights[order])[ends], prepend=0)
    weighted_counts = np.empty(len(data), totals.dtype)
    weighted_counts[order] = np.repeat(totals, np.diff(ends, prepend=-1))
    return weighted_counts
