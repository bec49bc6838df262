"""Repeated substring detection within one byte shard, using the Burrows-Wheeler transform (BWT).

The shard is treated as cyclic, so it needs no sentinel and may contain any byte value.
"""

from __future__ import annotations

import numpy as np

from lexishard.llm import flat

_INITIAL_SORT_DEPTH = 8


def find_repeats(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the positions of repeated windows and of each distinct window's first occurrence.

    A window is ``length`` consecutive bytes within one of the segments delimited by ``offsets``.
    """
    suffix_array = build_suffix_array(data, length)
    lcp = compute_bounded_lcp(data[suffix_array - 1], length)
    is_window = np.zeros(len(data), bool)
    is_window[
        flat.concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    row_mask = is_window[suffix_array]
    positions = suffix_array[row_mask]
    is_group_start = flat.run_start_mask(np.cumsum(lcp < length)[row_mask])
    is_unique = is_group_start & np.append(is_group_start[1:], True)
    return positions[~is_unique], np.minimum.reduceat(
        positions, np.flatnonzero(is_group_start)
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text, sorted by at least the first ``depth`` bytes.

    Uses prefix doubling: each round doubles the sorted depth, re-sorting only the tied suffixes.
    """
    size = len(data)
    bits = size.bit_length()
    wrapped = np.resize(data, size + _INITIAL_SORT_DEPTH)
    keys = np.ndarray(size, ">u8", wrapped, strides=(1,)).astype(np.uint64)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    rows = np.arange(size)
    positions = np.argsort(keys)
    sorted_depth = _INITIAL_SORT_DEPTH
    keys = keys[positions]
    while True:
        suffix_array[rows] = positions
        is_group_start = flat.run_start_mask(keys)
        tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if sorted_depth >= depth or not tied.any():
            return suffix_array
        keys = np.maximum.accumulate(rows * is_group_start)
        rank[positions] = keys
        rows, positions = rows[tied], positions[tied]
        keys = keys[tied] << bits | np.roll(rank, -sorted_depth)[positions]
        if 3 * bits < 64:
            # Sorting packed integers is several times faster than argsort.
            keys = np.sort(keys << bits | positions)
            keys, positions = keys >> bits, keys & ((1 << bits) - 1)
        else:
            order = np.argsort(keys)
            keys, positions = keys[order], positions[order]
        sorted_depth *= 2


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from the BWT, capping values at ``limit``.

    Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). Level ``v``
    holds the row intervals of substrings of ``v`` bytes. Extending one backwards by a byte gives an
    interval whose end boundary has an LCP of exactly ``v``, unless an earlier level already set it.
    Only intervals that set a new boundary advance to the next level. Boundaries still at ``limit``
    lie within repeats.
    """
    extend = _BackwardSearch(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    lows = np.array([0])
    highs = np.array([len(bwt) - 1])
    for level in range(limit):
        lows, highs = extend(lows, highs)
        is_unset = lcp[highs + 1] == limit
        lows, highs = lows[is_unset], highs[is_unset]
        if not len(lows):
            break
        lcp[highs + 1] = level
    return lcp[:-1]


class _BackwardSearch:
    """Extends disjoint row intervals by every preceding byte, one BWT run at a time."""

    def __init__(self, bwt: np.ndarray) -> None:
        size = len(bwt)
        order = np.argsort(bwt, kind="stable")
        self._step = np.empty(size, np.int32)
        self._step[order] = np.arange(size, dtype=np.int32)
        is_run_start = flat.run_start_mask(bwt)
        self._run = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._first = np.flatnonzero(is_run_start)
        self._last = np.append(self._first[1:], size) - 1
        # For each run, find the nearest rows before and after it that contain the same byte.
        is_bucket_start = flat.run_start_mask(bwt[order])
        lf_start = self._step[self._first]
        lf_end = (self._step[self._last] + 1) % size
        self._before = np.where(is_bucket_start[lf_start], -1, order[lf_start - 1])
        self._after = np.where(is_bucket_start[lf_end], size, order[lf_end])

    def __call__(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first_runs = self._run[lows]
        counts = self._run[highs] - first_runs + 1
        single_run = np.flatnonzero(counts == 1)
        multi_run = np.flatnonzero(counts > 1)
        runs = flat.concat_ranges(first_runs[multi_run], counts[multi_run])
        low = np.repeat(lows[multi_run], counts[multi_run])
        high = np.repeat(highs[multi_run], counts[multi_run])
        first_rows = np.maximum(self._first[runs], low)[self._before[runs] < low]
        last_rows = np.minimum(self._last[runs], high)[self._after[runs] > high]
        # The new intervals are disjoint, so sorting starts and ends separately pairs them up.
        return (
            np.append(
                self._step[lows[single_run]], np.sort(self._step[first_rows])
            ).astype(np.int64),
            np.append(
                self._step[highs[single_run]], np.sort(self._step[last_rows])
            ).astype(np.int64),
        )
