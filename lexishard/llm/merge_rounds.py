"""Vectorised byte-pair encoding (BPE) merges, applied in rounds to a flat array of symbols."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from lexishard.llm import flat

NO_MERGE = (1 << 30) - 1
MAX_ROUNDS = 256

_LOW_32_MASK = (1 << 32) - 1


class MergeTable:
    """Lookup table of BPE merge rules by symbol pair. Lower ranks merge first; ranks may tie."""

    def __init__(self, merges: list[tuple[int, int, int, int]]) -> None:
        """Build the table from (left, right, rank, merged symbol) tuples."""
        left, right, rank, merged = np.array(merges, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._rules = np.append(rank << 32 | merged, NO_MERGE << 32)

    def rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rule: rank in the high 32 bits, merged symbol in the low 32 bits."""
        return self._rules[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def as_dict(self) -> dict[int, int]:
        """Return the packed rules keyed by ``left << 32 | right``."""
        return dict(zip(self._pairs.tolist(), self._rules.tolist()))


def merge_words(
    symbols: np.ndarray,
    lengths: np.ndarray,
    table: MergeTable,
    max_rounds: int = MAX_ROUNDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to concatenated, non-empty words; return symbols and word offsets.

    Each round finds every word's lowest rank with a segmented minimum, merges the leftmost such
    pair in all words at once, and compacts the arrays to drop finished words. A word needs one
    round per merge, which is quadratic for text without spaces. Words still unfinished after
    ``max_rounds`` therefore fall back to a priority queue, which preserves the merge order.
    """
    word_offsets = flat.lengths_to_offsets(lengths)
    result = symbols.astype(np.int32)
    positions = np.arange(len(symbols))
    rules = table.rules_for(result, np.roll(result, -1))
    rules[word_offsets[1:] - 1] = NO_MERGE << 32

    for _ in range(max_rounds):
        if not len(lengths):
            break
        offsets = flat.lengths_to_offsets(lengths)
        best_pairs = np.minimum.reduceat(
            rules & ~_LOW_32_MASK | np.arange(len(rules)), offsets[:-1]
        )
        has_merge = best_pairs >> 32 != NO_MERGE
        merge_idx = best_pairs[has_merge] & _LOW_32_MASK
        result[positions[merge_idx]] = rules[merge_idx] & _LOW_32_MASK
        result[positions[merge_idx + 1]] = -1

        rules[merge_idx] = NO_MERGE << 32
        inner_idx = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
        rules[inner_idx] = table.rules_for(
            result[positions[inner_idx]], result[positions[inner_idx + 2]]
        )
        inner_idx = merge_idx[merge_idx > offsets[:-1][has_merge]]
        rules[inner_idx - 1] = table.rules_for(
            result[positions[inner_idx - 1]], result[positions[inner_idx]]
        )

        is_active = np.repeat(has_merge, lengths)
        is_active[merge_idx + 1] = False
        positions = positions[is_active]
        rules = rules[is_active]
        lengths = lengths[has_merge] - 1

    if len(lengths):
        rules_by_pair = table.as_dict()
        for word_positions in np.split(
            positions, flat.lengths_to_offsets(lengths)[1:-1]
        ):
            result[word_positions] = _merge_long_word(
                result[word_positions].tolist(), rules_by_pair
            )
    remaining_positions = np.flatnonzero(result >= 0)
    return result[remaining_positions], np.searchsorted(
        remaining_positions, word_offsets
    )


def _merge_long_word(symbols: list[int], rules: dict[int, int]) -> list[int]:
    """Merge one long word in place using a min-heap; removed symbols are set to -1."""
    n_symbols = len(symbols)
    next_pos = list(range(1, n_symbols + 1))
    prev_pos = list(range(-1, n_symbols))

    def get_rule(pos: int) -> int | None:
        if pos < 0 or symbols[pos] < 0 or next_pos[pos] == n_symbols:
            return None
        return rules.get(symbols[pos] << 32 | symbols[next_pos[pos]])

    def build_heap_entries(positions) -> list[int]:
        return [
            rule & ~_LOW_32_MASK | pos
            for pos in positions
            if (rule := get_rule(pos)) is not None
        ]

    heap = build_heap_entries(range(n_symbols))
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        pos = entry & _LOW_32_MASK
        rule = get_rule(pos)
        if rule is None or rule >> 32 != entry >> 32:
            continue
        symbols[pos], symbols[next_pos[pos]] = rule & _LOW_32_MASK, -1
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for entry in build_heap_entries((prev_pos[pos], pos)):
            heapq.heappush(heap, entry)
    return symbols
