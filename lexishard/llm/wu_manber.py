"""Wu-Manber multi-pattern search (1994), using words as symbols.

Each cursor hashes the block of words ending at its position. The shift table gives the distance it
can advance without missing the end of a pattern, so skipped words are never hashed. When the shift
is 0, the block hash selects a bucket of patterns, a prefix hash filters the candidates, and matches
are verified word by word. Many cursors advance in lockstep, each over its own range of the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexishard.llm import flat
from lexishard.llm.words import Words

MAX_BLOCK_WORDS = 3
SLOTS_PER_BLOCK = 8
MAX_SLOTS = 1 << 24
WORDS_PER_CURSOR = 128
MAX_COMPARISONS_PER_CHUNK = 1 << 18


class PatternSet:
    """Distinct equal-length patterns. Each ``patterns`` row holds word indices into ``source``."""

    def __init__(self, source: Words, patterns: np.ndarray) -> None:
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._block = min(MAX_BLOCK_WORDS, (self.length + 1) // 2)
        max_shift = self.length - self._block + 1
        n_slots = min(SLOTS_PER_BLOCK * max_shift * len(patterns), MAX_SLOTS)
        self._slot_bits = max(n_slots - 1, 1).bit_length()
        self._shifts = np.full(1 << self._slot_bits, min(max_shift, 255), np.uint8)

        hashes = source.hashes()

        def hash_blocks_at(start: int) -> np.ndarray:
            return _combine_hashes(
                [hashes[patterns[:, start + offset]] for offset in range(self._block)]
            )

        # Blocks closer to the pattern end are written last, so each slot keeps its minimum shift.
        for start in range(max_shift):
            self._shifts[self._slot(hash_blocks_at(start))] = min(
                max_shift - 1 - start, 255
            )
        keys = _bucket_key(hash_blocks_at(max_shift - 1), hash_blocks_at(0))
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._bucket_keys = keys[self._by_bucket]

    def search(
        self, words: Words, text_words: pa.Array, source_words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match. Matches never cross texts.

        ``text_words`` and ``source_words`` are the words of the searched texts and of the pattern
        source, as Arrow arrays.
        """
        ends = self._possible_ends(words)
        starts = ends - self.length + 1
        within_text = (
            starts >= words.offsets[np.searchsorted(words.offsets, ends, "right") - 1]
        )
        starts = starts[within_text]
        ends = ends[within_text]
        prefix_hashes = self._blocks_to(words, starts + self._block - 1)
        keys = _bucket_key(self._blocks_to(words, ends), prefix_hashes)
        bucket_starts = np.searchsorted(self._bucket_keys, keys)
        bucket_sizes = np.searchsorted(self._bucket_keys, keys, "right") - bucket_starts

        matches = [np.zeros((2, 0), np.int64)]
        for chunk in flat.slice_by_size(bucket_sizes, MAX_COMPARISONS_PER_CHUNK):
            positions = np.repeat(starts[chunk], bucket_sizes[chunk])
            pattern_ids = self._by_bucket[
                flat.concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            ]
            for i in range(self.length):
                is_match = pc.equal(
                    text_words.take(positions + i),
                    source_words.take(self._patterns[pattern_ids, i]),
                )
                is_match = is_match.to_numpy(zero_copy_only=False)
                positions = positions[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.stack([positions, pattern_ids]))
        return tuple(np.concatenate(matches, axis=1))

    def _possible_ends(self, words: Words) -> np.ndarray:
        """Return candidate match ends: the cursor positions where the shift is 0."""
        cursors = np.arange(self.length - 1, len(words), WORDS_PER_CURSOR)
        limits = np.minimum(cursors + WORDS_PER_CURSOR, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slot(self._blocks_to(words, cursors))]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidate_ends)

    def _blocks_to(self, words: Words, ends: np.ndarray) -> np.ndarray:
        positions = ends + np.arange(1 - self._block, 1)[:, None]
        return _combine_hashes(
            list(words.hashes(positions.ravel()).reshape(positions.shape))
        )

    def _slot(self, block_hashes: np.ndarray) -> np.ndarray:
        return (block_hashes >> (64 - self._slot_bits)).view(np.int64)


def _combine_hashes(word_hashes: list[np.ndarray]) -> np.ndarray:
    combined = word_hashes[0]
    for hashes in word_hashes[1:]:
        combined = combined * flat.GOLDEN_RATIO_64 + hashes
    return combined


def _bucket_key(suffix_hashes: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
    """Build a sort key that buckets patterns by suffix hash, then orders them by prefix hash."""
    return suffix_hashes >> 32 << 32 | prefix_hashes >> 32
