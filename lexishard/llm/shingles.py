"""Build a shingle set for each distinct text in a corpus, ordered by ascending frequency.

Ordering needs the global frequency of every shingle, but one row per shingle would be many times
larger than the corpus. Instead, texts are hash-partitioned into blocks. Each block sends partial
counts, packed at about five bytes each, to the buckets that own the shingles, and a bucket returns
totals only for shingles shared by several texts. Even a shingle that occurs in every text therefore
costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.llm import flat
from lexishard.llm.frames import KEY_TYPE, content_key, task_count_for_size
from lexishard.llm.words import Words

BLOCK_BYTES = 6 << 20
NODE_NUMBER_BITS = 48
RARITY_LEVELS = 1 << 12
MAX_CACHED_TEXTS = 1 << 18

_COUNTS_SCHEMA = "block int, bucket int, marks binary, counts binary"
_SETS_SCHEMA = f"text_key {KEY_TYPE}, node bigint, size bigint, shared array<bigint>"


def text_key() -> Column:
    """Return the content key of the ``text`` column, treating null as an empty string."""
    return content_key(F.coalesce("text", F.lit("")))


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and set sizes."""
    words = Words.of(texts, lower=True)
    # Pad each text so that one with fewer than ``shingle_size`` words yields a single shingle.
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes *= flat.GOLDEN_RATIO_64
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(counts))
    hashes = flat.mix64(window_hashes[flat.concat_ranges(starts, counts)])
    offsets = flat.lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = flat.run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    duplicates_before = np.searchsorted(np.flatnonzero(~is_first), offsets)
    return hashes[is_first], counts - np.diff(duplicates_before)


def build_ordered_sets(
    documents: DataFrame, text_bytes: int, shingle_size: int, min_percent: int
) -> DataFrame:
    """Return one row per distinct text: ``text_key``, ``node``, ``size`` and ``shared``.

    ``shared`` lists the shingles that may also occur in other texts, in the same global order for
    every set. It is empty if there are too few to reach a similarity of ``min_percent``. ``node``
    is a unique id; among near-duplicates, the most representative text has the smallest.
    """
    counter = _ShingleCounter(
        task_count_for_size(documents.sparkSession, text_bytes, BLOCK_BYTES),
        shingle_size,
        min_percent,
    )
    blocks = (
        documents.select(text_key().alias("text_key"), F.col("text").cast("binary"))
        .mapInArrow(_drop_cached_duplicates, f"text_key {KEY_TYPE}, text binary")
        .withColumn(
            "block", F.pmod("text_key.high", F.lit(counter.n_blocks)).cast("int")
        )
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda block: counter.count(block), _COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: counter.add_up(bucket), _COUNTS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(
            lambda block, shared_totals: counter.order(block, shared_totals),
            _SETS_SCHEMA,
        )
    )


def _drop_cached_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts map-side with a bounded cache, so duplicates do not skew one block."""
    seen: set[tuple[int, int]] = set()
    for batch in flat.iter_row_blocks(batches, "text"):
        is_new = []
        for key in zip(*(field.to_pylist() for field in batch["text_key"].flatten())):
            is_new.append(key not in seen)
            seen.add(key)
        yield batch.filter(is_new)
        if len(seen) > MAX_CACHED_TEXTS:
            seen.clear()


@dataclass(frozen=True)
class _ShingleCounter:
    """Per-block and per-bucket steps of shingle counting. There are as many buckets as blocks.

    Each shingle is counted under a token made of its bucket and a 32-bit fingerprint (the ``marks``
    column). Token collisions only inflate frequencies, which costs time but loses no matches.
    """

    n_blocks: int
    width: int
    min_percent: int

    def count(self, block: pa.Table) -> pa.Table:
        """Count a block's tokens, returning one row per bucket."""
        tokens = self._tokens(self._sets(block)[1])
        tokens.sort()
        run_starts = np.flatnonzero(flat.run_start_mask(tokens))
        counts = np.diff(run_starts, append=len(tokens))
        tokens = tokens[run_starts]
        blocks = np.full(len(tokens), block["block"][0].as_py(), np.int32)
        return _pack_count_rows(blocks, (tokens >> 32).astype(np.int32), tokens, counts)

    def add_up(self, bucket: pa.Table) -> pa.Table:
        """Sum the counts of a bucket's shared tokens, returning one row per block that has any."""
        blocks, buckets, fingerprints, counts = _unpack_count_rows(bucket)
        order = np.sort(
            fingerprints.astype(np.uint64) << 32
            | np.arange(len(fingerprints), dtype=np.uint64)
        )
        run_starts = np.flatnonzero(flat.run_start_mask(order >> 32))
        order = order.astype(np.uint32)
        sums = np.add.reduceat(counts[order], run_starts, dtype=np.uint64)
        totals = np.empty_like(counts)
        totals[order] = np.repeat(
            np.minimum(sums, 0xFFFFFFFF), np.diff(run_starts, append=len(order))
        )
        is_shared = totals > 1
        return _pack_count_rows(
            blocks[is_shared],
            buckets[is_shared],
            fingerprints[is_shared],
            totals[is_shared],
        )

    def order(self, block: pa.Table, shared_totals: pa.Table) -> pa.Table:
        """Build a block's frequency-ordered shingle sets from the totals of its shared tokens."""
        keys, hashes, sizes = self._sets(block)
        _, buckets, fingerprints, totals = _unpack_count_rows(shared_totals)
        total_indices = pd.Index(
            buckets.astype(np.uint64) << 32 | fingerprints
        ).get_indexer(self._tokens(hashes))
        positions = np.flatnonzero(total_indices >= 0)
        n_shared = np.diff(np.searchsorted(positions, flat.lengths_to_offsets(sizes)))
        is_candidate = 100 * n_shared >= self.min_percent * sizes
        positions = positions[np.repeat(is_candidate, n_shared)]
        n_shared = n_shared * is_candidate

        set_ids = flat.lengths_to_segment_ids(n_shared)
        offsets = flat.lengths_to_offsets(n_shared)
        totals = totals[total_indices[positions]]
        order = np.lexsort((totals, set_ids))
        shared = hashes[positions[order]].view(np.int64)
        totals = totals[order]
        # A set's rarity grows with the fraction of its shingles that are much rarer than its median.
        medians = totals[(offsets[set_ids] + offsets[set_ids + 1]) // 2]
        n_typical = np.bincount(set_ids[totals > medians // 2], minlength=len(sizes))
        rarity = (sizes - n_typical) * RARITY_LEVELS // np.maximum(sizes, 1)
        unique_ids = np.arange(len(sizes)) * self.n_blocks + block["block"][0].as_py()
        nodes = rarity << NODE_NUMBER_BITS | unique_ids
        columns = [keys, nodes, sizes, flat.to_list_array(shared, offsets)]
        return pa.table(columns, ["text_key", "node", "size", "shared"])

    def _sets(self, block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        keys = block["text_key"].combine_chunks()
        high, low = (field.to_numpy() for field in keys.flatten())
        order = np.lexsort((low, high))
        distinct_rows = order[flat.run_start_mask(high[order], low[order])]
        text_batches = flat.iter_text_blocks(block["text"].take(distinct_rows).chunks)
        hashes, sizes = zip(
            *(compute_shingle_sets(texts, self.width) for texts in text_batches)
        )
        return keys.take(distinct_rows), np.concatenate(hashes), np.concatenate(sizes)

    def _tokens(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.n_blocks >> 32 << 32 | hashes & 0xFFFFFFFF


def _pack_count_rows(
    blocks: np.ndarray,
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    run_starts = np.flatnonzero(flat.run_start_mask(blocks, buckets))
    offsets = 4 * np.append(run_starts, len(fingerprints))
    packed = [
        flat.pack(values.astype("<u4").view(np.uint8), offsets).cast(pa.binary())
        for values in (fingerprints, counts)
    ]
    columns = [blocks[run_starts], buckets[run_starts], *packed]
    return pa.table(columns, ["block", "bucket", "marks", "counts"])


def _unpack_count_rows(rows: pa.Table) -> tuple[np.ndarray, ...]:
    fingerprints, offsets = flat.unpack(rows["marks"])
    lengths = np.diff(offsets) // 4
    blocks, buckets = (
        np.repeat(rows[name].to_numpy(), lengths) for name in ("block", "bucket")
    )
    return (
        blocks,
        buckets,
        fingerprints.view("<u4"),
        flat.unpack(rows["counts"])[0].view("<u4"),
    )
