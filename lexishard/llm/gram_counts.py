"""An n-gram count table, hash-partitioned into buckets by 64-bit n-gram key.

Storing one row per n-gram would take many times the size of the source text. Instead, each row
holds one task's data for one ``bucket``: its ``grams`` and their ``counts``, both packed. An n-gram
takes one entry per row regardless of its frequency.

Each n-gram has five counts: its own count and, as a context, the total count of its continuations
and the number of continuations with a count of 1, 2 and 3+. Highest-order n-grams have only the
first. Within a task, tokens and counts are matrices with one column per n-gram.

Many n-grams in a text are missing from the table, so a lookup request sends only the high bits of a
key, its prefix. The response returns the low bits of every key with that prefix, and the full keys
are then compared.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lexishard.llm import flat, packing
from lexishard.llm.word_classes import N_WORD_SHAPES

N_COUNTS = 5
N_STATISTICS = 6
PARTIAL_COUNTS_SCHEMA = "bucket int, grams binary, counts binary"
LOOKUP_REQUEST_SCHEMA = "block int, bucket int, grams binary"

_LOOKUP_RESPONSE_SCHEMA = (
    "block int, bucket int, matches binary, tails binary, counts binary"
)

# A bucket holds about a million n-grams, so this many bits keeps prefix collisions rare.
_PREFIX_BITS_IN_BUCKET = 26

# Number of bits to rotate a key by before XORing in the next token.
_ROTATION_BITS = 21


def hash_ngrams(tokens: Sequence[np.ndarray]) -> np.ndarray:
    """Hash n-grams to 64-bit keys, given one token array per n-gram position."""
    keys, *remaining_columns = (column.view(np.uint64) for column in tokens)
    for column in remaining_columns:
        keys = (keys << _ROTATION_BITS | keys >> 64 - _ROTATION_BITS) ^ column
    return flat.mix64(keys)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and the dense rank of every key."""
    order = flat.argsort_hashes(keys)
    is_run_start = flat.run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = is_run_start.cumsum(dtype=np.int32) - 1
    return order[is_run_start], ranks


def bucket_ngram_counts(
    tokens: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Sum counts per distinct n-gram and pack tokens and sums into ``PARTIAL_COUNTS_SCHEMA`` rows."""
    keys, tokens, counts = _aggregate_ngrams(tokens, counts)
    buckets, offsets = _split_by_bucket(keys, n_buckets)
    columns = [
        buckets,
        packing.pack(tokens, offsets),
        packing.pack_counts(counts, offsets),
    ]
    return pa.record_batch(columns, ["bucket", "grams", "counts"])


def derive_lower_order_counts(buckets: GroupedData, n_buckets: int) -> DataFrame:
    """Compute each distinct n-gram's contribution to the counts of its suffix and its context."""

    def derive_bucket_counts(partial_counts: pa.Table) -> pa.Table:
        _, tokens, (freqs, *_) = _merge_partial_counts(
            partial_counts["grams"], partial_counts["counts"]
        )
        tokens = tokens.compress(freqs > 0, axis=1)
        freqs = freqs[freqs > 0]
        counts = np.zeros((N_COUNTS, 2 * len(freqs)), freqs.dtype)
        counts[0, : len(freqs)] = 1
        counts[1:, len(freqs) :] = freqs, freqs == 1, freqs == 2, freqs > 2
        return pa.table(
            bucket_ngram_counts(np.hstack([tokens[1:], tokens[:-1]]), counts, n_buckets)
        )

    return buckets.applyInArrow(derive_bucket_counts, PARTIAL_COUNTS_SCHEMA)


def merge(buckets: GroupedData, keep_tokens: bool = False) -> DataFrame:
    """Merge partial counts into one row per bucket of n-grams of the same ``length``.

    Tokens are replaced by keys unless ``keep_tokens`` is set. ``tallies`` holds the total n-gram
    count, then the number of n-grams with a count of 1, 2, 3, 4 and 5+. For unigrams, the number
    of words of each shape is appended.
    """

    @F.arrow_udf(
        "struct<length: int, grams: binary, counts: binary, tallies: array<bigint>>"
    )
    def merge_bucket(grams: pa.Array, counts: pa.Array) -> pa.Scalar:
        keys, tokens, sums = _merge_partial_counts(grams, counts)
        freqs = sums[0].astype(np.int64)
        offsets = np.array([0, len(keys)])
        stats = np.bincount(np.minimum(freqs, N_STATISTICS - 1), minlength=N_STATISTICS)
        stats[0] = freqs.sum()
        if len(tokens) == 1:
            stats = np.append(
                stats,
                np.bincount(
                    tokens[0, freqs > 0] % N_WORD_SHAPES, minlength=N_WORD_SHAPES
                ),
            )
        packed = (
            packing.pack(tokens, offsets)
            if keep_tokens
            else packing.pack_sorted(keys, offsets)
        )
        fields = {
            "length": pa.array([len(tokens)], pa.int32()),
            "grams": packed,
            "counts": packing.pack_counts(sums, offsets),
            "tallies": pa.array([stats]),
        }
        return pa.record_batch(fields).to_struct_array()[0]

    return buckets.agg(merge_bucket("grams", "counts").alias("merged")).select(
        "bucket", "merged.*"
    )


def build_lookup_requests(block: int, keys: np.ndarray, n_buckets: int) -> pa.Table:
    """Build ``LOOKUP_REQUEST_SCHEMA`` rows for a block's distinct key prefixes, in ascending order."""
    prefixes = _distinct_key_prefixes(np.sort(keys), n_buckets)
    buckets, offsets = _split_by_bucket(prefixes, n_buckets)
    columns = [
        np.full(len(buckets), block, np.int32),
        buckets,
        packing.pack_sorted(prefixes, offsets),
    ]
    return pa.table(columns, ["block", "bucket", "grams"])


def lookup_counts(
    requests: GroupedData, count_table: GroupedData, n_buckets: int
) -> DataFrame:
    """Look up the requested key prefixes, returning one response row per request row.

    ``matches`` is the number of keys per prefix, ``tails`` holds their low bits, and ``counts``
    holds their counts.
    """
    low_mask = _low_bits_mask(n_buckets)
    cogrouped = requests.cogroup(count_table)
    return cogrouped.applyInArrow(
        lambda left, right: _lookup_bucket(left, right, low_mask),
        _LOOKUP_RESPONSE_SCHEMA,
    )


def counts_from_responses(
    keys: np.ndarray, responses: pa.Table, n_buckets: int
) -> np.ndarray:
    """Return the counts for one block's sorted, distinct keys, with 0 for missing keys."""
    responses = responses.sort_by("bucket")
    match_counts = np.hstack(packing.unpack_counts(responses["matches"]))[0]
    low_bits = np.hstack(packing.unpack(responses["tails"]))[0]
    candidate_keys = (
        np.repeat(_distinct_key_prefixes(keys, n_buckets), match_counts) | low_bits
    )
    key_idx, candidate_idx = _find_in_sorted(candidate_keys, keys)
    found_counts = np.hstack(packing.unpack_counts(responses["counts"])).take(
        candidate_idx, axis=1
    )
    counts = np.zeros((N_COUNTS, len(keys)), found_counts.dtype)
    for row, values in zip(counts, found_counts):
        row[key_idx] = values
    return counts


def _low_bits_mask(n_buckets: int) -> np.uint64:
    """Return a mask of the bits below the key prefix: at most 32, as the high 32 select the bucket."""
    return np.uint64(
        (1 << min(64 - _PREFIX_BITS_IN_BUCKET - n_buckets.bit_length(), 32)) - 1
    )


def _distinct_key_prefixes(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the distinct prefixes of sorted keys."""
    prefixes = keys & ~_low_bits_mask(n_buckets)
    return prefixes[flat.run_start_mask(prefixes)]


def _find_in_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching elements in ``sorted_array`` and in ``values``."""
    positions = sorted_array[:-1].searchsorted(values)
    match_idx = np.flatnonzero(sorted_array[positions] == values)
    return positions[match_idx], match_idx


def _lookup_bucket(
    requests: pa.Table, count_table: pa.Table, low_mask: np.uint64
) -> pa.Table:
    columns = [pa.array([], pa.binary())] * 3
    if len(requests):
        prefixes_by_row = packing.unpack_sorted(requests["grams"])
        prefixes = np.concatenate(prefixes_by_row)
        first_idx, ranks = distinct(prefixes)
        match_counts, keys, counts = _filter_by_key_prefix(
            count_table, prefixes[first_idx], low_mask
        )
        starts = flat.lengths_to_offsets(match_counts).take(ranks)
        match_counts = match_counts.take(ranks)
        match_idx = flat.concat_ranges(starts, match_counts)
        prefix_offsets = flat.lengths_to_offsets(
            np.array([len(row) for row in prefixes_by_row])
        )
        match_offsets = flat.lengths_to_offsets(match_counts)[prefix_offsets]
        columns = [
            packing.pack_counts(
                packing.downcast_counts(match_counts)[None], prefix_offsets
            ),
            packing.pack(
                (keys & low_mask).astype(np.uint32).take(match_idx)[None], match_offsets
            ),
            packing.pack_counts(counts.take(match_idx, axis=1), match_offsets),
        ]
    names = ["block", "bucket", "matches", "tails", "counts"]
    return pa.table([requests["block"], requests["bucket"], *columns], names)


def _filter_by_key_prefix(
    count_table: pa.Table, prefixes: np.ndarray, low_mask: np.uint64
) -> tuple[np.ndarray, ...]:
    """Return the number of distinct keys per prefix, those keys in sorted order, and their counts."""
    # Most keys in the table are not requested, so prefilter with a bitmap of narrow key ranges.
    span = int(prefixes[-1] - prefixes[0])
    shift = max(
        span.bit_length() - len(prefixes).bit_length() - 4, int(low_mask).bit_length()
    )
    bitmap = np.zeros((span >> shift) + 2, bool)
    bitmap[((prefixes - prefixes[0]) >> shift).view(np.int64)] = True

    matches = [(np.zeros(0, np.int64), prefixes[:0], np.zeros((N_COUNTS, 0), np.uint8))]
    stored_counts = packing.unpack_counts(count_table["counts"])
    for keys, counts in zip(packing.unpack_sorted(count_table["grams"]), stored_counts):
        candidate_idx = np.flatnonzero(
            bitmap.take(((keys - prefixes[0]) >> shift).view(np.int64), mode="clip")
        )
        prefix_idx, match_idx = _find_in_sorted(
            keys[candidate_idx] & ~low_mask, prefixes
        )
        counts = np.pad(
            counts.take(candidate_idx[match_idx], axis=1),
            ((0, N_COUNTS - len(counts)), (0, 0)),
        )
        matches.append((prefix_idx, keys[candidate_idx[match_idx]], counts))
    prefix_idx, keys, counts = map(np.hstack, zip(*matches))
    first_idx, sums = _sum_by_key(keys, counts)
    return (
        np.bincount(prefix_idx[first_idx], minlength=len(prefixes)),
        keys[first_idx],
        sums,
    )


def _split_by_bucket(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and offsets of the buckets that sorted keys fall into."""
    buckets = (keys >> 32) * n_buckets >> 32
    starts = np.flatnonzero(flat.run_start_mask(buckets))
    return buckets[starts].astype(np.int32), np.append(starts, len(keys))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the summed counts of each distinct key, in key order."""
    first_idx, ranks = distinct(keys)
    return first_idx, np.stack(
        [packing.downcast_counts(np.bincount(ranks, row)) for row in counts]
    )


def _aggregate_ngrams(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    keys = hash_ngrams(tokens)
    first_idx, sums = _sum_by_key(keys, counts)
    return keys[first_idx], tokens.take(first_idx, axis=1), sums


def _merge_partial_counts(grams: pa.Array, counts: pa.Array) -> tuple[np.ndarray, ...]:
    return _aggregate_ngrams(
        np.hstack(packing.unpack(grams)), np.hstack(packing.unpack_counts(counts))
    )
