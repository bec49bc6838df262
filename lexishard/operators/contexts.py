"""Exact distinct counts of contexts (word n-grams) for multiple window sizes.

Most long contexts occur only once, so one row per context would be many times larger than the
corpus. Instead, each block of lines is deduplicated locally and its contexts are hash-partitioned
into one row per bucket. The hash only selects the bucket; contexts are compared by their text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.cluster import arrow_schema, checkpoint
from lexishard.model import blocks
from lexishard.operators.encoding import split_words

BLOCK_WORDS = 1 << 17
BUCKET_BYTES = 8 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIGURES = ("samples", "short_lines", "distinct_contexts")
_PARTS = (
    "window_size int, bucket int, contexts string, samples bigint, short_lines bigint"
)
_TOTALS = (
    "window_size int, samples bigint, short_lines bigint, distinct_contexts bigint"
)


def count_contexts(lines: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Count ``samples``, ``short_lines`` and ``distinct_contexts`` per ``window_size``.

    Returns an empty DataFrame if ``lines`` is empty.
    """
    texts = checkpoint(lines.select("text"))
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    buckets = {size: 1 + size * text_bytes // BUCKET_BYTES for size in window_sizes}
    partials_schema = arrow_schema(_PARTS)
    totals_schema = arrow_schema(_TOTALS)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            pa.record_batch({"words": split_words(batch["text"])}) for batch in batches
        )
        for block in blocks.split_by_value_count(tokenized, "words", BLOCK_WORDS):
            for size, columns in _compute_block_partials(block["words"], buckets):
                yield blocks.to_record_batch(
                    partials_schema, columns, window_size=size, bucket=0
                )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        contexts = pc.list_flatten(pc.split_pattern(bucket["contexts"], "\n"))
        record = {
            "window_size": bucket["window_size"][0].as_py(),
            "samples": pc.sum(bucket["samples"], min_count=0).as_py(),
            "short_lines": pc.sum(bucket["short_lines"], min_count=0).as_py(),
            "distinct_contexts": len(contexts.unique()),
        }
        return pa.Table.from_pylist([record], totals_schema)

    by_bucket = texts.mapInArrow(compute_partials, _PARTS).groupBy(
        "window_size", "bucket"
    )
    sums = [F.sum(name).alias(name) for name in _FIGURES]
    return (
        by_bucket.applyInArrow(aggregate_bucket, _TOTALS)
        .groupBy("window_size")
        .agg(*sums)
    )


def _compute_block_partials(
    lines: pa.ListArray, buckets: dict[int, int]
) -> Iterator[tuple[int, dict]]:
    """For each window size, yield the block's counts and then its bucketed contexts, as columns."""
    words, lengths = lines.flatten(), lines.value_lengths().fill_null(0).to_numpy()
    words = words.cast(pa.string())
    remaining_in_line = np.repeat(lengths.cumsum(), lengths) - np.arange(len(words)) - 1
    encoded = words.dictionary_encode()
    checksums = map(zlib.crc32, encoded.dictionary.cast(pa.binary()).to_numpy(False))
    word_hashes = np.fromiter(checksums, np.uint64)[encoded.indices.to_numpy()]
    for size, num_buckets in buckets.items():
        starts = np.flatnonzero(remaining_in_line >= size)
        short_lines = np.count_nonzero((lengths > 0) & (lengths <= size))
        yield size, {"samples": [len(starts)], "short_lines": [short_lines]}
        if len(starts):
            hashes = np.zeros(len(starts), np.uint64)
            for offset in range(size):
                hashes = (hashes + word_hashes[starts + offset]) * _MULTIPLIER
            columns = (words.take(starts + offset) for offset in range(size))
            contexts = pc.binary_join_element_wise(*columns, " ")
            yield size, _by_bucket(contexts, (hashes >> 32) % num_buckets)


def _by_bucket(contexts: pa.Array, bucket_ids: np.ndarray) -> dict:
    """Group distinct ``contexts`` by ``bucket``, joined by newlines, which never occur in words."""
    encoded = contexts.dictionary_encode()
    bucket_by_context = np.empty(
        len(encoded.dictionary), np.min_scalar_type(bucket_ids.max())
    )
    bucket_by_context[encoded.indices.to_numpy()] = bucket_ids
    sizes = np.bincount(bucket_by_context)
    buckets = np.flatnonzero(sizes).astype(np.int32)
    offsets = pa.array(np.append(0, sizes[buckets].cumsum()), pa.int32())
    grouped = pa.ListArray.from_arrays(
        offsets, encoded.dictionary.take(bucket_by_context.argsort(kind="stable"))
    )
    return {"bucket": buckets, "contexts": pc.binary_join(grouped, "\n")}
