"""Detect n-gram overlap between documents and benchmarks to keep test data out of training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.llm import flat
from lexishard.llm.frames import PortableBroadcast, unique_column_name, stage
from lexishard.llm.words import Words
from lexishard.llm.wu_manber import PatternSet
from lexishard.operators.joins import fits_broadcast
from lexishard.operators.numbering import with_offsets

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_INDEX_TEXT_BYTES = 4 << 20

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MATCHES_TYPE = "struct<n_words: bigint, starts: array<bigint>, ends: array<bigint>, item_ids: array<string>>"


class BenchmarkIndex:
    """Inverted index from distinct word n-grams to the benchmark items that contain them.

    Each n-gram length has its own Wu-Manber tables, so a short item does not reduce the shift
    distance for all patterns.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words.of(items["text"], SEPARATORS, lower=True)
        self._item_ids = items["item_id"].combine_chunks()
        self._spelled = words.to_arrow()
        codes = self._spelled.dictionary_encode().indices.to_numpy()
        first_occurrence = np.unique(codes, return_index=True)[1].astype(np.int32)[
            codes
        ]

        self._groups = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            counts = words.counts[item_indices] - length + 1
            starts = flat.concat_ranges(words.offsets[item_indices], counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(first_occurrence, length)[
                starts
            ]
            order = np.lexsort(ngrams.T)
            ngrams = ngrams[order]
            postings = np.repeat(item_indices, counts)[order]
            group_starts = np.flatnonzero(flat.run_start_mask(*ngrams.T))
            posting_offsets = np.append(group_starts, len(postings))
            self._groups.append(
                (PatternSet(words, ngrams[group_starts]), postings, posting_offsets)
            )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word spans and matched item ids for each text."""
        words = Words.of(texts, SEPARATORS, lower=True)
        word_strings = words.to_arrow()
        n_items = max(len(self._item_ids), 1)
        starts, ends, match_keys = ([np.zeros(0, np.int64)] for _ in range(3))
        for patterns, postings, posting_offsets in self._groups:
            positions, pattern_ids = patterns.search(words, word_strings, self._spelled)
            text_ids = np.searchsorted(words.offsets, positions, "right") - 1
            # Pad each text by one position so that spans from adjacent texts are not merged.
            starts.append(positions + text_ids)
            ends.append(positions + text_ids + patterns.length)
            text_ids, pattern_ids = np.divmod(
                np.unique(text_ids * len(postings) + pattern_ids), len(postings)
            )
            sizes = posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
            item_indices = postings[
                flat.concat_ranges(posting_offsets[pattern_ids], sizes)
            ]
            match_keys.append(np.repeat(text_ids, sizes) * n_items + item_indices)

        text_range = np.arange(len(texts) + 1)
        starts, ends = flat.merge_spans(np.concatenate(starts), np.concatenate(ends))
        span_offsets = np.searchsorted(starts, words.offsets + text_range)
        text_starts = np.repeat(
            (words.offsets + text_range)[:-1], np.diff(span_offsets)
        )
        text_ids, item_indices = np.divmod(
            np.unique(np.concatenate(match_keys)), n_items
        )
        fields = {
            "n_words": pa.array(words.counts),
            "starts": flat.to_list_array(starts - text_starts, span_offsets),
            "ends": flat.to_list_array(ends - text_starts, span_offsets),
            "item_ids": flat.to_list_array(
                self._item_ids.take(item_indices), np.searchsorted(text_ids, text_range)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    output: str = "contamination",
    max_index_text_bytes: int = MAX_INDEX_TEXT_BYTES,
) -> DataFrame:
    """Add ``output``, a struct of ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    benchmark item (``item_id``, ``text``) yields all its n-grams of ``window_words`` words; a
    shorter item is a single n-gram. A document word is a hit if it lies within a matching n-gram.
    A document is contaminated if it has at least one hit and at least ``min_hit_percent`` percent
    of its words are hits. ``item_ids`` lists the ids of the matched items as sorted strings.

    Documents are never shuffled. The benchmark's size is measured, and it is broadcast in chunks of
    about ``max_index_text_bytes``; each additional chunk costs one more pass over a checkpoint.

    Null and empty texts have no words, in either input. Items with a null id produce hits but are
    not listed, and duplicate items count once. Each document row is evaluated independently and in
    full, regardless of its id. An empty benchmark matches nothing, and an empty corpus gives an
    empty result. Other columns pass through; an existing column named ``output`` is replaced.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    matches_col = unique_column_name(documents, "found")
    new_matches_col = unique_column_name(documents, "new")
    first_chunk, *remaining_chunks = _parts(benchmark, max_index_text_bytes)
    df = documents.withColumn(matches_col, _scan(first_chunk, window_words))
    for chunk in remaining_chunks:
        df = stage(df).withColumn(new_matches_col, _scan(chunk, window_words))
        df = df.withColumn(
            matches_col, _merge_matches(F.col(matches_col), F.col(new_matches_col))
        ).drop(new_matches_col)

    n_words = F.col(matches_col)["n_words"]
    n_hit = _span_union_length(F.col(matches_col))
    result = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.col(matches_col)["item_ids"]))
        ).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )
    return df.withColumn(output, result).drop(matches_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the columns unchanged."""
    result_name = unique_column_name(documents, "contamination")
    flagged_df = find_contamination(documents, benchmark, output=result_name, **options)
    return flagged_df.filter(~F.col(result_name)["contaminated"]).drop(result_name)


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks that exceed ``max_bytes`` by at most one item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text") != ""
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    if fits_broadcast(items, item_bytes, max_bytes):
        return [items]
    chunked_df = with_offsets(items.distinct(), ["item_id", "text"], item_bytes)
    chunked_df = stage(
        chunked_df.withColumn("part", F.floor(F.col("offset") / max_bytes))
    )
    chunk_ids = sorted(
        row.part for row in chunked_df.select("part").distinct().collect()
    )
    return [chunked_df.filter(F.col("part") == chunk_id) for chunk_id in chunk_ids]


def _scan(items: DataFrame, window_words: int) -> Column:
    broadcast_index = PortableBroadcast(
        items.sparkSession, BenchmarkIndex(items.toArrow(), window_words)
    )

    @F.arrow_udf(_MATCHES_TYPE)
    def benchmark_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_index.load().scan, flat.iter_text_blocks(batches))

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    return benchmark_hits.asNondeterministic()("text")


def _merge_matches(matches: Column, new_matches: Column) -> Column:
    for field in ("starts", "ends", "item_ids"):
        new_matches = new_matches.withField(
            field, F.sort_array(F.concat(matches[field], new_matches[field]))
        )
    return new_matches


def _span_union_length(matches: Column) -> Column:
    """Return the total length of a union of spans, given separately sorted starts and ends."""
    previous_ends = F.slice(
        F.array_prepend(matches["ends"], 0), 1, F.size(matches["ends"])
    )
    clipped_starts = F.zip_with(
        matches["starts"], previous_ends, lambda a, b: F.greatest(a, b)
    )
    lengths = F.zip_with(
        clipped_starts, matches["ends"], lambda start, end: end - start
    )
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
