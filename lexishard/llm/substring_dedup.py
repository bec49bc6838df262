"""Exact substring deduplication: removes long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would not fit in one task, so suffixes are partitioned into
shards such that identical windows of the minimum length are always co-located:

1. Each window is assigned a content-defined anchor. A window whose anchor occurs nowhere else is
   unique and does not need to be indexed.
2. Each remaining anchor is assigned a route (a partition key) based on its first occurrence. The
   windows of a duplicated passage therefore share a route and are shuffled as one piece of text.
3. Identical pieces are counted and deduplicated. Whole routes are packed into shards, in which
   :mod:`lexishard.llm.burrows_wheeler` finds the repeats.
4. A route that is too large for one shard is salted across several. Each of those shards emits one
   copy of each of its windows, and all steps are rerun on them with longer anchors. The final pass
   uses the whole window as the anchor, so even heavily skewed groups are eventually split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.llm import flat
from lexishard.llm.anchors import CHUNK_WINDOWS, compute_anchor_runs
from lexishard.llm.burrows_wheeler import find_repeats
from lexishard.llm.frames import (
    KEY_TYPE,
    join_lookup,
    content_key,
    document_key,
    unique_column_name,
    stage,
    task_count_for_size,
)

MIN_LENGTH = 400
MAX_ROUTE_BYTES = 1 << 20
SHARD_BYTES = 1 << 19
TASK_BYTES = 8 << 20
MAX_BROADCAST_ROUTES = 1 << 20

# (limit, bits): anchors with fewer than `limit` occurrences share a route per 2^bits-byte chunk.
_CHUNKING_LEVELS = ((32, 14), (512, 10))

_RUNS_SCHEMA = (
    f"key {KEY_TYPE}, anchor bigint, start bigint, n_windows bigint, sightings bigint"
)
_PIECES_SCHEMA = f"key {KEY_TYPE}, origin bigint, route bigint, data binary"
_SPANS_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint, unsettled binary"
_RESULT_TYPE = (
    "struct<n_bytes: bigint, n_removed: bigint, "
    "spans: array<struct<start: bigint, end: bigint>>, kept: binary>"
)


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    output_col: str = "deduplicated",
    max_route_bytes: int = MAX_ROUTE_BYTES,
) -> DataFrame:
    """Add ``output_col``, a struct of ``n_bytes``, ``n_removed``, ``spans`` and ``kept``.

    A UTF-8 byte is removed if it is part of a ``min_length``-byte substring that also occurs at
    another position in any document. All occurrences are removed, including overlapping ones.
    Substrings are matched against the original input and never cross document boundaries.
    ``spans`` holds the maximal removed runs as half-open byte ranges. ``kept`` holds the remaining
    bytes; a span boundary may split a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_length`` is left unchanged. The
    result depends only on the text, so ids may be null or non-unique, and duplicate rows count as
    repeats. Empty input produces empty output. Other columns are passed through; an existing
    ``output_col`` is overwritten.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    text_bytes = F.col("text").cast("binary")
    texts = documents.select(
        document_key("text").alias("key"), text_bytes.alias("data")
    )
    anchor_lengths = sorted(
        {max(min_length // 3, 1), min_length - min_length // 16, min_length}
    )
    spans = _RepeatFinder(min_length, max_route_bytes).spans(
        texts.filter(F.length("data") >= min_length), anchor_lengths
    )
    spans_by_text = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("value")
    )

    @F.arrow_udf(_RESULT_TYPE)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for contents, span_lists in batches:
            for rows in flat.slice_by_size(
                flat.byte_lengths(contents), flat.BLOCK_BYTES
            ):
                yield _remove_spans(contents[rows], span_lists[rows])

    spans_col = unique_column_name(documents, "spans")
    with_spans = join_lookup(
        documents, document_key("text"), stage(spans_by_text), spans_col
    )
    return with_spans.withColumn(
        output_col, remove_spans_udf(text_bytes, spans_col)
    ).drop(spans_col)


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    max_route_bytes: int

    def spans(self, texts: DataFrame, anchor_lengths: list[int]) -> DataFrame:
        """Return possibly overlapping byte ranges covering the repeats in ``texts`` (key, data)."""
        anchor_length, *remaining_lengths = anchor_lengths
        pieces = stage(
            self._pieces(texts, anchor_length).withColumn(
                "piece", content_key(F.col("data"))
            )
        )
        distinct_pieces = stage(
            pieces.groupBy(F.col("piece").alias("key"), "route", "data").count()
        )
        route_sizes = stage(
            distinct_pieces.groupBy("route").agg(F.sum(F.length("data")).alias("bytes"))
        )
        is_skewed = F.col("bytes") > self.max_route_bytes
        n_bytes, n_skewed = route_sizes.agg(
            F.zeroifnull(F.sum("bytes")), F.count_if(is_skewed)
        ).first()

        shards = distinct_pieces.withColumn("split", F.lit(False))
        if needs_next_pass := bool(remaining_lengths and n_skewed):
            skewed_routes = route_sizes.filter(is_skewed)
            skewed_routes = (
                F.broadcast(skewed_routes)
                if n_skewed <= MAX_BROADCAST_ROUTES
                else skewed_routes
            )
            salt = F.pmod("key.low", F.ceil(2 * F.col("bytes") / self.max_route_bytes))
            shards = distinct_pieces.join(skewed_routes, "route", "left").withColumns(
                {"split": salt.isNotNull(), "route": F.xxhash64("route", salt)}
            )
        shard_spans = stage(
            shards.repartition(
                task_count_for_size(texts.sparkSession, n_bytes, TASK_BYTES), "route"
            )
            .sortWithinPartitions("route")
            .mapInArrow(self._index, _SPANS_SCHEMA)
        )
        spans = shard_spans.filter(F.col("unsettled").isNull()).drop("unsettled")
        if needs_next_pass:
            salted_key = F.col("key").withField("low", F.xxhash64("key.low", "start"))
            unresolved = shard_spans.filter(F.col("unsettled").isNotNull()).withColumn(
                "piece", salted_key
            )
            next_spans = self.spans(
                unresolved.select("piece", "unsettled").toDF("key", "data"),
                remaining_lengths,
            )
            spans = spans.union(
                _map_spans_to_documents(
                    next_spans, unresolved.withColumnRenamed("start", "origin")
                )
            )
        return _map_spans_to_documents(spans, pieces)

    def _pieces(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in flat.iter_row_blocks(batches, "data"):
                runs = compute_anchor_runs(
                    *flat.unpack(block["data"]), self.window, anchor_length
                )
                yield pa.record_batch(
                    {"key": block["key"].take(runs.pop("text")), **runs}
                )

        runs = stage(texts.mapInArrow(find_runs, _RUNS_SCHEMA))
        candidate_runs = (
            runs.join(stage(_assign_routes(runs)), "anchor")
            .groupBy("key")
            .agg(
                F.sort_array(
                    F.collect_set(F.struct("start", "n_windows", "route"))
                ).alias("runs")
            )
        )
        return texts.join(stage(candidate_runs), "key").mapInArrow(
            self._cut_pieces, _PIECES_SCHEMA
        )

    def _cut_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge adjacent same-route runs into pieces of bounded length and extract their bytes."""
        for block in flat.iter_row_blocks(batches, "data"):
            data, offsets = flat.unpack(block["data"])
            text_ids, starts, n_windows, routes = _explode_structs(block["runs"])
            is_piece_start = flat.run_start_mask(
                text_ids, routes, starts // CHUNK_WINDOWS
            )
            is_piece_start[1:] |= starts[1:] != (starts + n_windows)[:-1]
            lengths = (
                np.add.reduceat(n_windows, np.flatnonzero(is_piece_start))
                + self.window
                - 1
            )
            text_ids = text_ids[is_piece_start]
            starts = starts[is_piece_start]
            routes = routes[is_piece_start]
            for chunk in flat.slice_by_size(lengths, flat.BLOCK_BYTES):
                contents = _gather_byte_ranges(
                    data, offsets[text_ids[chunk]] + starts[chunk], lengths[chunk]
                )
                columns = [
                    block["key"].take(text_ids[chunk]),
                    starts[chunk],
                    routes[chunk],
                    contents,
                ]
                yield pa.record_batch(columns, ["key", "origin", "route", "data"])

    def _index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each piece's repeated spans, plus unresolved spans and bytes for the next pass."""
        for shard in _pack_shards(batches):
            data, offsets = flat.unpack(shard["data"])
            keys = shard["key"].combine_chunks()
            byte_to_piece = flat.lengths_to_segment_ids(np.diff(offsets))
            repeats, first_occurrences = find_repeats(data, offsets, self.window)

            is_duplicate = shard["count"].to_numpy() > 1
            n_windows = np.diff(offsets) - self.window + 1
            duplicate_windows = flat.concat_ranges(
                offsets[:-1][is_duplicate], n_windows[is_duplicate]
            )
            piece_ids, starts, ends = self._runs(
                np.append(repeats, duplicate_windows), byte_to_piece, offsets
            )
            columns = [
                keys.take(piece_ids),
                starts,
                ends,
                pa.nulls(len(piece_ids), pa.binary()),
            ]
            yield pa.record_batch(columns, ["key", "start", "end", "unsettled"])

            first_occurrences = first_occurrences[
                shard["split"].to_numpy()[byte_to_piece[first_occurrences]]
            ]
            piece_ids, starts, ends = self._runs(
                first_occurrences, byte_to_piece, offsets
            )
            contents = _gather_byte_ranges(
                data, offsets[piece_ids] + starts, ends - starts
            )
            columns = [keys.take(piece_ids), starts, ends, contents]
            yield pa.record_batch(columns, ["key", "start", "end", "unsettled"])

    def _runs(
        self, positions: np.ndarray, byte_to_piece: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Return the piece index and byte range of each run of consecutive windows."""
        starts = positions - offsets[byte_to_piece[positions]]
        piece_ids, starts, ends = _merge_spans_per_text(
            offsets, byte_to_piece[positions], starts, starts + 1
        )
        return piece_ids, starts, ends + self.window - 1


def _map_spans_to_documents(spans: DataFrame, pieces: DataFrame) -> DataFrame:
    """Map spans from each ``piece`` to the texts that contain it, offset by its ``origin``."""
    spans = spans.withColumnRenamed("key", "piece")
    bounds = [
        (F.col("origin") + F.col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return (
        pieces.select("key", "piece", "origin")
        .join(spans, "piece")
        .select("key", *bounds)
    )


def _assign_routes(runs: DataFrame) -> DataFrame:
    """Assign a ``route`` to each repeated ``anchor``. Frequent anchors get a dedicated route."""
    position = F.shiftleft(F.shiftright(F.xxhash64("key"), 16), 15) + F.col("start")
    anchors = runs.groupBy("anchor").agg(
        F.sum("sightings").alias("n"), F.min(position).alias("place")
    )
    route = F.col("anchor")
    for limit, bits in reversed(_CHUNKING_LEVELS):
        chunk_hash = F.xxhash64(F.lit(bits), F.shiftright("place", bits))
        route = F.when(F.col("n") < limit, chunk_hash).otherwise(route)
    return anchors.filter(F.col("n") > 1).select("anchor", route.alias("route"))


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Pack pieces, already sorted by route, into shards without splitting a route."""
    buffered, buffered_bytes, last_route = [], 0, None
    for batch in batches:
        routes = batch["route"].to_numpy()
        offsets = flat.unpack(batch["data"])[1]
        start = 0
        for route_start in np.flatnonzero(
            flat.run_start_mask(routes) & (routes != last_route)
        ).tolist():
            if buffered_bytes + offsets[route_start] - offsets[start] >= SHARD_BYTES:
                yield pa.Table.from_batches([*buffered, batch[start:route_start]])
                buffered = []
                buffered_bytes = 0
                start = route_start
        buffered.append(batch[start:])
        buffered_bytes = buffered_bytes + offsets[-1] - offsets[start]
        last_route = routes[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    return flat.pack(
        data[flat.concat_ranges(starts, lengths)], flat.lengths_to_offsets(lengths)
    ).cast(pa.binary())


def _explode_structs(lists: pa.ListArray) -> list[np.ndarray]:
    """Explode a list-of-struct column into parent row indices followed by one array per field."""
    row_ids = flat.lengths_to_segment_ids(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return [row_ids, *(field.to_numpy() for field in lists.flatten().flatten())]


def _merge_spans_per_text(
    offsets: np.ndarray, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the spans within each text. A one-byte gap prevents merging across texts."""
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = flat.merge_spans(
        padded_offsets[text_ids] + starts, padded_offsets[text_ids] + ends
    )
    text_ids = np.searchsorted(padded_offsets, starts, "right") - 1
    return text_ids, starts - padded_offsets[text_ids], ends - padded_offsets[text_ids]


def _remove_spans(contents: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
    data, offsets = flat.unpack(contents)
    text_ids, starts, ends = _merge_spans_per_text(
        offsets, *_explode_structs(span_lists)
    )
    span_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
    cumulative_removed = flat.lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = np.delete(
        data, flat.concat_ranges(offsets[text_ids] + starts, ends - starts)
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    fields = {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "spans": flat.to_list_array(spans, span_offsets),
        "kept": flat.pack(kept_bytes, offsets - cumulative_removed).cast(pa.binary()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
