"""Batching utilities and conversions between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexishard.model.network import PAD_ID, Architecture, InvalidModelError, Tensors

# Contexts per forward pass, chosen so that their scores fit in the CPU cache.
CONTEXTS_PER_PASS = 128


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size``; the last batch may be smaller."""
    pending, count = [], 0
    for batch in batches:
        pending.append(batch)
        count += batch.num_rows
        if count >= batch_size:
            merged, cutoff = pa.concat_batches(pending), count - count % batch_size
            yield from (
                merged.slice(start, batch_size)
                for start in range(0, cutoff, batch_size)
            )
            pending = [merged.slice(cutoff)]
            count = count - cutoff
    if count:
        yield pa.concat_batches(pending)


def split_by_value_count(
    batches: Iterable[pa.RecordBatch], column: str, max_values: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the total number of values in a list column.

    Excluding its first row, each output batch holds fewer than ``max_values`` values.
    """
    for batch in batches:
        ends = batch[column].value_lengths().fill_null(0).to_numpy().cumsum()
        bounds = [0, *np.flatnonzero(np.diff(ends // max_values)) + 1, batch.num_rows]
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def to_ids(column: pa.Array, vocab_size: int) -> np.ndarray:
    """Convert token ids to a NumPy array, mapping out-of-vocabulary ids to 0."""
    ids = np.asarray(column, np.int64)
    return np.where((ids >= 0) & (ids < vocab_size), ids, 0)


def to_contexts(column: pa.Array, architecture: Architecture) -> np.ndarray:
    """Convert each list of ids to one context window, truncating or padding on the left."""
    ids = np.append(to_ids(column.flatten(), architecture.vocab_size), PAD_ID)
    lengths = column.value_lengths().to_numpy()
    lags = np.arange(architecture.window_size, 0, -1)
    return ids[np.where(lags <= lengths[:, None], lengths.cumsum()[:, None] - lags, -1)]


def to_samples(column: pa.Array, architecture: Architecture) -> tuple:
    """Return the row index, position, context and target of every full window in each id list."""
    ids = to_ids(column.flatten(), architecture.vocab_size)
    lengths = column.value_lengths().fill_null(0).to_numpy()
    row_idx = np.arange(len(column))
    positions = np.arange(len(ids)) - np.repeat(lengths.cumsum() - lengths, lengths)
    width = architecture.window_size
    target_idx = np.flatnonzero(positions >= width)
    contexts = ids[target_idx[:, None] + np.arange(-width, 0)]
    return (
        np.repeat(row_idx, lengths)[target_idx],
        positions[target_idx] - width,
        contexts,
        ids[target_idx],
    )


def matrices_by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group non-empty lists by length and yield each group's row indices and value matrix."""
    values = np.asarray(column.flatten())
    lengths = column.value_lengths().fill_null(0).to_numpy()
    starts = lengths.cumsum() - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows, None] + np.arange(length)]


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Build a list array from the rows of a matrix, or from flat values split by ``lengths``."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values.ravel())


def iter_distinct_contexts(
    contexts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Deduplicate contexts and yield them in chunks, so the network evaluates each only once.

    Each chunk consists of the indices of its distinct rows, the indices of all rows equal to one
    of them, and an inverse index that maps each of the latter to its distinct row in the chunk.
    """
    order = np.lexsort(contexts.T)
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.diff(contexts[order], axis=0).any(axis=1)
    bounds = [*np.flatnonzero(is_first)[::CONTEXTS_PER_PASS], len(order)]
    for start, end in zip(bounds, bounds[1:]):
        rows = order[start:end]
        first_mask = is_first[start:end]
        yield rows[first_mask], rows, first_mask.cumsum() - 1


def tensors_to_rows(tensors: Tensors) -> dict[str, pa.Array]:
    """Serialize tensors to ``tensor``, ``row_no`` and ``weights`` columns, one row per matrix row."""
    heights = [len(matrix) for matrix in tensors.values()]
    return {
        "tensor": pa.array(np.repeat(list(tensors), heights)),
        "row_no": pa.array(
            np.concatenate([np.arange(height) for height in heights]), pa.int32()
        ),
        "weights": pa.concat_arrays(
            [to_list_array(matrix) for matrix in tensors.values()]
        ),
    }


def rows_to_tensors(table: pa.Table, shapes: dict[str, tuple[int, int]]) -> Tensors:
    """Deserialize the output of :func:`tensors_to_rows`. Rows may be in any order."""
    tensors = {}
    for name, (height, width) in shapes.items():
        rows = table.filter(pc.equal(table["tensor"], name)).sort_by("row_no")
        weights = rows["weights"].combine_chunks()
        has_all_rows = np.array_equal(rows["row_no"], np.arange(height))
        if not has_all_rows or not np.array_equal(
            weights.value_lengths(), np.full(height, width)
        ):
            raise InvalidModelError(
                f"tensor {name!r} does not have {height} rows of width {width}"
            )
        tensors[name] = np.asarray(weights.flatten()).reshape(height, width)
    return tensors


def to_record_batch(
    schema: pa.Schema, columns: Mapping[str, Sequence], **constants: object
) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling other fields with their constant or null."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(
            field.name,
            pa.repeat(pa.scalar(constants.get(field.name), field.type), num_rows),
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
