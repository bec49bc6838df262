"""Read and write fixed-length token sequences in the Arrow IPC file format.

The format is an Arrow stream followed by an index of its record batches. Files are uncompressed and
all batches except the last have the same size, so a trainer can memory-map a file and access any
sequence without reading or copying the others. Each row is one sequence:

- ``input_ids``: a fixed-size list of token ids. Documents are concatenated and may span sequences.
- ``attention_mask``: a fixed-size list of booleans, false only for padding at the end of the file.
- ``doc_ids`` and ``doc_starts``: the documents that start in this sequence, and their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from lexishard.llm import flat

TOKENS_PER_BATCH = 1 << 19
PAD_ID = 0


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local, HDFS, S3 or GCS path to an Arrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class SequenceWriter:
    """Packs documents into sequences in a new file, buffering less than one batch."""

    def __init__(self, path: str, sequence_length: int, id_type: str) -> None:
        self.n_tokens = 0
        self._length = sequence_length
        self._batch_tokens = (
            max(TOKENS_PER_BATCH // sequence_length, 1) * sequence_length
        )
        self._ids = np.zeros(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_starts = np.zeros(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.type_for_alias(id_type), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        self._stream = filesystem.open_output_stream(fs_path)
        self._writer = pa.ipc.new_file(self._stream, self._schema)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, each of which must have at least one token."""
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_starts = np.append(self._doc_starts, offsets[:-1] + len(self._ids))
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))
        self.n_tokens += len(ids)
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def close(self) -> None:
        """Flush the buffer, padding the last sequence, and write the batch index."""
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()
        self._stream.close()

    def _write(self, n_tokens: int) -> None:
        padded = np.pad(
            self._ids[:n_tokens], (0, -n_tokens % self._length), constant_values=PAD_ID
        )
        doc_offsets = np.searchsorted(
            self._doc_starts, np.arange(0, len(padded) + 1, self._length)
        )
        n_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < n_tokens, self._length
            ),
            flat.to_list_array(self._doc_ids[:n_docs], doc_offsets),
            flat.to_list_array(
                (self._doc_starts[:n_docs] % self._length).astype(np.int32), doc_offsets
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_docs:]
        self._doc_starts = self._doc_starts[n_docs:] - n_tokens


class SequenceFile:
    """Random-access reader for a sequence file. Reads are zero-copy on a local filesystem."""

    def __init__(self, path: str) -> None:
        filesystem, fs_path = _resolve_filesystem(path)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(fs_path))
        n_full_batches = self._reader.num_record_batches - 1
        self._batch_rows = self._reader.get_batch(0).num_rows
        self._rows = (
            n_full_batches * self._batch_rows
            + self._reader.get_batch(n_full_batches).num_rows
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return read-only views of one sequence's token ids and attention mask."""
        if not 0 <= number < self._rows:
            raise IndexError(number)
        batch_index, row = divmod(number, self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the documents in order, in blocks that :meth:`SequenceWriter.add` accepts."""
        doc_ids = pa.array([], pa.int64())
        starts = np.zeros(0, np.int64)
        ids = np.zeros(0, np.int32)
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            rows = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
            row_offsets = len(ids) + rows * batch["input_ids"].type.list_size
            starts = np.append(
                starts, row_offsets + batch["doc_starts"].flatten().to_numpy()
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.append(ids, unpadded_ids.to_numpy().astype(np.int32))
            # Carry over the last document, as it may continue in the next batch.
            yield doc_ids[:-1], ids[: starts[-1]], starts
            doc_ids, starts, ids = doc_ids[-1:], starts[:1], ids[starts[-1] :]
        yield doc_ids, ids, np.append(starts, len(ids))
