"""Serialise integer array slices as compressed binary, so one row can hold thousands of values."""

from __future__ import annotations

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Matrix header: dtype, number of rows and number of columns.
_HEADER_FORMAT = "<cBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# The counts header adds the number of escaped columns and the size of the compressed codes.
_COUNTS_HEADER_FORMAT = _HEADER_FORMAT + "II"
_COUNTS_HEADER_BYTES = struct.calcsize(_COUNTS_HEADER_FORMAT)
_ESCAPE_CODE = 255


def pack(matrix: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compress the columns between each pair of consecutive offsets into one byte string."""
    codec = pa.Codec("zstd", 1)
    bounds = offsets.tolist()
    packed = []
    for start, end in zip(bounds, bounds[1:]):
        header = struct.pack(
            _HEADER_FORMAT, matrix.dtype.char.encode(), len(matrix), end - start
        )
        packed.append(
            header + codec.compress(matrix[:, start:end].tobytes(), asbytes=True)
        )
    return pa.array(packed, pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Decode each byte string produced by :func:`pack` into a matrix."""
    codec, matrices = pa.Codec("zstd"), []
    for value in column:
        data = value.as_buffer()
        dtype, n_rows, n_cols = struct.unpack_from(_HEADER_FORMAT, data)
        dtype = np.dtype(dtype.decode())
        decompressed = codec.decompress(
            data[_HEADER_BYTES:], n_rows * n_cols * dtype.itemsize
        )
        matrices.append(np.frombuffer(decompressed, dtype).reshape(n_rows, n_cols))
    return matrices


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))), copy=False)


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like :func:`pack`, but optimised for unsigned counts that are mostly small.

    A column of small counts is encoded as a one-byte code with one digit per count. Other columns
    are escaped and appended in full as byte planes, so their high bytes compress to almost nothing.
    """
    base = _code_base(len(counts))
    codes = np.zeros(counts.shape[1], np.uint8)
    for row in counts:
        codes *= base
        codes += row.astype(np.uint8, copy=False)
    escaped_cols = np.flatnonzero(counts.max(axis=0) >= base)
    codes[escaped_cols] = _ESCAPE_CODE
    byte_planes = (
        counts.take(escaped_cols, axis=1)[:, :, None].view(np.uint8).transpose(2, 0, 1)
    )
    byte_planes = np.ascontiguousarray(byte_planes)
    escape_offsets = escaped_cols.searchsorted(offsets).tolist()
    codec = pa.Codec("zstd", 1)
    dtype_char = counts.dtype.char.encode()
    packed = []
    for (start, end), (escape_start, escape_end) in zip(
        pairwise(offsets.tolist()), pairwise(escape_offsets)
    ):
        code_data = codec.compress(codes[start:end], asbytes=True)
        escape_data = codec.compress(
            byte_planes[:, :, escape_start:escape_end].tobytes(), asbytes=True
        )
        sizes = len(counts), end - start, escape_end - escape_start, len(code_data)
        packed.append(
            struct.pack(_COUNTS_HEADER_FORMAT, dtype_char, *sizes)
            + code_data
            + escape_data
        )
    return pa.array(packed, pa.binary())


def unpack_counts(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Decode each byte string produced by :func:`pack_counts` into a count matrix."""
    codec, matrices = pa.Codec("zstd"), []
    for value in column:
        data = value.as_buffer()
        dtype, n_rows, n_cols, n_escaped, n_code_bytes = struct.unpack_from(
            _COUNTS_HEADER_FORMAT, data
        )
        dtype = np.dtype(dtype.decode())
        base = _code_base(n_rows)
        data = data[_COUNTS_HEADER_BYTES:]
        codes = np.frombuffer(codec.decompress(data[:n_code_bytes], n_cols), np.uint8)
        escape_data = codec.decompress(
            data[n_code_bytes:], dtype.itemsize * n_rows * n_escaped
        )
        byte_planes = np.frombuffer(escape_data, np.uint8).reshape(
            dtype.itemsize, n_rows, n_escaped
        )
        escaped_counts = np.stack(byte_planes, axis=2).view(dtype)[:, :, 0]
        counts = np.empty((n_rows, n_cols), dtype)
        escaped_cols = np.flatnonzero(codes == _ESCAPE_CODE)
        for row in reversed(range(n_rows)):
            quotient = codes // base
            counts[row], codes = codes - quotient * base, quotient
            counts[row][escaped_cols] = escaped_counts[row]
        matrices.append(counts)
    return matrices


def _code_base(n_digits: int) -> int:
    """Return the largest base in which every ``n_digits``-digit code is below ``_ESCAPE_CODE``."""
    return int(_ESCAPE_CODE ** (1 / n_digits))


def pack_sorted(keys: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode and pack sorted uint64 keys; the high bytes compress to almost nothing."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    byte_planes = deltas.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    return pack(np.ascontiguousarray(byte_planes), offsets)


def unpack_sorted(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Decode each byte string produced by :func:`pack_sorted` into an array of keys."""
    return [
        np.stack(byte_planes, axis=1).view("<u8").cumsum()
        for byte_planes in unpack(column)
    ]
