"""Vectorized word splitting and hashing for a block of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lexishard.llm import flat

WHITE_SPACE = b" \t\n\v\f\r"

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, stored as byte ranges of a shared buffer.

    Word ``i`` is the ``lengths[i]`` bytes of ``data`` starting at ``starts[i]``. Text ``t``
    contains the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> Words:
        """Split texts on runs of ASCII ``separators``.

        ``lower`` lowercases A-Z only. Null texts produce no words.
        """
        data, text_offsets = flat.unpack(texts)
        delimiter = separators[:1]
        view = memoryview(data)
        bounds = text_offsets.tolist()
        parts = [view[start:end] for start, end in zip(bounds, bounds[1:])]
        joined = delimiter.join([b"", *parts, delimiter * _CHUNK_BYTES])
        if lower:
            joined = joined.lower()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(joined.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        lengths = boundaries[1::2] - boundaries[0::2]
        return cls(np.frombuffer(joined, np.uint8), in_word, starts, lengths, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        return flat.pack(self.data[self.in_word], flat.lengths_to_offsets(self.lengths))

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return 64-bit hashes of the words at ``indices``, reading eight bytes at a time."""
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        hashes = flat.mix64(
            chunks[starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
        )
        hashes += lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_tail_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
        chunk_offsets = _CHUNK_BYTES * flat.concat_ranges(1, n_tail_chunks)
        chunk_lengths = np.minimum(
            np.repeat(lengths[long_words], n_tail_chunks) - chunk_offsets, _CHUNK_BYTES
        )
        tail = (
            chunks[np.repeat(starts[long_words], n_tail_chunks) + chunk_offsets]
            & _CHUNK_MASKS[chunk_lengths]
        )
        tail = flat.mix64(flat.mix64(tail) + chunk_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            tail, flat.lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return flat.mix64(hashes)
