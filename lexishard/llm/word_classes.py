"""Hashes words to 64-bit tokens, so a language model can count them without a vocabulary.

Each word maps to one token: a hash of the word, with its word shape in the low bits. The shape
encodes the character classes of the first, last and inner bytes, whether the word is very long and
whether it is part of a repeated phrase. This lets the model estimate the likelihood of unseen
words, since all-caps, repetitive or symbol-heavy words are rare in high-quality text.

A word or phrase repeated consecutively gets different tokens in each repetition. N-grams are too
short to detect repetition, so a repeated phrase of common words would otherwise score as highly
probable text.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from lexishard.llm import flat
from lexishard.llm.words import Words

LONG_WORD_BYTES = 30

_SMALL, _CAPITAL, _DIGIT, _SYMBOL = range(4)
_TRAILING_PUNCTUATION = (".", ",", "!?", ":;")
_SHAPE_DIMS = (4, 4 + len(_TRAILING_PUNCTUATION), 8, 2, 2)

START, END = 1, 2
N_WORD_SHAPES = int(np.prod(_SHAPE_DIMS))


def _build_byte_classes(*groups: str) -> np.ndarray:
    """Map each byte to the index of the last group containing it. Non-ASCII counts as lowercase."""
    classes = np.where(np.arange(256) < 128, _SYMBOL, _SMALL).astype(np.uint8)
    for class_id, group in enumerate(groups):
        classes[list(group.encode())] = class_id
    return classes


_ALPHANUMERIC = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_FIRST_BYTE_CLASSES = _build_byte_classes(*_ALPHANUMERIC)
_LAST_BYTE_CLASSES = _build_byte_classes(*_ALPHANUMERIC, "", *_TRAILING_PUNCTUATION)
_INNER_FLAGS = (1 << _FIRST_BYTE_CLASSES >> 1).tobytes()


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated tokens and per-text offsets. The shape is ``token % N_WORD_SHAPES``."""
    words = Words.of(texts)
    hashes = words.hashes()
    repeat_counts = _count_phrase_repeats(hashes, words.counts)

    first_pos, lengths = words.starts, words.lengths
    last_pos = first_pos + lengths - 1
    flags = np.frombuffer(words.data.tobytes().translate(_INNER_FLAGS), np.uint8)
    inner_flags = np.bitwise_or.reduceat(
        flags, np.stack([first_pos + 1, last_pos], axis=1).ravel()
    )[::2]
    features = (
        _FIRST_BYTE_CLASSES[words.data[first_pos]],
        _LAST_BYTE_CLASSES[words.data[last_pos]],
        inner_flags * (lengths > 2),
        lengths > LONG_WORD_BYTES,
        repeat_counts > 0,
    )
    tokens = (hashes + flat.mix64(repeat_counts.view(np.uint64))).view(np.int64)
    return (
        tokens // N_WORD_SHAPES * N_WORD_SHAPES
        + np.ravel_multi_index(features, _SHAPE_DIMS),
        words.offsets,
    )


def _count_phrase_repeats(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """For each word, count the consecutive repetitions, within its text, of the phrase it ends.

    In a repeated phrase, successive words are the same distance from their previous occurrence.
    Trigrams are tracked too, to handle phrases that contain the same word twice.
    """
    unigrams = flat.mix64(
        hashes + flat.lengths_to_segment_ids(word_counts).view(np.uint64)
    )
    trigrams = unigrams.copy()
    for _ in range(2):
        trigrams[1:] = flat.mix64(trigrams[:-1]) + unigrams[1:]
    positions = np.arange(len(hashes))
    repeat_counts = np.zeros(len(hashes), np.int64)
    for keys in (unigrams, trigrams):
        order = flat.argsort_hashes(keys)
        distances = np.empty_like(positions)
        distances[order] = np.diff(order, prepend=0) * ~flat.run_start_mask(keys[order])
        run_lengths = (
            positions
            + 1
            - np.maximum.accumulate(positions * flat.run_start_mask(distances))
        )
        repeated = np.flatnonzero((distances > 0) & (run_lengths >= distances))
        repeat_counts[repeated] = np.maximum(
            repeat_counts[repeated], run_lengths[repeated] // distances[repeated]
        )
    return repeat_counts
