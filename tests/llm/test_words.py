from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from lexishard.llm import flat
from lexishard.llm.words import Words

deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@deterministic_settings
@for_all(st.lists(st.none() | st.text(" \t\n\x0b\x00aA\xe9\xa0", max_size=40)))
def test_splits_on_ascii_whitespace_and_hashes_without_collisions(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], lower=True)
    expected = [(text or "").encode().lower().split() for text in texts]
    actual = words.to_arrow().to_pylist()
    assert actual == [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_hashes_long_words_without_truncation():
    prefix = "x" * 10_000
    hashes = Words.of(pa.array([f"{prefix}a {prefix}b {prefix}a"])).hashes()
    assert hashes[0] == hashes[2] != hashes[1]


def test_merges_adjacent_and_overlapping_spans():
    starts, ends = flat.merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_oversized_row_gets_its_own_slice():
    slices = flat.slice_by_size(np.array([2, 2, 9, 0, 4, 1]), 4)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
