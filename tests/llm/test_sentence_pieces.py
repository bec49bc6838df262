from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from lexishard.llm import jobs, sentence_pieces, tables
from lexishard.llm.merge_rounds import MergeTable, merge_words
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents_df,
    read_table_rows,
)

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
edge_case_text = (
    st.text(" \u2581\n\r\t\x00abeinrt=.;<s>\xe9\u2047\U0001f9ff") | st.text()
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        tables.resolve_tokenizer_path(tables.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.SentencePieceModel(
        tables.resolve_tokenizer_path(tables.SENTENCEPIECE_MODEL_FILE)
    )


@deterministic_settings
@for_all(st.lists(edge_case_text))
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    id_lists = model.encode(pa.array(texts, pa.string()))
    assert id_lists.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(id_lists).to_pylist() == [
        library.decode(ids) for ids in id_lists.to_pylist()
    ]


@deterministic_settings
@for_all(
    st.lists(
        st.lists(st.integers(0, 400) | st.sampled_from([0, 1, 35, 172, 198, 28705]))
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_decode_skips_null_and_out_of_range_ids(model):
    id_lists = pa.array([None, [None, -1, 272, 32_000, 272]], pa.list_(pa.int64()))
    assert model.decode(id_lists).to_pylist() == ["", "the the"]


def test_encodes_arbitrarily_long_words(model, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    texts = [long_word, "a" * 30_000, " " * 5_000 + "x", "=" * 300, " " * 17]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("max_rounds", [0, 1, 100])
def test_merges_lowest_rank_first_and_breaks_ties_leftmost(max_rounds):
    merge_table = MergeTable([(1, 1, 5, 3), (1, 2, 2, 4), (3, 1, 1, 5)])
    symbols = np.array([1, 1, 2, 1, 1, 1, 1, 1, 2])
    merged, offsets = merge_words(
        symbols, np.array([3, 4, 1, 1]), merge_table, max_rounds
    )
    assert (merged.tolist(), offsets.tolist()) == ([1, 4, 5, 1, 1, 2], [0, 2, 4, 5, 6])


def test_job_matches_sentencepiece(spark, given, library):
    expected = []
    for doc_id, text in read_table_rows(given.folder, "documents", "doc_id", "text"):
        ids = library.encode(text)
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(jobs.sentencepiece_round_trip(spark, given.folder), expected)


@pytest.mark.parametrize(
    "texts", [[], [None, "", "two", "two", "long text " * 400_000]], ids=len
)
def test_handles_edge_case_rows_and_empty_input(spark, model, library, texts):
    documents_df = make_documents_df(spark, texts, [None] * len(texts))
    result_df = sentence_pieces.decode(
        sentence_pieces.encode(documents_df, model), model
    )
    assert_columns_passed_through(result_df, documents_df, "token_ids", "decoded")
    expected = [(text or "", library.encode(text or "")) for text in texts]
    assert_same_rows(result_df.select("decoded", "token_ids"), expected)
