from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexishard.llm import jobs, sequence_files, tables, word_cache
from lexishard.llm.sequence_files import SequenceFile, SequenceWriter
from lexishard.llm.token_output import (
    read_manifest,
    read_token_documents,
    write_token_dataset,
)
from lexishard.llm.word_cache import CachingTokenizer
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df, read_table_rows

FRAGMENTS = [
    *" \n\t\x0b\x1c\xa0\x00.,!'#1sAe\xc9\u0130\u03a3\u0301\u4e2d",
    "<|endoftext|>",
]
edge_case_text = st.lists(st.sampled_from([*FRAGMENTS, "<|ENDOFTEXT|>", "</w>"])).map(
    "".join
)


def word_tokenizer_path():
    return tables.resolve_tokenizer_path(tables.WORD_TOKENIZER_FILE)


@pytest.fixture(
    scope="module", params=[tables.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def both_tokenizers(request):
    hf_tokenizer = Tokenizer.from_file(tables.resolve_tokenizer_path(request.param))
    return hf_tokenizer, CachingTokenizer(hf_tokenizer.to_str())


def assert_same_ids(hf_tokenizer, caching_tokenizer, texts):
    ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@for_all(st.lists(st.none() | edge_case_text | st.text(), min_size=1))
def test_caching_tokenizer_matches_hf_tokenizer(both_tokenizers, texts):
    assert_same_ids(*both_tokenizers, texts)


def test_full_cache_does_not_change_token_ids(both_tokenizers, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 200)
    for i in range(20):
        assert_same_ids(*both_tokenizers, [f"The word{i}, and {'x' * i} again."])


def test_sequence_reads_are_zero_copy(tmp_path, monkeypatch):
    monkeypatch.setattr(sequence_files, "TOKENS_PER_BATCH", 8)
    writer = SequenceWriter(f"file://{tmp_path}/a b/ids.arrow", 4, "uint16")
    writer.add(pa.array([7, None]), np.arange(1, 21), np.array([0, 19, 20]))
    writer.add(pa.array([9]), np.arange(21, 23), np.array([0, 2]))
    writer.close()
    file = SequenceFile(f"{tmp_path}/a b/ids.arrow")
    (ids, mask), allocated_bytes = file[5], pa.total_allocated_bytes()
    assert (len(file), ids.tolist(), mask.to_pylist()) == (
        6,
        [21, 22, 0, 0],
        [1, 1, 0, 0],
    )
    sequences = [ids for ids, _ in file]
    assert np.concatenate(sequences).tolist() == [*range(1, 23), 0, 0]
    assert pa.total_allocated_bytes() == allocated_bytes and not ids.flags.owndata
    doc_lengths = [
        pair
        for doc_ids, _, offsets in file.documents()
        for pair in zip(doc_ids.to_pylist(), np.diff(offsets))
    ]
    assert doc_lengths == [(7, 19), (None, 1), (9, 2)]


def test_job_matches_hf_tokenizer(spark, given):
    hf_tokenizer = Tokenizer.from_file(word_tokenizer_path())
    start = 0
    expected = []
    for doc_id, text in read_table_rows(given.folder, "documents", "doc_id", "text"):
        ids = np.array(
            [*hf_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(jobs.build_token_dataset(spark, given.folder), expected)


def test_edge_case_rows_round_trip_in_order_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = [(-5, "# holds id 2 #x"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    rows += [(4, "so long " * 300_000), (2**40, "large id"), (None, "no id")]
    documents_df = make_documents_df(
        spark, [text for _, text in rows], [i for i, _ in rows]
    )
    output_dir = str(tmp_path)
    hf_tokenizer = Tokenizer.from_file(word_tokenizer_path())
    write_token_dataset(
        documents_df, output_dir, word_tokenizer_path(), 70_000, 16, tokens_per_file=1
    )
    Path(output_dir, "data", "left-by-a-lost-task.arrow").write_text("half a file")

    actual = sorted(
        read_token_documents(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [[*hf_tokenizer.encode(text or "").ids, 70_000] for _, text in rows]
    assert [
        np.frombuffer(row.token_bytes, "<u4").tolist() for row in actual
    ] == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]
    for entry in read_manifest(spark, output_dir).collect():
        assert len(SequenceFile(f"{output_dir}/{entry.file}")) == entry.n_sequences
    with pytest.raises(FileExistsError):
        write_token_dataset(documents_df, output_dir, word_tokenizer_path(), 2)


def test_handles_empty_input(spark, tmp_path):
    write_token_dataset(
        make_documents_df(spark, []), str(tmp_path), word_tokenizer_path(), 2
    )
    assert read_token_documents(spark, str(tmp_path)).collect() == []
