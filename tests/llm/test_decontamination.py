from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from lexishard.llm import jobs
from lexishard.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from lexishard.llm.words import Words
from tests.helpers import assert_same_rows, make_df
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents_df,
    random_words,
    run_duckdb_query,
)

short_text_strategy = st.lists(
    st.sampled_from(["a", "B", "b,", "\xe9"]), max_size=25
).map(" ".join)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def build_index(items, width):
    ids = pa.array(map(str, range(len(items))), pa.string())
    return BenchmarkIndex(
        pa.table({"item_id": ids, "text": pa.array(items, pa.string())}), width
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@for_all(
    st.lists(short_text_strategy, min_size=1),
    st.lists(short_text_strategy, max_size=4),
    st.integers(1, 8),
)
def test_index_scan_matches_reference(texts, items, width):
    texts = texts * 4
    for text, result in zip(
        texts, build_index(items, width).scan(pa.array(texts)).to_pylist()
    ):
        n_hit = sum(result["ends"]) - sum(result["starts"])
        expected = by_hand.contamination(text, enumerate(items), width)
        assert (result["n_words"], n_hit, result["item_ids"]) == expected


def test_index_scan_skips_hashing_most_words(monkeypatch):
    index = build_index([" ".join(random_words(0, 40))], 13)
    hashed = []
    original = Words.hashes
    monkeypatch.setattr(
        Words, "hashes", lambda self, idx: hashed.extend(idx) or original(self, idx)
    )
    index.scan(pa.array([" ".join(random_words(1, 10_000))]))
    assert 0 < len(hashed) < 4_000


@pytest.mark.parametrize("max_index_text_bytes", [1 << 20, 150])
def test_edge_cases_with_single_or_partitioned_index(spark, max_index_text_bytes):
    passage = random_words(0, 30)
    items = [(10, passage[:20]), (9, passage[5:]), (9, passage[5:]), (None, ["lone"])]
    items = [(item_id, " ".join(words)) for item_id, words in items]
    items += [(2, "Two, words"), (3, None), (4, "?!")]
    texts = [None, "", "two", "words", "TWO_words", "TWO_words", "-".join(passage)]
    texts += [" ".join(passage[:12]), "lone" + " x" * 19, "lone" + " x" * 20]
    texts += [" ".join(random_words(1, 200_000) + passage)]
    documents = make_documents_df(spark, texts, [None] * len(texts))
    benchmark = make_benchmark_df(spark, items)
    result = find_contamination(
        documents, benchmark, max_index_text_bytes=max_index_text_bytes
    )
    assert_columns_passed_through(result, documents, "contamination")
    expected = []
    for text in texts:
        n_words, n_hit, item_ids = by_hand.contamination(text, items)
        expected.append((text, n_words, n_hit, item_ids, 0 < n_words <= 20 * n_hit))
    assert_same_rows(result.select("text", "contamination.*"), expected)
    clean_df = drop_contaminated(documents, benchmark).select("text")
    assert_same_rows(clean_df, [row[:1] for row in expected if not row[-1]])


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a")]), (["a"], [])])
def test_handles_empty_documents_or_benchmark(spark, texts, items):
    clean_df = drop_contaminated(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert [row.text for row in clean_df.collect()] == texts


def test_job_matches_reference_sql(spark, medium):
    expected = run_duckdb_query(medium.folder, jobs.CONTAMINATION_SQL)
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.contamination(spark, medium.folder), expected)
