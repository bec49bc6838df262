from __future__ import annotations

import math

import numpy as np
import pytest

from lexishard.llm import jobs
from lexishard.llm.neighbours import build_index, measure_recall, search
from lexishard.llm.small_world import HnswGraph
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import read_table_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def brute_force_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            i: float(np.dot(vectors[query_id], vectors[i]))
            for i in vectors
            if i != query_id
        }
        top_k_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k_ids, 1)]
    return rows


@pytest.mark.parametrize("kind", ["even", "uneven lengths", "a third near copies"])
def test_hnsw_reaches_90_percent_recall_with_small_search_width(kind):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 24))
    queries = rng.normal(size=(100, 24))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 1, (3000, 1))
    if kind == "a third near copies":
        points[::3] = points[0] + 0.01 * points[::3]
    actual = HnswGraph(points, links=16).build(96).search(queries, 64)[:, :10]
    ground_truth = np.argsort(-(queries @ points.T))[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(actual, ground_truth)]) >= 9


def test_job_matches_brute_force_on_small_shards(spark, given):
    vectors = dict(read_table_rows(given.folder, "embeddings", "vec_id", "embedding"))
    expected = brute_force_neighbours(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert_same_rows(jobs.find_nearest_neighbours(spark, given.folder), expected)


def test_persisted_index_serves_multiple_query_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lexishard.llm.neighbours.BLOCK_QUERIES", 150)
    points = np.random.default_rng(1).normal(size=(6000, 32))
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    build_index(vectors_df).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert sorted(
        i for row in index_df.select("ids").collect() for i in row.ids
    ) == list(range(6000))
    assert 0.9 <= measure_recall(index_df, queries_df, k=10, width=32) < 1


def test_handles_edge_case_rows(spark):
    valid_vectors = {i: [1.0, 0.0] for i in range(100)} | {
        100: [2.0, 1.0],
        101: [-1.0, 0.5],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 200),
        (None, [9.0, 9.0]),
        (100, [2.0, 1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (300, [1.0]), (301, [-3.0]), (302, [1.0, 1.0, 1.0])]
    )
    expected = brute_force_neighbours(valid_vectors, valid_vectors, 3) + [
        (300, 1, 301, -3.0),
        (301, 1, 300, -3.0),
    ]
    assert_same_rows(search(build_index(vectors_df), vectors_df, k=3), expected)


def test_handles_empty_input(spark):
    vectors_df = make_vectors_df(spark, [])
    assert search(build_index(vectors_df), vectors_df).collect() == []
