"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so neither duplicates nor clusters
cause skew. The index is a table with one row of flat arrays per shard, which can be stored as
Parquet and searched later. Each block of queries searches every shard, and the results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexishard.cluster import get_shuffle_partitions
from lexishard.llm import flat
from lexishard.llm.frames import stage
from lexishard.llm.small_world import BATCH_SIZE, HnswGraph

NUM_NEIGHBOURS = 20
VECTORS_PER_SHARD = 16_384
MIN_SHARDS = 4
BLOCK_QUERIES = 8_192
LINKS_PER_NODE = 16
EF_CONSTRUCTION = 96
EF_SEARCH = 192

_RESULT_FIELDS = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}


def build_index(
    vectors: DataFrame,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    links: int = LINKS_PER_NODE,
    width: int = EF_CONSTRUCTION,
) -> DataFrame:
    """Build an index from the valid ``vec_id`` and ``embedding`` rows; other columns are ignored.

    A row is dropped if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the minimum vector. Identical vectors
    within a shard share one node with several ids. An empty input produces an empty index.
    """
    if links < 2 or width < links or vectors_per_shard < 1:
        raise ValueError(
            "links must be 2 or more, width no less, and shard_vectors positive"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = max(math.ceil(valid_vectors.count() / vectors_per_shard), MIN_SHARDS)

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        points, row_to_node = np.unique(
            _to_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(len(points)).permutation(len(points))
        points = points[permutation]
        row_to_node = np.argsort(permutation)[row_to_node.ravel()]
        arrays = {
            "points": points.ravel(),
            "neighbours": HnswGraph(points, links).build(width).neighbours,
            "ids": rows["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
            "id_offsets": flat.lengths_to_offsets(np.bincount(row_to_node)),
        }
        columns = {
            name: flat.to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
        return pa.table(
            {"dims": rows["dims"][:1], "shard": rows["shard"][:1], **columns}
        )

    schema = (
        f"dims int, shard int, points {valid_vectors.schema['embedding'].dataType.simpleString()}, "
        "neighbours array<int>, ids array<bigint>, id_offsets array<bigint>"
    )
    shards = valid_vectors.withColumn(
        "shard", _hash_partition_id(n_shards)
    ).repartitionById(n_shards, "shard")
    graphs = shards.groupBy("dims", "shard").applyInArrow(build_shard, schema)
    return stage(graphs.withColumn("links", F.lit(links)))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    width: int | None = EF_SEARCH,
) -> DataFrame:
    """Return the top ``k`` neighbours of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are filtered and deduplicated as in :func:`build_index`. Each query is compared with
    vectors of the same dimension, excluding the one with its own id. ``score`` is the inner product
    of the original vectors in double precision; ranks start at 1, and ties go to the smaller id. A
    larger ``width`` improves recall, and None runs an exact brute-force search instead.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index.sparkSession
    valid_queries = _filter_valid_vectors(queries)
    n_blocks = max(math.ceil(valid_queries.count() / BLOCK_QUERIES), 1)
    n_shards = index.agg(F.zeroifnull(F.max("shard"))).first()[0] + 1
    n_tasks = min(n_shards * n_blocks, max(n_shards, get_shuffle_partitions(spark)))

    def replicate_and_group(df: DataFrame, replica_col: str, n_replicas: int):
        pair_id = F.col("block").cast("bigint") * n_shards + F.col("shard")
        return (
            df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .withColumn("meeting", pair_id)
            .repartition(2 * n_tasks, "dims", "meeting")
            .groupBy("dims", "meeting")
        )

    blocks = replicate_and_group(
        valid_queries.withColumn("block", _hash_partition_id(n_blocks)),
        "shard",
        n_shards,
    )
    candidates = blocks.cogroup(
        replicate_and_group(index, "block", n_blocks)
    ).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, width),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    width: int = EF_SEARCH,
) -> float:
    """Return recall@k of :func:`search` against exact search, or 1 if there are no neighbours."""
    approximate = search(index, queries, k, width).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    ground_truth = search(index, queries, k, None).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    hits, total = ground_truth.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_rows = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return stage(by_id.agg(F.min("embedding").alias("embedding"))).withColumn(
        "dims", F.size("embedding")
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return embeddings.combine_chunks().flatten().to_numpy().reshape(len(embeddings), -1)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, width: int | None
) -> pa.Table:
    results = [pa.schema(_RESULT_FIELDS).empty_table()]
    if not len(block) or not len(shard):
        return results[0]
    points, neighbours, ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("points", "neighbours", "ids", "id_offsets")
    )
    points = points.reshape(-1, shard["dims"][0].as_py())
    graph = HnswGraph(points, shard["links"][0].as_py(), neighbours)
    # Rescore twice as many nodes as needed, because the graph search ranks in single precision.
    n_candidates = 2 * (k + 1)
    for batch in (
        block[start : start + BATCH_SIZE] for start in range(0, len(block), BATCH_SIZE)
    ):
        queries = _to_matrix(batch["embedding"])
        query_ids = batch["vec_id"].to_numpy()
        if width is None:
            nodes = np.argsort(-(queries.astype(np.float64) @ points.T))[
                :, :n_candidates
            ]
        else:
            nodes = graph.search(queries, max(width, n_candidates))[:, :n_candidates]
        rows = np.nonzero(nodes >= 0)[0]
        nodes = nodes[nodes >= 0]
        scores = np.zeros(len(nodes))
        for dimension in range(points.shape[1]):
            scores += (
                queries[rows, dimension].astype(np.float64) * points[nodes, dimension]
            )

        ids_per_node = np.minimum(id_offsets[nodes + 1] - id_offsets[nodes], k + 1)
        vec_ids = ids[flat.concat_ranges(id_offsets[nodes], ids_per_node)]
        rows = np.repeat(rows, ids_per_node)
        scores = np.repeat(scores, ids_per_node)
        order = np.lexsort((vec_ids, -scores, rows))
        order = order[vec_ids[order] != query_ids[rows[order]]]
        top_k = order[flat.concat_ranges(0, np.bincount(rows[order])) < k]
        results.append(
            pa.table(
                [query_ids[rows[top_k]], vec_ids[top_k], scores[top_k]],
                list(_RESULT_FIELDS),
            )
        )
    return pa.concat_tables(results)
