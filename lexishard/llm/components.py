"""Connected components of an edge list, computed by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.llm.frames import stage


def connected_components(
    input_edges: DataFrame, roots: DataFrame | None = None, num_tasks: int | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``input_edges`` has the columns ``node`` and ``other``. Pass a previous result as ``roots`` to
    update it incrementally. In each round, every node hooks onto its smallest neighbor and the
    resulting trees are contracted. Every two rounds at least halve the number of nodes that still
    have edges. All steps are partial aggregations or plain joins, so no task has to hold a whole
    component or adjacency list.
    """
    edges = stage(_contract_edges(input_edges, roots), num_tasks)
    while not edges.isEmpty():
        new_roots = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root")), num_tasks
        )
        if roots is None:
            roots = new_roots
        else:
            roots = stage(
                relabel_with_roots(roots, "root", new_roots).unionByName(new_roots),
                num_tasks,
            )
        edges = stage(_contract_edges(edges, new_roots), num_tasks)
    return edges.withColumnRenamed("other", "root") if roots is None else roots


def relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("new_root"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new_root", column)).select(df.columns)


def _contract_edges(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is not None:
        edges = relabel_with_roots(
            relabel_with_roots(edges, "node", roots), "other", roots
        )
    endpoints = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    return edges.filter(F.col("node") != F.col("other")).select(endpoints)


def _compress_paths(parents: DataFrame, num_tasks: int | None) -> DataFrame:
    """Point every node of a forest at its root, halving the depth in each pass."""
    parents = stage(parents, num_tasks)
    while True:
        updated = stage(
            relabel_with_roots(
                parents.withColumn("parent", F.col("root")), "root", parents
            ),
            num_tasks,
        )
        parents = updated.select("node", "root")
        if not updated.filter(F.col("root") != F.col("parent")).count():
            return parents
