"""Exact Jaccard self-join on word shingles, using a size-aware join (Deng, Tao and Li, 2018).

With each set's shingles ordered from rare to frequent, two similar sets share two shingles within
short prefixes. Candidate pairs are generated in two ways:

- Small sets enumerate all two-element subsets of their prefix. Candidates share a subset.
- Large sets probe the posting lists of their prefix shingles. Candidates co-occur in two lists.

The size boundary between small and large sets is chosen to minimize the estimated cost. Candidates
are verified against the full sets, so the boundary does not affect the result.

When only connected components are needed, sets that are already connected are never paired. Each
set is first compared with a single pivot from its posting lists, which connects a cluster of
near-duplicates with one comparison per member. This repeats while the lists still yield many more
pairs than they have entries, and then all remaining candidates are verified.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.llm.components import connected_components, relabel_with_roots
from lexishard.llm.frames import (
    document_key,
    unique_column_name,
    stage,
    task_count_for_size,
)
from lexishard.llm.shingles import build_ordered_sets, text_key

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
PAIRS_PER_ENTRY = 8
ROW_OVERHEAD_BYTES = 64

_SUBSET_SIZE = 2
_ENTRY_COLUMNS = ["list", "matches", "node", "size", "reach", "root"]


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``representative`` and ``key`` per row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document becomes the set of its
    distinct ``shingle_words``-word shingles, compared by 64-bit hash; a shorter text yields a single
    shingle. Two documents are linked if their intersection is at least ``min_percent`` of their
    union. ``component_id`` is the smallest ``doc_id`` in the component, and ``representative`` flags
    the document with that id. ``key`` is the row's ``document_key("text")``. ``boundary`` overrides
    the minimum size of a large set.

    A null or blank text has an empty set and no links, and is its own representative. A null
    ``doc_id`` sorts last, and ties on id are broken by text hash. Duplicate rows are preserved and
    get identical results. Empty input yields empty output, and other columns are ignored.
    """
    members, sets = _build_members_and_sets(documents, shingle_words, min_percent)
    roots = _SimilarityJoin(sets, min_percent, boundary).components()
    text_roots = relabel_with_roots(
        sets.select("text_key", "size", F.col("node").alias("root")), "root", roots
    )
    members = stage(
        members.join(text_roots, "text_key").select("doc_id", "key", "size", "root")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "key")
    representatives = stage(members.groupBy("root").agg(F.min(sort_key).alias("first")))
    representative = F.when(F.col("size") == 0, sort_key).otherwise(F.col("first"))
    return members.join(representatives, "root").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative["key"] == F.col("key")).alias("representative"),
        "key",
    )


def jaccard_links(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``node``, and all edges (``node``, ``other``, ``similarity``).

    Identical texts share a node, so exact duplicates add no edges. A cluster of near-duplicates has
    an edge for most of its pairs; :func:`jaccard_components` avoids that cost and handles null,
    blank and duplicate rows the same way.
    """
    members, sets = _build_members_and_sets(documents, shingle_words, min_percent)
    nodes = members.join(sets, "text_key").select("doc_id", "node")
    return nodes, _SimilarityJoin(sets, min_percent, boundary).links()


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per representative from :func:`jaccard_components`, preserving all columns."""
    key_col = unique_column_name(documents, "key")
    representatives = jaccard_components(documents, **options).filter("representative")
    return (
        documents.withColumn(key_col, document_key("text"))
        .join(representatives.select(F.col("key").alias(key_col)), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def choose_size_boundary(costs: dict[int, tuple[float, float]]) -> int:
    """Return the power-of-two boundary between small and large sets with the lowest total cost.

    ``costs`` maps each size class, ``floor(log2(size))``, to the cost of processing its sets as
    small sets and as large sets.
    """

    def total_cost(min_large_class: int) -> float:
        return sum(
            cost[size_class >= min_large_class] for size_class, cost in costs.items()
        )

    return 1 << min(range(max(costs, default=0) + 2), key=total_cost)


def _build_members_and_sets(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> tuple[DataFrame, ...]:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent must be in (0, 100]"
        )
    members = stage(
        documents.select(
            "doc_id",
            document_key("text").alias("key"),
            text_key().alias("text_key"),
            (F.zeroifnull(F.octet_length("text")) + ROW_OVERHEAD_BYTES).alias("bytes"),
        )
    )
    text_bytes = members.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    return members, stage(
        build_ordered_sets(documents, text_bytes, shingle_words, min_percent)
    )


class _SimilarityJoin:
    """A similarity self-join over sets with ``node``, ``size`` and ordered ``shared`` shingles."""

    def __init__(self, sets: DataFrame, min_percent: int, boundary: int | None) -> None:
        self._percent = min_percent
        self._least_overlap = F.ceil(F.col("size") * min_percent / 100)
        prefix_length = (F.size("shared") - self._least_overlap + _SUBSET_SIZE).cast(
            "int"
        )
        prefix = F.slice("shared", 1, prefix_length)
        self._sets = sets.filter(F.size("shared") > 0).withColumn("prefix", prefix)
        size_classes = self._size_classes().collect()
        self._n_entries = sum(row.entries for row in size_classes)
        self._tasks = task_count_for_size(sets.sparkSession, self._n_entries)
        costs = {row.size_class: (row.as_small, row.as_large) for row in size_classes}
        # The inverted index would miss sets that can reach the threshold with one common shingle.
        self._boundary = max(
            boundary or choose_size_boundary(costs), 100 // min_percent + 1
        )

    def links(self) -> DataFrame:
        """Return each pair of sets that meets the similarity threshold, exactly once."""
        entries, _ = self._in_open_lists(self._entries(), attempt=0)
        return self._verified(self._remaining_pairs(entries))

    def components(self) -> DataFrame:
        """Return components in the format of :func:`lexishard.llm.components.connected_components`."""
        entries = self._entries()
        roots = None
        prev_n_pairs = math.inf
        for attempt in count():
            entries, n_pairs = self._in_open_lists(entries, attempt)
            stalled = attempt > 1 and 2 * n_pairs > prev_n_pairs
            if (
                stalled
                or (attempt and n_pairs <= PAIRS_PER_ENTRY * self._n_entries)
                or not n_pairs
            ):
                break
            roots = connected_components(
                self._verified(_pivot_candidate_pairs(entries)), roots, self._tasks
            )
            entries = relabel_with_roots(entries.select(_ENTRY_COLUMNS), "root", roots)
            prev_n_pairs = n_pairs
        return connected_components(
            self._verified(self._remaining_pairs(entries)), roots, self._tasks
        )

    def _in_open_lists(
        self, entries: DataFrame, attempt: int
    ) -> tuple[DataFrame, float]:
        """Return the entries that can still match, and an upper bound on their candidate pairs."""
        posting_lists = stage(_unresolved_posting_lists(entries, attempt), self._tasks)
        entries = entries.join(posting_lists, "list").filter(
            F.col("reach") >= F.col("smallest")
        )
        n_pairs = posting_lists.agg(F.zeroifnull(F.sum("pairs"))).first()[0]
        return stage(entries.drop("smallest", "pairs"), self._tasks), n_pairs

    def _size_classes(self) -> DataFrame:
        """Estimate the join cost per size class. There are fewer than 64 classes.

        The cost of an entry is the number of clusters of similarly sized sets it must be compared
        with in its posting list. Near-duplicates mostly form one cluster, identified by their
        minimum hash. Sets that share one shingle often share many, and then co-occur in the posting
        list of every shared subset. To account for this without enumerating all subsets, each
        adjacent pair in a prefix is a proxy for all subsets that end in the same shingle.
        """
        sets = self._sets.select(
            F.floor(F.log2("size")).alias("size_class"),
            F.array_min("shared").alias("family"),
            "prefix",
        )
        n_clusters = F.count_distinct("family").cast("double")
        shingle_costs = (
            sets.withColumn("shingle", F.explode("prefix"))
            .groupBy("size_class", "shingle")
            .agg(
                F.count("*").alias("entries"),
                (F.count("*") * n_clusters).alias("as_large"),
            )
        )
        next_shingles = F.posexplode(F.slice("prefix", 2, F.size("prefix"))).alias(
            "before", "shingle"
        )
        subset_costs = (
            sets.select("*", next_shingles)
            .withColumn(
                "subset", F.xxhash64(F.col("prefix")[F.col("before")], "shingle")
            )
            .groupBy("size_class", "subset")
            .agg((F.sum(F.col("before") + 1) * n_clusters).alias("as_small"))
        )
        list_costs = shingle_costs.unionByName(
            subset_costs, allowMissingColumns=True
        ).fillna(0)
        sums = [F.sum(name).alias(name) for name in ("entries", "as_small", "as_large")]
        return list_costs.groupBy("size_class").agg(*sums)

    def _entries(self) -> DataFrame:
        """Build each set's posting list entries, keyed by shingle subset or by single shingle.

        ``matches`` is the number of common shingles implied by sharing the list. ``reach`` is the
        maximum partner set size for which the entry can be among the first two common shingles.
        """
        size, position = F.col("size"), F.col("place")
        elements = self._sets.withColumn("n_shared", F.size("shared")).select(
            "node",
            "size",
            "n_shared",
            "prefix",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        max_overlap = F.least(
            F.col("n_shared") - position + _SUBSET_SIZE - 1, "n_shared"
        )
        max_partner_size = (
            F.floor(max_overlap.cast("bigint") * (100 + self._percent) / self._percent)
            - size
        )
        elements = elements.withColumns(
            {"reach": max_partner_size, "root": F.col("node")}
        )

        partner_shingles = F.slice(
            "prefix", 1, position + (self._least_overlap == 1).cast("int")
        )
        shingle_pairs = elements.filter(size < self._boundary).withColumn(
            "partner", F.explode(partner_shingles)
        )
        subset_entries = shingle_pairs.withColumns(
            {"list": F.xxhash64("partner", "shingle"), "matches": F.lit(_SUBSET_SIZE)}
        )
        indexed_elements = elements.filter(100 * size >= self._percent * self._boundary)
        shingle_entries = indexed_elements.withColumns(
            {"list": F.col("shingle"), "matches": F.lit(1)}
        )
        return subset_entries.select(_ENTRY_COLUMNS).union(
            shingle_entries.select(_ENTRY_COLUMNS)
        )

    def _remaining_pairs(self, entries: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different components.

        The largest component in each posting list is excluded from the probe side of the join.
        """
        probe_entries = entries.filter(F.col("root") != F.col("main_root")).alias("a")
        a, b = (
            {name: F.col(f"{side}.{name}") for name in entries.columns} for side in "ab"
        )
        is_canonical_order = (b["root"] == b["main_root"]) | (a["root"] < b["root"])
        sizes_compatible = (a["reach"] >= b["size"]) & (b["reach"] >= a["size"])
        has_large_set = F.greatest(a["size"], b["size"]) >= self._boundary
        return (
            probe_entries.join(entries.alias("b"), "list")
            .filter(
                is_canonical_order
                & sizes_compatible
                & (has_large_set | (a["matches"] == _SUBSET_SIZE))
            )
            .groupBy(
                F.greatest(a["node"], b["node"]).alias("node"),
                F.least(a["node"], b["node"]).alias("other"),
            )
            .agg(F.sum(a["matches"]).alias("matches"))
            .filter(F.col("matches") >= _SUBSET_SIZE)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their ``similarity``."""
        sets = self._sets.select("node", "size", "shared")
        other_sets = sets.toDF("other", "other_size", "other_shared")
        overlap = F.size(F.array_intersect("shared", "other_shared")).cast("bigint")
        total_size = F.col("size") + F.col("other_size")
        # Join the pivots last: by then the rows are at full size, so Spark can detect and split the
        # skewed partition of a hot pivot.
        return (
            candidates.select("node", "other")
            .join(sets, "node")
            .join(other_sets, "other")
            .filter(overlap * (100 + self._percent) >= total_size * self._percent)
            .select(
                "node", "other", (overlap / (total_size - overlap)).alias("similarity")
            )
        )


def _unresolved_posting_lists(entries: DataFrame, attempt: int) -> DataFrame:
    """Return the posting lists that span multiple components, each with a pivot.

    The first attempt uses typical sets as pivots; later attempts choose them pseudo-randomly.
    """
    pivot_order = F.xxhash64("node", F.lit(attempt)) if attempt else F.col("node")
    by_component = entries.groupBy("list", "root").agg(
        F.count("*").alias("length"),
        F.min("size").alias("size"),
        F.min_by("node", pivot_order).alias("node"),
    )
    list_length = F.sum("length").cast("double")
    posting_lists = by_component.groupBy("list").agg(
        F.max_by("root", "length").alias("main_root"),
        F.min_by("node", pivot_order).alias("pivot"),
        F.min("size").alias("smallest"),
        (list_length * (list_length - F.max("length"))).alias("pairs"),
    )
    return posting_lists.filter(F.col("pairs") > 0)


def _pivot_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with the pivot it matches most often, if the pair qualifies as a candidate."""
    return (
        entries.filter(F.col("node") != F.col("pivot"))
        .groupBy("node", "pivot")
        .agg(F.sum("matches").alias("matches"))
        .filter(F.col("matches") >= _SUBSET_SIZE)
        .groupBy("node")
        .agg(F.max_by("pivot", "matches").alias("other"))
    )
