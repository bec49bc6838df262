"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) for inner-product search.

Nodes are assumed to be in random order, and layer ``l`` contains the first ``n / links^l`` of them.
Each layer is therefore a rectangular adjacency array, padded with -1. Inserts and queries are
processed in batches whose searches advance in lockstep.
"""

from __future__ import annotations

import numpy as np

from lexishard.llm import flat

BATCH_SIZE = 256
NODES_PER_STEP = 4
MAX_FLOATS_PER_CHUNK = 1 << 18

# A beam entry packs the score, node id and an "expanded" bit into an int64 that sorts best first.
_EMPTY_ENTRY = np.iinfo(np.int64).max


class HnswGraph:
    """HNSW index of ``vectors``. ``neighbours`` stores all layers in a flat array, base first."""

    def __init__(
        self, vectors: np.ndarray, links: int, neighbours: np.ndarray | None = None
    ):
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._links = links
        # The last slot of the base layer links all nodes in a ring, so every node is reachable.
        shapes = [(len(vectors), 2 * links + 1)]
        while shapes[-1][0] >= 2 * links:
            shapes.append((shapes[-1][0] // links, links))
        offsets = flat.lengths_to_offsets(np.prod(shapes, axis=1))
        self.neighbours = (
            np.full(offsets[-1], -1, np.int32) if neighbours is None else neighbours
        )
        parts = np.split(self.neighbours, offsets[1:-1])
        self._layers = [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def build(self, beam_width: int) -> HnswGraph:
        """Insert all nodes, selecting each node's neighbours from ``beam_width`` candidates."""
        base, *upper = self._layers
        layers, n_inserted = [base[:, :-1], *upper], 1
        for top_level in reversed(range(len(layers))):
            while n_inserted < len(layers[top_level]):
                nodes = np.arange(
                    n_inserted,
                    min(
                        n_inserted + min(n_inserted, BATCH_SIZE), len(layers[top_level])
                    ),
                )
                nearest = np.zeros((len(nodes), 1), np.int64)
                for level, layer in reversed(list(enumerate(layers))):
                    layer_width = beam_width if level <= top_level else 1
                    nearest = self._search_layer(
                        layer, self._vectors[nodes], nearest, layer_width
                    )
                    if level <= top_level:
                        self._connect(layer, nodes, nearest)
                n_inserted += len(nodes)
        successors = np.roll(np.arange(len(base)), -1)
        base[:, -1] = np.where(
            (base == successors[:, None]).any(axis=1), -1, successors
        )
        return self

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query, best first, padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        nearest = np.zeros((len(queries), 1), np.int64)
        for level, layer in reversed(list(enumerate(self._layers))):
            nearest = self._search_layer(
                layer, queries, nearest, NODES_PER_STEP if level else beam_width
            )
        return nearest

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search, expanding each query's best unexpanded nodes until none remain."""
        stride = len(layer) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        frontier = entry_points[:, None]
        while len(active):
            slots = frontier + (active * stride + 1)[:, None, None]
            unvisited = np.empty(slots.shape, bool)
            for i in range(slots.shape[1]):
                unvisited[:, i] = ~visited[slots[:, i]]
                visited[slots[:, i]] = True
            nodes = frontier[unvisited]
            scores = self._products(
                queries, np.repeat(active, unvisited.sum(axis=(1, 2))), nodes
            )
            candidates = np.full(slots.shape, _EMPTY_ENTRY)
            candidates[unvisited] = _descending_sort_keys(scores) << 32 | nodes << 1
            beam = np.sort(
                np.hstack([beams[active], candidates.reshape(len(active), -1)])
            )[:, :beam_width]

            unexpanded = beam & 1 == 0
            rows = np.arange(len(active))
            selected = np.full((len(active), min(NODES_PER_STEP, beam_width)), -1)
            for i in range(selected.shape[1]):
                best = unexpanded.argmax(axis=1)
                selected[:, i] = np.where(
                    unexpanded[rows, best], _decode_node_ids(beam[rows, best]), -1
                )
                unexpanded[rows, best] = False
                beam[rows, best] |= 1
            beams[active] = beam
            active = active[selected[:, 0] >= 0]
            selected = selected[selected[:, 0] >= 0]
            frontier = np.where(selected[:, :, None] >= 0, layer[selected], -1)
        return np.where(beams == _EMPTY_ENTRY, -1, _decode_node_ids(beams))

    def _connect(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Add bidirectional edges for a batch of new nodes.

        Nodes in the same batch cannot reach each other yet, so they are compared by brute force.
        """
        batch_scores = self._vectors[nodes] @ self._vectors[nodes].T
        np.fill_diagonal(batch_scores, -np.inf)
        batch_neighbours = nodes[
            np.argsort(-batch_scores)[:, : min(self._links, len(nodes) - 1)]
        ]
        selected = self._select(
            nodes, np.hstack([candidates, batch_neighbours]), self._links
        )
        layer[nodes, : selected.shape[1]] = selected

        sources = np.repeat(nodes, selected.shape[1])
        targets = selected.ravel()
        missing = (targets >= 0) & ~(layer[targets] == sources[:, None]).any(axis=1)
        sources = sources[missing]
        targets = targets[missing]
        order = np.lexsort((-self._products(self._vectors, targets, sources), targets))
        unique_targets, counts = np.unique(targets, return_counts=True)
        reverse_edges = np.full((len(unique_targets), counts.max(initial=0)), -1)
        reverse_edges[
            flat.lengths_to_segment_ids(counts), flat.concat_ranges(0, counts)
        ] = sources[order]
        merged = -np.sort(
            -np.hstack([layer[unique_targets], reverse_edges[:, : self._links]])
        )
        max_degree = layer.shape[1]
        n_merged = (merged >= 0).sum(axis=1)
        layer[unique_targets] = merged[:, :max_degree]
        if (overflows := n_merged > max_degree).any():
            to_prune = unique_targets[overflows]
            layer[to_prune] = self._select(
                to_prune, merged[overflows, : n_merged.max()], max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours per node with the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any neighbour already selected.
        """
        sources = np.repeat(nodes, candidates.shape[1])
        scores = self._products(self._vectors, sources, candidates.ravel()).reshape(
            candidates.shape
        )
        order = np.argsort(np.where(candidates < 0, np.inf, -scores))
        candidates, scores = (
            np.take_along_axis(array, order, 1) for array in (candidates, scores)
        )

        dominates = np.empty((*candidates.shape, candidates.shape[1]), bool)
        chunk_size = max(
            MAX_FLOATS_PER_CHUNK // (candidates.shape[1] * self._vectors.shape[1]), 1
        )
        for rows in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            vectors = self._vectors[candidates[rows]]
            dominates[rows] = (
                vectors @ vectors.transpose(0, 2, 1).copy() > scores[rows, None]
            )
        pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            remaining = slice(rank + 1, None)
            pruned[:, remaining] |= (
                dominates[:, rank, remaining] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :count], 1
        )

    def _products(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        products = np.empty(len(nodes), np.float32)
        chunk_size = max(MAX_FLOATS_PER_CHUNK // 4 // queries.shape[1], 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            operands = queries.take(rows[chunk], axis=0), self._vectors.take(
                nodes[chunk], axis=0
            )
            products[chunk] = np.einsum("ij,ij->i", *operands)
        return products


def _descending_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Map float32 scores to integer keys that sort the highest score first."""
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
