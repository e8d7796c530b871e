"""Hierarchical navigable small-world (HNSW) graph over unit vectors, built and searched in batches.

Vectors must be in random order. Each layer holds the first sixteenth of the layer below, so a node
has the same index in every layer that contains it, and node 0 is the entry point.
"""

from collections.abc import Iterator

import numpy as np

NO_NODE = -1
DEGREE = 32

_NEW_LINKS = 16
_LINKS_AFTER_PRUNING = 24
_LAYER_SIZE_RATIO = 16
_BUILD_BEAM_WIDTH = 48
_EXPANDED_PER_STEP = 4
_BATCH_SIZE = 128

# Candidates are packed into one integer (distance, node, expanded flag) so that sorting ranks them.
_EMPTY_CANDIDATE = np.iinfo(np.int64).max
_DISTANCE_SCALE = 1 << 28


class Graph:
    """HNSW index. ``layers[level][node]`` is a node's adjacency list, padded with ``NO_NODE``."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build a graph, inserting vectors in batches that are small relative to its size."""
        sizes = layer_sizes(len(vectors))
        graph = cls(
            vectors, [np.full((size, DEGREE), NO_NODE, np.int32) for size in sizes]
        )
        num_inserted = 1
        for top_level, size in reversed(list(enumerate(sizes))):
            while num_inserted < size:
                end = min(size, num_inserted + min(_BATCH_SIZE, 1 + num_inserted // 8))
                graph._insert(np.arange(num_inserted, end), top_level)
                num_inserted = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the start offset, nearest nodes found and cosine similarities per query batch."""
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            yield start, *self._search_layer(
                batch, self._descend(batch, 0), 0, beam_width
            )

    def _descend(self, queries: np.ndarray, to_level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int64)
        for level in range(len(self.layers) - 1, to_level, -1):
            entry_points, _ = self._search_layer(queries, entry_points, level, 1)
        return entry_points

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on a layer until each query's top ``beam_width`` nodes are expanded."""
        adjacency = self.layers[level]
        beam = np.full((len(queries), beam_width), _EMPTY_CANDIDATE)
        # One row of flags per query. When flattened, NO_NODE indexes the previous row's sentinel.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            flat_indices = active[:, None] * visited.shape[1] + frontier
            cosines = (self.vectors.take(frontier, axis=0) @ queries[active, :, None])[
                ..., 0
            ]
            candidates = ((2 - cosines) * _DISTANCE_SCALE).astype(
                np.int64
            ) << 32 | frontier << 1
            candidates[visited.ravel()[flat_indices]] = _EMPTY_CANDIDATE
            visited.ravel()[flat_indices] = True

            ranked = np.sort(np.hstack([beam[active], candidates]))
            ranked[:, 1:][ranked[:, 1:] == ranked[:, :-1]] = _EMPTY_CANDIDATE
            ranked = np.sort(ranked)[:, :beam_width]
            is_unexpanded = ranked & 1 == 0
            queue_pos = np.cumsum(is_unexpanded, axis=1)
            rows, cols = np.nonzero(is_unexpanded & (queue_pos <= _EXPANDED_PER_STEP))
            frontier = np.full(
                (len(active), min(beam_width, _EXPANDED_PER_STEP), DEGREE), NO_NODE
            )
            frontier[rows, queue_pos[rows, cols] - 1] = adjacency[
                _unpack_node_ids(ranked[rows, cols])
            ]
            ranked[rows, cols] |= 1
            beam[active] = ranked
            is_active = queue_pos[:, -1] > 0
            active, frontier = (
                active[is_active],
                frontier.reshape(len(active), -1)[is_active],
            )
        cosines = np.where(
            beam == _EMPTY_CANDIDATE, -np.inf, 2 - (beam >> 32) / _DISTANCE_SCALE
        )
        return (
            np.where(beam == _EMPTY_CANDIDATE, NO_NODE, _unpack_node_ids(beam)),
            cosines,
        )

    def _insert(self, nodes: np.ndarray, top_level: int) -> None:
        queries = self.vectors[nodes]
        entry_points = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            entry_points, _ = self._search_layer(
                queries, entry_points, level, _BUILD_BEAM_WIDTH
            )
            neighbours = self._diverse(nodes, entry_points)[:, :_NEW_LINKS]
            self.layers[level][nodes, :_NEW_LINKS] = neighbours
            self._link_back(
                self.layers[level], neighbours.ravel(), np.repeat(nodes, _NEW_LINKS)
            )

    def _link_back(
        self, adjacency: np.ndarray, src: np.ndarray, dst: np.ndarray
    ) -> None:
        """Add reverse edges from ``src`` to the new ``dst`` nodes, pruning full adjacency lists."""
        src, dst = src[src != NO_NODE], dst[src != NO_NODE]
        while len(src):
            unique_src, first_idx = np.unique(src, return_index=True)
            if len(full_nodes := unique_src[adjacency[unique_src, -1] != NO_NODE]):
                adjacency[full_nodes] = self._diverse(full_nodes, adjacency[full_nodes])
                adjacency[full_nodes, _LINKS_AFTER_PRUNING:] = NO_NODE
            adjacency[unique_src, (adjacency[unique_src] != NO_NODE).sum(axis=1)] = dst[
                first_idx
            ]
            src = np.delete(src, first_idx)
            dst = np.delete(dst, first_idx)

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Rank candidates, preferring those closer to the node than to any already selected."""
        vectors = self.vectors[candidates]
        cosines = (vectors @ self.vectors[nodes, :, None])[..., 0]
        order = np.arange(len(nodes))[:, None], np.argsort(
            -cosines, axis=1, kind="stable"
        )
        candidates = candidates[order]
        vectors = vectors[order]
        cosines = cosines[order]

        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :], 1
        )
        is_padding = candidates == NO_NODE
        is_pruned = is_padding.copy()
        for rank in range(candidates.shape[1]):
            is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
        preference = np.argsort(
            is_pruned.astype(np.int8) + is_padding, axis=1, kind="stable"
        )
        return np.take_along_axis(candidates, preference, axis=1)


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from the bottom up."""
    sizes = [num_nodes]
    while sizes[-1] > _LAYER_SIZE_RATIO**2 // 4:
        sizes.append(sizes[-1] // _LAYER_SIZE_RATIO)
    return sizes


def _unpack_node_ids(candidates: np.ndarray) -> np.ndarray:
    return (candidates & 0xFFFFFFFF) >> 1
