"""Per-shard hierarchical navigable small world (HNSW) graph for maximum inner product search.

Follows Malkov and Yashunin (2018). Nodes are numbered from the highest level down, so each layer
is a dense adjacency array over a prefix of the nodes, padded with -1. Insertions and searches
traverse the graph in batches so that they can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

from searchtide.llm.batches import sizes_to_offsets, ranges, run_start_mask
from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SEARCH_BATCH_SIZE = 256

# A beam entry packs a distance, a node ID and an expanded flag into one sortable int64.
_EMPTY_ENTRY = np.iinfo(np.int64).max


class HnswGraph:
    """Layered adjacency arrays over ``vectors``. Layer 0 has all nodes and twice the degree."""

    def __init__(self, vectors: np.ndarray, degree: int) -> None:
        self.vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.degree = degree
        self.layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while (size := len(self.layers[-1]) // degree) > 1:
            self.layers.append(np.full((size, degree), -1, np.int32))

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build a graph. ``vectors`` must be shuffled, since their order determines their levels."""
        graph, start = cls(vectors, degree), 0
        for level in reversed(range(len(graph.layers))):
            while start < len(graph.layers[level]):
                stop = min(
                    start + min(max(start // 2, 1), SEARCH_BATCH_SIZE),
                    len(graph.layers[level]),
                )
                graph._insert(np.arange(start, stop), level, beam_width)
                start = stop
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbours: np.ndarray
    ) -> HnswGraph:
        graph = cls(vectors, degree)
        for adjacency, indices in zip(graph.layers, graph._flat_places()[0]):
            adjacency[:] = neighbours[indices]
        return graph

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat neighbour array, ordered by node and then layer, and per-node offsets."""
        layer_indices, offsets = self._flat_places()
        neighbours = np.empty(offsets[-1], np.int32)
        for adjacency, indices in zip(self.layers, layer_indices):
            neighbours[indices] = adjacency
        return neighbours, offsets

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate neighbours per query, nearest first, padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nearest = self._search_layer(
                level, queries, nearest, 1 if level else beam_width
            )
        return nearest

    def _flat_places(self) -> tuple[list[np.ndarray], np.ndarray]:
        sizes = np.zeros(len(self.vectors), np.int64)
        columns = []
        for adjacency in self.layers:
            columns.append(sizes[0] + np.arange(adjacency.shape[1]))
            sizes[: len(adjacency)] += adjacency.shape[1]
        offsets = sizes_to_offsets(sizes)
        indices = [
            offsets[: len(adjacency), None] + cols
            for adjacency, cols in zip(self.layers, columns)
        ]
        return indices, offsets

    def _insert(self, nodes: np.ndarray, top_level: int, beam_width: int) -> None:
        """Link ``nodes`` to the existing graph and to each other on layers up to ``top_level``."""
        vectors = self.vectors[nodes]
        batch_neighbours = nodes[
            np.argsort(-(vectors @ vectors.T), axis=1)[:, : self.degree]
        ]
        nearest = np.zeros((len(nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nearest = self._search_layer(
                level, vectors, nearest, beam_width if level <= top_level else 1
            )
            if level <= top_level:
                selected = self._select(
                    nodes,
                    np.hstack([nearest, batch_neighbours]),
                    self.degree,
                    beam_width,
                )
                self.layers[level][nodes, : selected.shape[1]] = selected
                self._link_back(self.layers[level], nodes, selected)

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, width: int
    ) -> np.ndarray:
        """Run best-first search, expanding each query's nearest unexpanded node until none remain."""
        adjacency = self.layers[level]
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, -1] = True
        beams = np.full((len(queries), width), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            flat_indices = active[:, None] * visited.shape[1] + frontier
            new_entries = _pack_entries(
                self._nearness(queries[active], frontier), frontier
            )
            new_entries[visited.take(flat_indices)] = _EMPTY_ENTRY
            visited.put(flat_indices, True)
            merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[:, :width]
            beams[active] = merged
            nearest = (merged & 1).argmin(axis=1)
            is_unexpanded = beams[active, nearest] & 1 == 0
            active = active[is_unexpanded]
            nearest = nearest[is_unexpanded]
            beams[active, nearest] |= 1
            frontier = adjacency[_unpack_nodes(beams[active, nearest])]
        return _unpack_nodes(beams)

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _select(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        max_degree: int,
        beam_width: int,
    ) -> np.ndarray:
        """Select diverse neighbours, then backfill with the nearest pruned candidates.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        """
        candidates = _deduplicate_neighbours(
            np.where(candidates == nodes[:, None], -1, candidates)
        )
        similarity = np.where(
            candidates < 0, -np.inf, self._nearness(self.vectors[nodes], candidates)
        )
        order = np.argsort(-similarity, axis=1)[:, :beam_width]
        candidates, similarity = (
            np.take_along_axis(a, order, 1) for a in (candidates, similarity)
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > similarity[:, None, :]
        pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :max_degree], 1
        )

    def _link_back(
        self, adjacency: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning any neighbour lists that overflow."""
        sources = np.repeat(nodes, selected.shape[1])
        targets = selected.ravel()
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        sources, targets = sources[order], targets[order]
        edge_counts = np.diff(
            np.flatnonzero(run_start_mask(targets)), append=len(targets)
        )
        width = adjacency.shape[1]
        edges_per_round = self.degree // 2
        rounds, columns = np.divmod(ranges(0, edge_counts), edges_per_round)
        for round_index in np.unique(rounds):
            in_round = rounds == round_index
            round_targets, rows = np.unique(targets[in_round], return_inverse=True)
            neighbours = np.hstack(
                [
                    adjacency[round_targets],
                    np.full((len(round_targets), edges_per_round), -1, np.int32),
                ]
            )
            neighbours[rows, width + columns[in_round]] = sources[in_round]
            neighbours = _deduplicate_neighbours(neighbours)
            overflow_rows = np.flatnonzero(neighbours[:, width] >= 0)
            for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
                batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
                neighbours[batch, :width] = self._select(
                    round_targets[batch], neighbours[batch], width, 2 * width
                )
            adjacency[round_targets] = neighbours[:, :width]


def _deduplicate_neighbours(neighbours: np.ndarray) -> np.ndarray:
    """Return the distinct nodes of each row, right-padded with -1."""
    neighbours = np.sort(neighbours, axis=1)
    neighbours[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = -1
    return np.sort(neighbours, axis=1)[:, ::-1]


def _pack_entries(similarity: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-similarity).view(np.int32)
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | nodes.astype(np.int64) << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
