"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Searches run in lockstep so they can be
vectorized. The vectors must be in random order, because each layer is a prefix of the nodes in the
layer below. Adjacency lists are padded with -1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from keycadence.llm.arrays import concat_ranges, run_offsets

_MAX_VISITED_CELLS = 2**22
_MAX_GATHER_CELLS = 2**21
_INSERT_BATCH_SIZE = 512
_UPPER_LAYER_BEAM_WIDTH = 8


def _iter_chunks(
    num_rows: int, cells_per_row: int, cells: int = _MAX_GATHER_CELLS
) -> Iterator[slice]:
    chunk_size = max(cells // cells_per_row, 1)
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute `left[left_rows[i]] @ right[right_rows[i]]` for each i, in bounded memory."""
    dots = np.empty(len(left_rows), left.dtype)
    for chunk in _iter_chunks(len(left_rows), left.shape[1], cells=2**17):
        dots[chunk] = np.einsum(
            "ij,ij->i", left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return dots


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


@dataclass
class SmallWorld:
    """An HNSW index. `layers[0]` covers all `vectors`; each higher layer covers fewer of them."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph from the top layer down, linking each new node to `degree` neighbors."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            graph.layers.insert(0, np.full((size, 2 * degree), -1, np.int32))
            num_inserted = 1
            while num_inserted < size:
                batch = np.arange(
                    num_inserted,
                    min(size, 2 * num_inserted, num_inserted + _INSERT_BATCH_SIZE),
                )
                graph._insert(batch, degree, beam)
                num_inserted += len(batch)
        return graph

    def within(
        self, queries: np.ndarray, threshold: float, beam: int, are_nodes: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct (query, node) pairs whose dot product is at least `threshold`.

        Beam search finds the initial matches and graph traversal finds the rest, so the number of
        matches per query is not limited by `beam`. If `are_nodes` is set, the queries are the
        graph's own nodes and each also uses itself as an entry point.
        """
        for chunk in _iter_chunks(len(queries), len(self.vectors), _MAX_VISITED_CELLS):
            entry_points = self._descend(queries[chunk])
            if are_nodes:
                query_nodes = np.arange(chunk.start, chunk.stop)[:, None]
                entry_points = np.hstack(
                    [
                        query_nodes,
                        np.where(entry_points == query_nodes, -1, entry_points),
                    ]
                )
            nodes, scores = self._search(
                self.layers[0], queries[chunk], entry_points, beam
            )
            initial_matches = (
                np.nonzero(scores >= threshold)[0],
                nodes[scores >= threshold],
            )
            for rows, nodes in self._flood(queries[chunk], *initial_matches, threshold):
                yield rows + chunk.start, nodes

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer as an undirected graph in CSR form.

        Reverse edges are needed because many nodes in a dense cluster have no incoming edges.
        """
        num_nodes, (sources, slots) = len(self.vectors), np.nonzero(self.layers[0] >= 0)
        targets = self.layers[0][sources, slots].astype(np.int64)
        edge_keys = np.sort(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        sources, targets = np.divmod(edge_keys[run_offsets(edge_keys)[:-1]], num_nodes)
        return np.searchsorted(sources, np.arange(num_nodes + 1)), targets

    def _flood(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Flood-fill from the given pairs, yielding them and all reachable within `threshold`."""
        num_nodes, (offsets, targets) = len(self.vectors), self._both_ways
        visited = np.zeros(len(queries) * num_nodes, bool)
        visited[rows * num_nodes + nodes] = True
        pending = [(rows, nodes)]
        while pending:
            rows, nodes = pending.pop()
            yield rows, nodes
            degrees = offsets[nodes + 1] - offsets[nodes]
            chunk_offsets = run_offsets(np.cumsum(degrees) // _MAX_GATHER_CELLS)
            for chunk in map(slice, chunk_offsets[:-1], chunk_offsets[1:]):
                pair_keys = targets[
                    concat_ranges(offsets[nodes[chunk]], degrees[chunk])
                ]
                pair_keys += np.repeat(rows[chunk] * num_nodes, degrees[chunk])
                unvisited = np.sort(pair_keys[~visited[pair_keys]])
                visited[unvisited] = True
                query_rows, neighbors = np.divmod(
                    unvisited[run_offsets(unvisited)[:-1]], num_nodes
                )
                is_match = (
                    paired_dot_products(queries, query_rows, self.vectors, neighbors)
                    >= threshold
                )
                pending.append((query_rows[is_match], neighbors[is_match]))

    def _scores(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        scores = np.full(nodes.shape, -np.inf, np.float32)
        scores[mask] = paired_dot_products(
            queries, np.nonzero(mask)[0], self.vectors, nodes[mask]
        )
        return scores

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Search the upper layers and return each query's entry points into the base layer."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for adjacency in reversed(self.layers[1:]):
            entry_points, _ = self._search(
                adjacency, queries, entry_points, _UPPER_LAYER_BEAM_WIDTH
            )
        return entry_points

    def _search(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search in one layer and return the top `beam` nodes and their scores."""
        nodes = np.pad(entry_points, ((0, 0), (0, beam)), constant_values=-1)
        nodes, scores = _top_k(nodes, self._scores(queries, nodes, nodes >= 0), beam)
        active = np.arange(len(queries))
        is_unexpanded = nodes >= 0
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, -1] = visited[active[:, None], nodes] = True
        while len(active):
            best = np.where(is_unexpanded[active], scores[active], -np.inf).argmax(
                axis=1
            )
            is_unexpanded[active, best] = False
            neighbors = adjacency[nodes[active, best]]
            is_new = ~visited[active[:, None], neighbors]
            visited[active[:, None], neighbors] = True
            candidate_scores = np.hstack(
                [scores[active], self._scores(queries[active], neighbors, is_new)]
            )
            top_indices = np.argpartition(candidate_scores, -beam, axis=1)[:, -beam:]
            top_indices += np.arange(
                0, candidate_scores.size, candidate_scores.shape[1]
            )[:, None]
            scores[active] = candidate_scores.take(top_indices)
            nodes[active] = np.hstack(
                [nodes[active], np.where(is_new, neighbors, -1)]
            ).take(top_indices)
            is_unexpanded[active] = np.hstack([is_unexpanded[active], is_new]).take(
                top_indices
            )
            active = active[is_unexpanded[active].any(axis=1)]
        return nodes, scores

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select `k` neighbors per row using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbor take priority.
        """
        nodes, scores = _top_k(nodes, scores, nodes.shape[1])
        is_pruned = nodes < 0
        for chunk in _iter_chunks(
            len(nodes), nodes.shape[1] * max(nodes.shape[1], self.vectors.shape[1])
        ):
            candidates = self.vectors[nodes[chunk]]
            dominates = (
                candidates @ candidates.transpose(0, 2, 1) > scores[chunk, None, :]
            )
            for rank in range(nodes.shape[1] - 1):
                is_pruned[chunk, rank + 1 :] |= (
                    dominates[:, rank, rank + 1 :] & ~is_pruned[chunk, rank, None]
                )
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], 1
        )

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Link consecutive new nodes to earlier ones in the lowest layer and add reverse edges."""
        adjacency = self.layers[0]
        vectors = self.vectors[batch]
        entry_points = self._descend(vectors)
        entry_points[(entry_points == 0) | (entry_points >= batch[0])] = -1
        nodes, scores = self._search(
            adjacency, vectors, np.pad(entry_points, ((0, 0), (1, 0))), beam
        )
        is_earlier = np.tri(len(batch), k=-1, dtype=bool)
        pairwise_scores = np.where(is_earlier, vectors @ vectors.T, -np.inf)
        batch_neighbors, batch_scores = _top_k(
            np.where(is_earlier, batch, -1), pairwise_scores, degree
        )
        selected = self._diverse(
            np.hstack([nodes, batch_neighbors]),
            np.hstack([scores, batch_scores]),
            degree,
        )
        adjacency[batch, : selected.shape[1]] = selected

        sources = batch[np.nonzero(selected >= 0)[0]]
        targets = selected[selected >= 0]
        order = np.lexsort(
            (
                -paired_dot_products(self.vectors, sources, self.vectors, targets),
                targets,
            )
        )
        runs = run_offsets(targets[order])
        targets = targets[order[runs[:-1]]]
        edge_counts = np.minimum(np.diff(runs), degree)
        reverse_edges = np.full((len(targets), degree), -1, np.int32)
        reverse_edges[np.arange(degree) < edge_counts[:, None]] = sources[
            order[concat_ranges(runs[:-1], edge_counts)]
        ]
        merged = -np.sort(-np.hstack([adjacency[targets], reverse_edges]), axis=1)
        adjacency[targets] = merged[:, : adjacency.shape[1]]
        exceeds_capacity = merged[:, adjacency.shape[1]] >= 0
        targets = targets[exceeds_capacity]
        merged = merged[exceeds_capacity]
        scores = self._scores(self.vectors[targets], merged, merged >= 0)
        adjacency[targets] = self._diverse(merged, scores, adjacency.shape[1])
