"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) in flat arrays.

Nodes are numbered from the highest level down, so each layer is a prefix of the nodes and node 0 is
the entry point. Insertions and searches are batched so that they can be vectorized with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from strata.llm.arrays import changes, lengths_to_offsets, concat_ranges, find_runs

NO_NODE = -1
# Number of beam candidates expanded per search step.
_NODES_PER_STEP = 4
# Approximate number of vector components (rows times dimensions) per batch.
_BATCH_COMPONENTS = 8192

# Each candidate is packed into one integer so that a plain sort ranks the beam: the leading bits of
# its squared distance, then its node id, then a flag bit that is set once it has been expanded.
_NODE_BITS = 24
_LOW_BITS = (2 << _NODE_BITS) - 1
_NO_CANDIDATE = np.iinfo(np.int64).max

# Range of component magnitudes for which squared distances fit in float32.
_FLOAT32_SAFE_RANGE = (1e-12, 1e12)


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. ``neighbours`` holds one adjacency row per node and layer, base layer first.

    A row has ``2 * degree`` slots on the base layer and ``degree`` above. Empty slots come last.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray
    degree: int

    @cached_property
    def layers(self) -> list[np.ndarray]:
        widths = _row_widths(len(self.layer_sizes), self.degree)
        flat_layers = np.split(
            self.neighbours, lengths_to_offsets(self.layer_sizes * widths)[1:-1]
        )
        return [layer.reshape(-1, width) for layer, width in zip(flat_layers, widths)]

    @property
    def batch_rows(self) -> int:
        return int(np.clip(_BATCH_COMPONENTS // self.vectors.shape[1], 16, 256))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest neighbours and their squared distances.

        Distances are computed from the original vectors, and are infinite for ``NO_NODE``.
        """
        points = _downcast_if_lossless(queries)
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes = _decode_node_ids(
                self._search_layer(layer, points, nodes, _NODES_PER_STEP)
            )
        nodes = _decode_node_ids(
            self._search_layer(self.layers[0], points, nodes, beam)
        )
        diffs = self.vectors[nodes] - queries[:, None]
        return nodes, np.where(
            nodes == NO_NODE, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
        )

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Index distinct vectors. They must be shuffled, since order determines their levels."""
        if len(vectors) >= 1 << _NODE_BITS:
            raise ValueError(f"{len(vectors)} vectors are too many for one graph")
        sizes = [len(vectors)]
        while sizes[-1] > 1:
            sizes.append(max(sizes[-1] // degree, 1))
        neighbours = np.full(sizes @ _row_widths(len(sizes), degree), NO_NODE, np.int32)
        graph = cls(vectors, np.array(sizes), neighbours, degree)
        for level in reversed(range(len(sizes) - 1)):
            for start in range(sizes[level + 1], sizes[level], graph.batch_rows):
                batch = np.arange(start, min(start + graph.batch_rows, sizes[level]))
                graph._insert(batch, level, beam)
        return graph

    @cached_property
    def _points(self) -> np.ndarray:
        return _downcast_if_lossless(self.vectors)

    def _insert(self, batch: np.ndarray, level: int, beam: int) -> None:
        """Connect new nodes to nearby existing nodes and each other, on layers up to ``level``."""
        points = self._points[batch]
        batch_candidates = self._candidates(
            points, np.where(np.eye(len(batch), dtype=bool), NO_NODE, batch)
        )
        entry_nodes = np.zeros((len(batch), 1), np.int32)
        for layer_index, layer in reversed(list(enumerate(self.layers))):
            beam_width = beam if layer_index <= level else _NODES_PER_STEP
            candidates = self._search_layer(layer, points, entry_nodes, beam_width)
            entry_nodes = _decode_node_ids(candidates)
            if layer_index <= level:
                selected = self._diverse(
                    points,
                    _decode_node_ids(
                        _select_top_candidates(beam, candidates, batch_candidates)
                    ),
                    self.degree,
                )
                layer[batch, : selected.shape[1]] = selected
                self._link_back(layer, batch, selected)

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges, pruning any adjacency row that exceeds its capacity."""
        rows, columns = np.nonzero(selected != NO_NODE)
        sources = batch[rows]
        targets = selected[rows, columns]
        missing = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        starts, counts = find_runs(targets[missing])
        nodes = targets[missing][starts]
        max_degree = layer.shape[1]
        degrees = np.count_nonzero(layer[nodes] != NO_NODE, axis=1)
        adjacency = np.pad(
            layer[nodes], ((0, 0), (0, counts.max(initial=0))), constant_values=NO_NODE
        )
        adjacency[
            np.repeat(np.arange(len(nodes)), counts), concat_ranges(degrees, counts)
        ] = sources[missing]
        layer[nodes] = adjacency[:, :max_degree]
        new_degrees = degrees + counts
        overflow_rows = np.argsort(new_degrees, stable=True)[
            np.count_nonzero(new_degrees <= max_degree) :
        ]
        for start in range(0, len(overflow_rows), self.batch_rows):
            chunk = overflow_rows[start : start + self.batch_rows]
            points = self._points[nodes[chunk]]
            candidates = _select_top_candidates(
                new_degrees[chunk].max(), self._candidates(points, adjacency[chunk])
            )
            layer[nodes[chunk]] = self._diverse(
                points, _decode_node_ids(candidates), max_degree
            )

    def _diverse(
        self, points: np.ndarray, nodes: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select, in order, the nodes closer to the query point than to any already selected.

        Pruned nodes only backfill up to ``degree`` neighbours, leaving slots for later edges.
        """
        with np.errstate(all="ignore"):
            diffs = self._points[nodes] - points[:, None]
            dot_products = diffs @ diffs.transpose(0, 2, 1)
            occludes = (
                2 * dot_products > dot_products.diagonal(axis1=1, axis2=2)[:, :, None]
            )
        is_pruned = nodes == NO_NODE
        for rank in range(nodes.shape[1] - 1):
            remaining = slice(rank + 1, None)
            is_pruned[:, remaining] |= (
                occludes[:, rank, remaining] & ~is_pruned[:, rank, None]
            )
        order = np.argsort(is_pruned, stable=True)[:, :max_neighbours]
        is_dropped = np.take_along_axis(is_pruned, order, axis=1)
        is_dropped[:, : self.degree] = False
        return np.where(is_dropped, NO_NODE, np.take_along_axis(nodes, order, axis=1))

    def _search_layer(
        self, layer: np.ndarray, points: np.ndarray, entry_nodes: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run beam search on one layer, nearest first, until every candidate has been expanded."""
        rows = np.arange(len(points))[:, None]
        # Each query point has a visited flag for NO_NODE, followed by one for each node.
        visited = np.zeros(len(points) * (len(layer) + 1), bool)
        visited_offsets = rows * (len(layer) + 1) + 1
        visited[visited_offsets + entry_nodes] = True
        candidates = _select_top_candidates(beam, self._candidates(points, entry_nodes))
        while not (is_expanded := (candidates & 1).astype(bool)).all():
            to_expand = rows, np.argsort(is_expanded, stable=True)[:, :_NODES_PER_STEP]
            neighbours = np.where(
                is_expanded[to_expand][..., None],
                NO_NODE,
                layer[_decode_node_ids(candidates[to_expand])],
            )
            candidates[to_expand] |= 1
            neighbours = np.sort(neighbours.reshape(len(points), -1))
            flat_indices = (visited_offsets + neighbours).ravel()
            is_new = (changes(flat_indices) & ~visited.take(flat_indices)).reshape(
                neighbours.shape
            )
            visited[flat_indices] = True
            candidates = _select_top_candidates(
                beam,
                candidates,
                self._candidates(points, np.where(is_new, neighbours, NO_NODE)),
            )
        return candidates

    def _candidates(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack each query point's nodes and their squared distances into unexpanded candidates."""
        valid_indices = np.flatnonzero(nodes != NO_NODE)
        node_ids = nodes.take(valid_indices)
        dtype = np.result_type(points, self._points)
        diffs = self._points.take(node_ids, axis=0).astype(dtype, copy=False)
        diffs -= points.take(valid_indices // nodes.shape[1], axis=0)
        squared_distances = np.einsum("ij,ij->i", diffs, diffs).astype(np.float64)
        candidates = np.full(nodes.size, _NO_CANDIDATE)
        candidates[valid_indices] = (
            squared_distances.view(np.int64) & ~_LOW_BITS | node_ids << 1
        )
        return candidates.reshape(nodes.shape)


def _row_widths(num_layers: int, degree: int) -> np.ndarray:
    return np.array([2 * degree] + [degree] * (num_layers - 1))


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast to float32 for faster distance computation, if lossless and within the safe range."""
    magnitudes, (lower_bound, upper_bound) = (
        np.abs(vectors).max(axis=1),
        _FLOAT32_SAFE_RANGE,
    )
    if magnitudes.min() < lower_bound or magnitudes.max() > upper_bound:
        return vectors
    vectors_f32 = vectors.astype(np.float32)
    return vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors


def _select_top_candidates(count: int, *candidates: np.ndarray) -> np.ndarray:
    return np.sort(np.hstack(candidates))[:, :count]


def _decode_node_ids(candidates: np.ndarray) -> np.ndarray:
    return np.where(candidates == _NO_CANDIDATE, NO_NODE, (candidates & _LOW_BITS) >> 1)
