"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so each layer is a prefix of the nodes and its edges
are stored in one flat array with a fixed number of slots per node. Searches and insertions run in
batches, so NumPy vectorises each step over hundreds of vectors.
"""

from dataclasses import dataclass

import numpy as np

_NO_NODE = -1
_BATCH_SIZE = 256
_DESCENT_WIDTH = 8
"""Beam width in upper layers. Multiple entry points avoid getting stuck in one tight cluster."""
_EMPTY_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW index: the vectors and one adjacency array per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Index randomly ordered vectors. Each layer is 1/``degree`` the size of the one below."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        slots = np.full(
            degree * (sum(layer_sizes) + layer_sizes[0]), _NO_NODE, np.int32
        )
        graph = cls.from_flat(vectors, slots, layer_sizes)
        inserted = 1
        for level in reversed(range(len(layer_sizes))):
            while inserted < layer_sizes[level]:
                batch = np.arange(
                    inserted,
                    min(2 * inserted, inserted + _BATCH_SIZE, layer_sizes[level]),
                )
                graph._insert(batch, level, beam_width)
                inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, slots: np.ndarray, layer_sizes: list[int]
    ) -> "Graph":
        """Create a graph from its flattened layers. The bottom layer has twice the slots per node."""
        cumulative_sizes = np.cumsum([2 * layer_sizes[0], *layer_sizes[1:]])
        parts = np.split(
            slots, cumulative_sizes[:-1] * (len(slots) // cumulative_sizes[-1])
        )
        layers = [part.reshape(size, -1) for part, size in zip(parts, layer_sizes)]
        # Single precision is enough for traversal once typical inner products are scaled to near 1.
        scaled = vectors / np.median(np.abs(vectors).max(axis=1))
        return cls(scaled.clip(-1e15, 1e15).astype(np.float32), layers)

    def flat(self) -> tuple[np.ndarray, list[int]]:
        return np.concatenate(self.layers, axis=None), [
            len(layer) for layer in self.layers
        ]

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to ``beam_width`` nodes per query by descending inner product, padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points = self._beam(layer, batch, entry_points, _DESCENT_WIDTH)
            results.append(self._beam(self.layers[0], batch, entry_points, beam_width))
        return np.concatenate(results)

    def _insert(self, batch: np.ndarray, level: int, beam_width: int) -> None:
        queries = self.vectors[batch]
        candidates = np.zeros((len(batch), 1), np.int32)
        for layer in self.layers[:level:-1]:
            candidates = self._beam(layer, queries, candidates, _DESCENT_WIDTH)
        for layer in self.layers[level::-1]:
            candidates = self._beam(layer, queries, candidates, beam_width)
            neighbours = self._select(batch, candidates, layer.shape[1])
            layer[batch, : neighbours.shape[1]] = neighbours
            self._link_back(layer, batch, neighbours)

    def _beam(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer, keeping the top ``beam_width`` nodes per query.

        A beam entry packs the negated score, the node and an "expanded" bit into one integer, so a
        single sort merges in new nodes.
        """
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = True
        results = np.full((len(queries), beam_width), _EMPTY_KEY)
        active = np.arange(len(queries))
        beams = results
        nodes = entry_points
        while len(active):
            visit_indices = active[:, None], nodes
            score_bits = (-self._products(queries[active], nodes)).view(np.int32)
            score_keys = (score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)).astype(np.int64)
            new_entries = np.where(
                visited[visit_indices], _EMPTY_KEY, score_keys << 32 | nodes << 1
            )
            visited[visit_indices] = True
            beams = np.sort(np.concatenate((beams, new_entries), axis=1), axis=1)[
                :, :beam_width
            ]

            best_index = (beams & 1).argmin(axis=1)
            best = beams[np.arange(len(active)), best_index]
            beams[np.arange(len(active)), best_index] = best | 1
            if (finished := best & 1 == 1).any():
                results[active[finished]] = beams[finished]
                active = active[~finished]
                beams = beams[~finished]
                best = best[~finished]
            nodes = layer[(best & 0xFFFFFFFF) >> 1]
        return np.where(
            results == _EMPTY_KEY, _NO_NODE, (results & 0xFFFFFFFF) >> 1
        ).astype(np.int32)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours with the diversity heuristic, then backfill with the nearest others."""
        valid = candidates != _NO_NODE
        scores = np.where(
            valid, self._products(self.vectors[nodes], candidates), -np.inf
        )
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates, scores = (
            np.take_along_axis(a, order, 1) for a in (candidates, scores)
        )
        vectors = self.vectors[candidates]
        rows = np.arange(len(nodes))
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        eligible = candidates != _NO_NODE
        diverse = np.zeros(candidates.shape, bool)
        for _ in range(max_degree):
            selected = eligible.argmax(axis=1)
            diverse[rows, selected] |= eligible[rows, selected]
            eligible[rows, selected] = False
            eligible &= ~dominates[rows, selected]
        return np.take_along_axis(
            candidates, np.argsort(~diverse, kind="stable")[:, :max_degree], 1
        )

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges by reselecting each neighbour's edges from its existing and new ones."""
        rows, slots = np.nonzero(neighbours != _NO_NODE)
        order = np.argsort(neighbours[rows, slots], kind="stable")
        sources = batch[rows[order]]
        targets, starts, counts = np.unique(
            neighbours[rows, slots][order], return_index=True, return_counts=True
        )
        # Bucket targets by their number of incoming edges to minimise padding.
        padded_sizes = 4 ** np.ceil(np.log2(counts) / 2).astype(int)
        for size in np.unique(padded_sizes):
            bucket = np.flatnonzero(padded_sizes == size)
            offsets = np.arange(size)
            for chunk in np.split(bucket, range(_BATCH_SIZE, len(bucket), _BATCH_SIZE)):
                incoming = sources.take(starts[chunk, None] + offsets, mode="clip")
                incoming[offsets >= counts[chunk, None]] = _NO_NODE
                candidates = np.concatenate((layer[targets[chunk]], incoming), axis=1)
                layer[targets[chunk]] = self._select(
                    targets[chunk], candidates, layer.shape[1]
                )

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
