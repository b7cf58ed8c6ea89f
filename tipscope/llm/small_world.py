"""Hierarchical navigable small-world graphs, searched for many queries at once."""

from __future__ import annotations

import numpy as np

#: Neighbours of a node, and the share of a layer's nodes that the layer above keeps.
DEGREE, LAYER_RATIO = 16, 16
#: Nodes inserted together.
BATCH = 1024


def _top(ids: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-near, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


class SmallWorld:
    """A graph over unit vectors in which close vectors are a few steps apart.

    Nodes come in a random order. Layer 0 holds all of them and each layer
    above only the first sixteenth of the one below, so a search covers most
    of the way in the small upper layers.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.vectors = vectors[self.order]
        sizes = [len(vectors)]
        while sizes[-1] > LAYER_RATIO * 4:
            sizes.append(-(-sizes[-1] // LAYER_RATIO))
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.insert(0, self._layer(size))

    def _layer(self, size: int) -> np.ndarray:
        links = np.full((size, DEGREE), -1)
        done = 0
        while done < size:
            end = min(size, done + min(BATCH, max(64, done)))
            new = self.vectors[done:end]
            near = new @ new.T
            np.fill_diagonal(near, -np.inf)
            ids = np.broadcast_to(np.arange(done, end), near.shape)
            ids, near = _top(ids, near, 2 * DEGREE)
            if done:
                start = self._descend(new, done)
                more, more_near = self._search(links[:done], new, start, 2 * DEGREE)
                ids, near = np.concatenate([ids, more], 1), np.concatenate([near, more_near], 1)
            links[done:end] = self._spread(ids, near)
            # Each chosen neighbour hears of the new node and keeps its best spread.
            at, node = links[done:end].ravel(), np.repeat(np.arange(done, end), DEGREE)
            at, node = at[at >= 0], node[at >= 0]
            order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[at], self.vectors[node]), at))
            at, node = at[order], node[order]
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else at
            nth = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
            heard = np.full((len(first), DEGREE), -1)
            row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
            heard[row[nth < DEGREE], nth[nth < DEGREE]] = node[nth < DEGREE]
            if len(first):
                touched = at[first]
                ids = np.concatenate([links[touched], heard], 1)
                near = np.einsum("ijk,ik->ij", self.vectors[ids], self.vectors[touched])
                links[touched] = self._spread(ids, np.where(ids < 0, -np.inf, near))
            done = end
        return links

    def _spread(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Neighbours in different directions: one is passed over if a chosen one is closer to it than the node is.

        Places left over go to the closest of those passed over.
        """
        ids, near = _top(ids, near, ids.shape[1])
        ids = np.where(np.isinf(near), -1, ids)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        points = self.vectors[ids]
        between = np.einsum("ijk,ilk->ijl", points, points)
        chosen = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            hidden = (chosen & (between[:, j] > near[:, j, None])).any(axis=1)
            chosen[:, j] = (ids[:, j] >= 0) & ~hidden & (chosen.sum(axis=1) < DEGREE)
        rank = np.where(chosen, 0, np.where(ids >= 0, 1, 2))
        order = np.argsort(rank, axis=1, kind="stable")[:, :DEGREE]
        out = np.full((len(ids), DEGREE), -1)
        out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
        return out

    def _descend(self, queries: np.ndarray, limit: int) -> np.ndarray:
        """Closest node that the layers built so far know, among the first ``limit`` nodes."""
        start = np.zeros(len(queries), np.int64)
        for links in reversed(self.layers):
            if len(links) <= limit:
                start = self._search(links, queries, start, 4)[0][:, 0]
        return start

    def _search(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest nodes found for each query, best first; -1 where fewer were."""
        ids = np.full((len(queries), beam), -1)
        near = np.full((len(queries), beam), -np.inf)
        ids[:, 0], near[:, 0] = start, np.einsum("ij,ij->i", queries, self.vectors[start])
        if own is not None and beam > 1:
            ids[:, 1] = np.where(own == start, -1, own)
            near[:, 1] = np.where(own == start, -np.inf, np.einsum("ij,ij->i", queries, self.vectors[own]))
        fresh = ids >= 0
        live = np.arange(len(queries))
        while len(live):
            own, own_near, own_fresh = ids[live], near[live], fresh[live]
            at = own_fresh.argmax(axis=1)
            rows = np.arange(len(live))
            own_fresh[rows, at] = False
            step = links[own[rows, at]]
            known = (step < 0) | (step >= len(links)) | (step[:, :, None] == own[:, None, :]).any(axis=2)
            step_near = np.einsum("ijk,ik->ij", self.vectors[step], queries[live])
            step_near[known] = -np.inf
            both = np.concatenate([own_near, step_near], 1)
            order = np.argsort(-both, axis=1, kind="stable")[:, :beam]
            pick = lambda a, b: np.take_along_axis(np.concatenate([a, b], 1), order, 1)
            near[live] = np.take_along_axis(both, order, 1)
            ids[live] = np.where(np.isinf(near[live]), -1, pick(own, step))
            fresh[live] = pick(own_fresh, ~known)
            live = live[fresh[live].any(axis=1)]
        return ids, near

    def search(self, queries: np.ndarray, beam: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the closest vectors found for each query and their cosines; -1 where fewer were.

        Queries that are indexed themselves give their positions as ``own``,
        from which the search then starts too.
        """
        start = self._descend(queries, len(self.vectors))
        ids, near = self._search(self.layers[0], queries, start, beam, None if own is None else np.argsort(self.order)[own])
        return np.where(ids < 0, -1, self.order[ids]), near
