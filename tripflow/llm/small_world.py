"""A hierarchical navigable small-world graph over unit vectors.

Every vector links to others in different directions: of its nearest ones
only those that no earlier link is nearer to. Each layer holds about a
sixteenth of the one below; a search descends through them and then keeps a
beam of the best nodes met. Searches run for a block of queries at a time.
"""

from __future__ import annotations

import numpy as np

SHRINK = 16
MOST_LINKS = 48
FIRST_BEAM, WIDEST_BEAM = 16, 256
BLOCK_ROWS = 512
# Vectors probed to find the beam, and the share of them that must be found.
PROBES, LEAST_RECALL = 512, 0.995
# Single precision searches this much below a threshold; hits are verified in
# double precision.
SLACK = 1e-4


class SmallWorld:
    """Finds the ``units`` (rows of length 1) that are near a query."""

    def __init__(self, units: np.ndarray, least: float, seed: int = 0):
        self.units, self.least = units, least
        self.vectors = units.astype(np.float32)
        rnd = np.random.default_rng(seed)
        levels = (-np.log(1 - rnd.random(len(units))) / np.log(SHRINK)).astype(int)
        self.entry = int(levels.argmax())
        self.layers = [self._links(np.flatnonzero(levels >= level)) for level in range(levels.max() + 1)]
        self.beam = self._audited_beam(rnd)

    def parts(self) -> dict:
        """Numbers and arrays to store, from which :meth:`of_parts` restores
        the graph."""
        return {name: value for name, value in vars(self).items() if name != "vectors"}

    @classmethod
    def of_parts(cls, parts: dict) -> SmallWorld:
        graph = cls.__new__(cls)
        vars(graph).update(parts, vectors=parts["units"].astype(np.float32))
        return graph

    def _links(self, members: np.ndarray) -> np.ndarray:
        """The links of one layer, a row per vector, filled up with -1."""
        own = self.vectors[members]
        between = own @ own.T
        links = np.full((len(self.vectors), MOST_LINKS), -1, np.int32)
        for start in range(0, len(members), BLOCK_ROWS):
            left = between[start : start + BLOCK_ROWS].copy()
            rows = np.arange(len(left))
            left[rows, start + rows] = -np.inf
            for place in range(MOST_LINKS):
                chosen = left.argmax(axis=1)
                some = left[rows, chosen] > -np.inf
                if not some.any():
                    break
                links[members[start + rows[some]], place] = members[chosen[some]]
                left[between[chosen] > left] = -np.inf
                left[rows, chosen] = -np.inf
        return links[:, (links >= 0).any(axis=0)]

    def _audited_beam(self, rnd: np.random.Generator) -> int:
        """The least beam that finds enough vectors from probes, each turned
        away from its vector to the least cosine that counts; 0 if none does.
        Probes have a link for certain, however rare links are."""
        nodes = rnd.permutation(len(self.units))[:PROBES]
        away = rnd.normal(size=(len(nodes), self.units.shape[1]))
        away -= (away * self.units[nodes]).sum(axis=1, keepdims=True) * self.units[nodes]
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        # a little inside the threshold, so that rounding does not matter
        cosine = min(self.least + SLACK, 1.0)
        probes = cosine * self.units[nodes] + np.sqrt(1 - cosine**2) * away
        beam = FIRST_BEAM
        while beam <= WIDEST_BEAM:
            self.beam = beam
            rows, found = self.near(probes)
            if (nodes[rows] == found).sum() >= LEAST_RECALL * len(nodes):
                return beam
            beam *= 2
        return 0

    def _search(self, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes met from ``start`` and their cosines, best first."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for no node
        nodes = np.full((len(queries), beam), -1)
        cosines = np.full((len(queries), beam), -np.inf, np.float32)
        done = np.ones((len(queries), beam), bool)
        seen[rows, start], nodes[:, 0], done[:, 0] = True, start, False
        cosines[:, 0] = (self.vectors[start] * queries).sum(axis=1)
        while len(active := np.flatnonzero(~done.all(axis=1))):
            best = done[active].argmin(axis=1)
            done[active, best] = True
            new = layer[nodes[active, best]]
            fresh = ~seen[active[:, None], new] & (new >= 0)
            seen[active[:, None], new] = True
            theirs = np.where(fresh, (self.vectors[new] @ queries[active, :, None])[:, :, 0], -np.inf)
            merged = np.concatenate([cosines[active], theirs], axis=1)
            order = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
            cosines[active] = np.take_along_axis(merged, order, axis=1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], new], axis=1), order, axis=1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), order, axis=1)
        return nodes, cosines

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) with at least the cosine that counts.

        A query whose beam holds nothing else gets a wider one, and past the
        widest it is compared with every vector, so no number of hits is too
        large. So is every query if no beam passed the audit.
        """
        asked = queries.astype(np.float32)
        left = np.arange(len(queries))
        pairs = []
        if self.beam:
            start = np.full(len(queries), self.entry)
            for layer in self.layers[:0:-1]:
                start = self._search(layer, asked, start, 1)[0][:, 0]
            beam = self.beam
            while len(left) and beam <= WIDEST_BEAM:
                nodes, cosines = self._search(self.layers[0], asked[left], start[left], beam)
                over = cosines[:, -1] >= self.least - SLACK
                row, place = np.nonzero((cosines >= self.least - SLACK) & ~over[:, None])
                a, b = left[row], nodes[row, place]
                good = np.einsum("ij,ij->i", queries[a], self.units[b]) >= self.least
                pairs.append((a[good], b[good]))
                left, beam = left[over], 2 * beam
        row, node = np.nonzero(queries[left] @ self.units.T >= self.least)
        pairs.append((left[row], node))
        return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])
