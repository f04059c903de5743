"""Approximate nearest neighbours by vantage-point trees, one per shard.

A tree splits its vectors by their distance from one of them: the nearer half
goes inside, the rest outside. A query enters the side it lies on first. By the
triangle inequality the other side can hold a closer vector only if the border
is nearer than the worst neighbour found so far; `reach` scales that test. At 1
the search is exact, and smaller values skip more.

Nearness is the inner product. One more coordinate that lifts all candidates to
the same length turns it into a distance, so any lengths will do. See `vectors`
for null and odd vectors; vectors of zeros take no part either. Repeated vectors
tie, and ties go to the smaller key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.vectors import search_blocks

LEAF = 256


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 1):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.square = squares.max(initial=0)  # of the common length
        self.lift = np.sqrt(self.square - squares)
        self.random = np.random.default_rng(seed)
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        """A leaf's rows, or (vantage point, radius, inside, outside)."""
        if len(rows) <= LEAF:
            return rows
        point = self.random.choice(rows)
        inner = self.vectors[rows] @ self.vectors[point] + self.lift[rows] * self.lift[point]
        distance = np.sqrt(np.maximum(0, 2 * (self.square - inner)))
        radius = np.median(distance)
        inside = distance <= radius
        if inside.all():  # too many at one distance to split
            inside = np.arange(len(rows)) < len(rows) // 2
            return point, None, self._split(rows[inside]), self._split(rows[~inside])
        return point, radius, self._split(rows[inside]), self._split(rows[~inside])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, reach: float):
        """The ids and scores of each query's `k` nearest found; -inf marks places that are left."""
        self.asking, self.queries, self.k, self.reach = ids, queries, k, reach
        self.query_squares = (queries**2).sum(axis=1)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(ids), k), -np.inf)
        self._visit(self.root, np.arange(len(ids)))
        return self.found, self.scores

    def _visit(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            self._compare(node, asking)
            return
        point, radius, inside, outside = node
        if radius is None:
            self._visit(inside, asking)
            self._visit(outside, asking)
            return
        border = self._distance(asking, self.queries[asking] @ self.vectors[point]) - radius
        within = border <= 0
        self._visit(inside, asking[within])
        self._visit(outside, asking[~within])
        worst = self._distance(asking, self.scores[asking, -1])
        open_ = np.abs(border) <= self.reach * worst + 1e-9
        self._visit(outside, asking[within & open_])
        self._visit(inside, asking[~within & open_])

    def _distance(self, asking: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.query_squares[asking] + self.square - 2 * inner))

    def _compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        # einsum adds up every pair alike, so equal vectors get equal scores.
        scores = np.einsum("qd,cd->qc", self.queries[asking], self.vectors[rows])
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores[ids == self.asking[asking][:, None]] = -np.inf
        scores = np.hstack([self.scores[asking], scores])
        ids = np.where(scores == -np.inf, np.iinfo(np.int64).max, np.hstack([self.found[asking], ids]))
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[asking] = np.take_along_axis(scores, best, 1)
        self.found[asking] = np.take_along_axis(ids, best, 1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, reach: float = 0.3, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Each query's `k` nearest found: query_id, rank from 1, <key>, score; ties go to the smaller key."""

    def search(query_ids, queries, ids, candidates):
        found, scores = VantageTree(ids, candidates).search(query_ids, queries, k, reach)
        real = scores > -np.inf
        return np.repeat(query_ids, real.sum(axis=1)), found[real], scores[real]

    some = vectors.where(F.exists(vector, lambda x: x != 0))
    return search_blocks(some, is_query, search, k, "double", key, vector)
