"""Exact top-k search by inner product over integer vectors, with branch and bound.

Candidates lie in columns, one per dimension. Scores build up over a few
dimensions at a time; what the rest can still add is at most the product of
both vectors' remaining lengths. Candidates that cannot reach the k-th best
score any more are dropped, and the survivors' columns are compacted.

Components become floor(scale * x). See `vectors` for null and odd vectors. A
vector never finds its own key, and equal vectors of different keys tie.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from cdcflow.llm.vectors import search_blocks

STEP = 16  # dimensions added at a time
EXACT = 2.0**53  # up to here, doubles hold sums of integers exactly


def best_scores(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the candidates that may be among the `k` best, ties included.

    `rest[i]` holds each candidate's length from dimension i * STEP on.
    """
    alive, total = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for i, at in enumerate(range(0, len(query), STEP)):
        total = total + query[at:at + STEP] @ columns[at:at + STEP]
        more = np.sqrt(query[at + STEP:] @ query[at + STEP:]) * rest[i + 1][alive] * (1 + 1e-9)
        if len(alive) > k:
            floor = np.partition(total - more, -k)[-k]
            keep = total + more >= floor
            if keep.mean() < 0.7 or at + STEP >= len(query):
                alive, total, columns = alive[keep], total[keep], columns[:, keep]
    return alive, total


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """Each query's `k` highest scores: query_id, rank from 1, <key>, score; ties go to the smaller key."""

    def search(query_ids, queries, ids, candidates):
        queries, candidates = np.floor(queries * scale), np.floor(candidates * scale)
        largest = max(np.abs(queries).max(initial=0), np.abs(candidates).max(initial=0))
        exact = largest**2 * queries.shape[1] < EXACT
        if not exact:  # whole numbers of any size, and no bounds
            queries, candidates = ([[int(x) for x in row] for row in m] for m in (queries, candidates))
            candidates = np.array(candidates, object).reshape(len(ids), -1)
        columns = np.ascontiguousarray(candidates.T)
        if exact:
            squares = np.cumsum(columns[::-1]**2, axis=0)[::-1]
            rest = np.sqrt(np.vstack([squares[::STEP], np.zeros(len(ids))]))
        out = []
        for query_id, query in zip(query_ids, queries):
            if exact:
                at, scores = best_scores(query, columns, rest, k + np.count_nonzero(ids == query_id))  # its own are left out
            else:
                at, scores = np.arange(len(ids)), np.clip(np.array(query, object) @ columns, -2**63, 2**63 - 1)
            scores = scores.astype(np.int64)
            others = ids[at] != query_id
            at, scores = at[others], scores[others]
            first = np.lexsort((ids[at], -scores))[:k]
            out.append((np.full(len(first), query_id), ids[at[first]], scores[first]))
        return tuple(np.concatenate(x) for x in zip(*out))

    return search_blocks(vectors, is_query, search, k, "long", key, vector)
