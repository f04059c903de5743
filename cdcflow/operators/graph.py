"""Connected components of an undirected graph held as an edge DataFrame.

The graph shrinks round by round: every vertex joins the one that comes first
among itself and its neighbours, in an order shuffled anew for each round, and
edges then link what the vertices joined. A fixed share of the vertices is
expected to go in each round, whatever the graph's shape, so the number of
rounds grows with the logarithm of its size, also for long chains, and the
rounds together cost little more than the first. Each round is a grouped min
(combined map-side) and two joins; the edges left are checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.session import reliable_checkpoint


def _distinct_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Each edge once, whatever its direction, without loops."""
    return edges.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _leaders(edges: DataFrame, round_no: int) -> DataFrame:
    """(vertex, leader): the first among each vertex and its neighbours, in this round's order."""
    place = lambda v: F.struct(F.xxhash64(F.lit(round_no), v).alias("place"), F.col(v).alias("v"))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.groupBy("a").agg(F.min(place("b")).alias("first"))
            .select(F.col("a").alias("vertex"), F.least("first", place("a"))["v"].alias("leader")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Returns (vertex, component) with component the smallest vertex id in it.

    Runs until no edge is left; there is no round limit, so the result is
    exact for any graph.
    """
    left = reliable_checkpoint(_distinct_edges(edges, src, dst))
    rounds = [_leaders(left, 0)]
    while not left.isEmpty():
        a, b = (rounds[-1].select(F.col("vertex").alias(v), F.col("leader").alias(f"{v}_leader")) for v in "ab")
        left = reliable_checkpoint(_distinct_edges(left.join(a, "a").join(b, "b"), "a_leader", "b_leader"))
        rounds.append(_leaders(left, len(rounds)))
    # Backwards, each round's leaders learn where the later rounds led them.
    found = rounds.pop()
    for leaders in reversed(rounds):
        later = found.select(F.col("vertex").alias("leader"), F.col("leader").alias("last"))
        found = leaders.join(later, "leader", "left").select("vertex", F.coalesce("last", "leader").alias("leader"))
    found = reliable_checkpoint(found)
    names = found.groupBy("leader").agg(F.min("vertex").alias("component"))
    return found.join(names, "leader").select("vertex", "component")
