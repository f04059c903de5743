"""Operators on vectors and on whole tables, each against a plain version."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdcflow.llm import mixing, neighbours, sharding, topk


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(30)]  # repeated vectors tie
    rows += [(500, None), (501, [None] * 24), (502, [float("nan")] * 24), (503, [0.0] * 24), (504, [1.0, 2.0]), (505, [])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def usable(rows, zeros):
    return [(i, np.array(v)) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v) and (zeros or any(v))]


def plain(rows, asks, k, score):
    out = {}
    for i, v in rows:
        if asks(i):
            best = sorted((-score(v, w), j) for j, w in rows if j != i and len(v) == len(w))[:k]
            out |= {(i, n): (j, -s) for n, (s, j) in enumerate(best, 1)}
    return out


def test_top_k_is_exact(vectors):
    rows, df = vectors
    found = topk.top_k(df, F.col("vec_id") % 10 == 0, 5).collect()
    expected = plain(usable(rows, True), lambda i: i % 10 == 0, 5, lambda v, w: int(np.floor(256 * v) @ np.floor(256 * w)))
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == expected


def test_top_k_of_huge_components(spark):
    rows = [(i, [float(i) * 1e12, 1.0]) for i in range(4)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, 2)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [2, 3]


def test_full_reach_finds_the_nearest(vectors):
    rows, df = vectors
    found = neighbours.nearest(df, F.col("vec_id") % 10 == 0, 20, reach=1.0).collect()
    expected = plain(usable(rows, False), lambda i: i % 10 == 0, 20, lambda v, w: float((v * w).sum()))
    assert {k: v[0] for k, v in expected.items()} == {(r.query_id, r.rank): r.vec_id for r in found}
    assert all(r.score == pytest.approx(expected[r.query_id, r.rank][1]) for r in found)


def test_default_reach_finds_most(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(3000, 32))
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = neighbours.VantageTree(np.arange(3000), points)
    found, _ = tree.search(np.arange(100), points[:100], 20, 0.3)
    scores = points[:100] @ points.T
    scores[np.arange(100), np.arange(100)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, best)]) >= 0.9


def test_repeated_rows_count_once(spark, vectors):
    rows, df = vectors
    often = df.union(df.where("vec_id < 60")).union(df.where("vec_id < 60"))
    for search in (lambda d: topk.top_k(d, F.col("vec_id") % 10 == 0, 5),
                   lambda d: neighbours.nearest(d, F.col("vec_id") % 10 == 0, 20, reach=1.0)):
        once, more = ({(r.query_id, r.rank): r.vec_id for r in search(d).collect()} for d in (df, often))
        assert once == more


def test_empty_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert topk.top_k(none, F.lit(True)).count() == neighbours.nearest(none, F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "w " * (i % 37), ["big", "big", "mid", None, "small"][i % 5] if i % 50 else "rare") for i in range(2000)]
    rows += [(5000, None, "blank"), (5001, "", "blank"), (5002, "w " * 3000, "big")]
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")


def test_mix_meets_its_targets(documents):
    plan = mixing.plan_mix(documents, [3, 1, 2]).collect()
    again = mixing.plan_mix(documents.repartition(3), [3, 1, 2]).collect()
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, again), key=str)
    taken, largest = Counter(), Counter()
    for r in plan:
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
        assert 0 <= r.copies <= 2
    targets = {r.source: (r.target, r.source_size) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert all(t <= 2 * s for t, s in targets.values())
    assert all(abs(taken[s] - t) <= largest[s] for s, (t, _) in targets.items())
    # Sources that are not full share by weight.
    names = sorted(s for s in targets if s is not None) + [None]
    level = {round(targets[s][0] / [3, 1, 2][i % 3], 6) for i, s in enumerate(names) if targets[s][0] < 2 * targets[s][1]}
    assert len(level) == 1


def test_mixed_documents_repeat_as_planned(documents):
    copies = {r.doc_id: r.copies for r in mixing.plan_mix(documents, [3, 1, 2]).collect() if r.copies}
    mixed = mixing.mix(documents, [3, 1, 2])
    assert Counter(r.doc_id for r in mixed.collect()) == copies and mixed.columns == documents.columns


def test_mix_takes_rows_without_a_key_of_their_own(spark):
    rows = [(None, f"{i} words", "a") for i in range(40)] + [(7, f"{i} more words", "a") for i in range(40)]
    rows += [(8, "the same", "a")] * 10
    mixed = Counter(map(tuple, mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1]).collect()))
    assert 125 <= mixed.total() <= 145 and set(mixed) == set(rows) and all(n <= 2 for r, n in mixed.items() if r[0] != 8)


def test_mix_of_repeated_rows_meets_its_targets(spark):
    # At a rate under a half, an average over equal rows would take none of them.
    rows = [(1, "one two", "a")] * 100 + [(i, "one two", "b") for i in range(100)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1, 4], share=0.5)
    taken = Counter(r.source for r in mixed.collect())
    assert abs(taken["a"] - 20) <= 1 and abs(taken["b"] - 80) <= 1


def test_shards_match_the_mixture(documents):
    rows = sharding.assign_shards(documents.select("doc_id", "source"), 16).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 2003 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    per = Counter((r.source, r.shard) for r in rows)
    for source in {r.source for r in rows}:
        counts = [per[source, s] for s in range(16)]
        assert max(counts) - min(counts) <= 2


def test_empty_documents(documents):
    none = documents.limit(0)
    assert mixing.plan_mix(none, [1]).count() == sharding.assign_shards(none, 4).count() == 0
