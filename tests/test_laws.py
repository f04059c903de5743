"""Laws of jobs whose exact rows are not fixed: the serving dedup, copy ranks,
change encoding and schema inference, checked on the tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cdcflow import schemas
from cdcflow.plans import lake, loads
from cdcflow.session import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_view_laws(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    out = lake.lake_dedup_view(spark, path)
    rows = out.collect()
    ids = [r["record_id"] for r in rows]
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    assert all(r["dedup"] == 1 for r in rows)
    done = read_table(spark, path, "lake_files").where("complete").select(*schemas.SERVING_COLUMNS)
    assert set(ids) == {r[0] for r in done.select("record_id").distinct().collect()}
    stored = {tuple(r) for r in done.collect()}
    assert all(tuple(r)[:12] in stored for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_copy_rank_laws(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    ranked = lake.rank_lake_copies(spark, path)
    per = ranked.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("copy_rank").alias("lo"), F.max("copy_rank").alias("hi"),
        F.count_distinct("copy_rank").alias("distinct"),
        F.max("version").alias("newest"), F.max(F.when(F.col("copy_rank") == 1, F.col("version"))).alias("first"))
    bad = per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("distinct") != F.col("n"))
                    | (F.col("first") != F.col("newest")))
    assert bad.count() == 0
    assert ranked.count() == read_table(spark, path, "lake_files").where("complete").count()


def _infer(value):
    """JSON inference rules for one value: (type or nested dict of field types)."""
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "string"
    if value is None:
        return None
    if isinstance(value, list):
        merged = None
        for v in value:
            merged = _merge(merged, _infer(v))
        return ["array", merged]
    return {k: _infer(v) for k, v in value.items()}


def _merge(a, b):
    if a is None:
        return b
    if b is None:
        return a
    if isinstance(a, dict) and isinstance(b, dict):
        return {k: _merge(a.get(k), b.get(k)) for k in set(a) | set(b)}
    if isinstance(a, list) and isinstance(b, list):
        return ["array", _merge(a[1], b[1])]
    if {a, b} == {"bigint", "double"}:
        return "double"
    return a if a == b else "string"


def _leaves(t, prefix=""):
    if isinstance(t, dict):
        for k, v in t.items():
            yield from _leaves(v, f"{prefix}{k}.")
    elif isinstance(t, list):
        yield from _leaves(t[1], prefix)
    else:
        yield prefix.rstrip("."), t or "string"


def test_inferred_schema_matches_plain_inference(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    bodies = [r["body"] for r in read_table(spark, path, "schema_samples").collect()]
    merged = None
    for b in bodies:
        merged = _merge(merged, _infer(json.loads(b)))
    want = dict(_leaves(merged))
    got = {r["field_path"]: r["type"] for r in loads.infer_envelope_schema(spark, path).collect()}
    assert got == want
