"""Approximate and sampled jobs against brute-force answers on real tables."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cdcflow.plans import trips
from cdcflow.plans.reports import reports

FOLDERS = ["sf0.01", "odd"]


def _rows(spark, path):
    return reports(spark, path).select("record_id", "id", "routeId", "kph", "lat", "lon", "event_time").collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_vehicles_within_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    exact = defaultdict(set)
    for r in _rows(spark, path):
        if r["event_time"] is not None:
            exact[(r["routeId"], r["event_time"].date())].add(r["id"])
    got = {(r["routeId"], r["day"]): r["vehicles_est"] for r in
           trips.approx_distinct_vehicles_route_day(spark, path).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_speed_quantiles_rank_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    by_route = defaultdict(list)
    for r in _rows(spark, path):
        by_route[r["routeId"]].append(r["kph"])
    out = {r["routeId"]: r for r in trips.approx_speed_quantiles(spark, path).collect()}
    assert set(out) == set(by_route)
    for route, values in by_route.items():
        values.sort()
        n = len(values)
        assert out[route]["reports"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[route][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_busiest_cells_bounds(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = _rows(spark, path)
    counts = Counter((math.floor(r["lat"] / 0.01), math.floor(r["lon"] / 0.01)) for r in rows)
    n = len(rows)
    top = sorted(counts.values(), reverse=True)
    c20 = top[19] if len(top) >= 20 else top[-1]
    got = trips.approx_busiest_cells(spark, path).collect()
    assert len(got) == min(20, len(counts))
    cells = {(r["cell_lat"], r["cell_lon"]): r["reports_est"] for r in got}
    for cell, est in cells.items():
        assert counts[cell] >= c20 - 0.001 * n
        assert abs(est - counts[cell]) <= 0.001 * n
    for cell, c in counts.items():
        if c > c20 + 0.001 * n:
            assert cell in cells


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_bounds(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    per_route = Counter(r["routeId"] for r in _rows(spark, path))
    a = trips.stratified_sample_by_route(spark, path)
    b = trips.stratified_sample_by_route(spark, path)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    assert len({r["record_id"] for r in rows_a}) == len(rows_a)
    kept = Counter(r["routeId"] for r in rows_a)
    assert set(kept) == set(per_route)
    for route, n in per_route.items():
        assert abs(kept[route] - max(1, 0.01 * n)) <= 3 * math.sqrt(0.0099 * n) + 1
    src = {tuple(r) for r in reports(spark, path).collect()}
    assert all(tuple(r) in src for r in rows_a)


def test_infer_envelope_schema_lists_leaves(spark, data_dir):
    from cdcflow.plans.loads import infer_envelope_schema
    got = {r["field_path"]: r["type"] for r in
           infer_envelope_schema(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert got["payload.after.kph"] == "bigint"
    assert got["payload.after.lat"] == "double"
    assert got["payload.op"] == "string"
    assert "schema.fields.field" in got
