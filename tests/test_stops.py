"""Stops found in reports made up for the test."""

import datetime as dt
import os

import pytest

from cdcflow.operators.stops import check_register, infer_stops, stop_dwell
from cdcflow.plans import stops_sql, trips
from compare import duck, rows_of, same_rows

START = dt.datetime(2024, 3, 5, 7, 58)


def made_up_reports(spark):
    """Two vehicles that stand at two stops of route 1, and one breakdown that no other vehicle shares."""
    rows, key = [], 0
    for vehicle in (10, 11):
        for lat, seconds in ((45.00012, 0), (45.00012, 60), (45.00055, 120), (45.01012, 600), (45.01012, 660)):
            key += 1
            rows.append((key, vehicle, 1, 0, lat, -73.00012, START + dt.timedelta(seconds=seconds)))
    rows += [(100 + i, 12, 1, 0, 45.05, -73.0, START) for i in range(5)]
    return spark.createDataFrame(rows, "record_id long, id int, routeId int, kph int, lat double, lon double, event_time timestamp")


def test_known_stops_are_found(spark):
    stops = {r["stop_cell_lat"]: r for r in infer_stops(made_up_reports(spark), min_reports=2).collect()}
    assert {k: (r["reports"], r["vehicles"], r["cells"]) for k, r in stops.items()} == {
        90000: (6, 2, 2), 90020: (4, 2, 1)}
    assert abs(stops[90020]["lat"] - 45.01012) < 1e-9


def test_visits_end_at_gaps_and_count_in_their_first_hour(spark):
    rows = {r["stop_cell_lat"]: r for r in stop_dwell(made_up_reports(spark)).collect()}
    # The second cell of the first stop has too few reports here, so visits last from the first report to the second.
    assert (rows[90000]["visits"], rows[90000]["dwell_seconds"], rows[90000]["hour"]) == (2, 120.0, dt.datetime(2024, 3, 5, 7))
    assert (rows[90020]["visits"], rows[90020]["max_dwell_seconds"], rows[90020]["hour"]) == (2, 60.0, dt.datetime(2024, 3, 5, 8))


def test_register_rows_and_unlisted_stops(spark):
    register = spark.createDataFrame([(1, 1, 45.0003, -73.0001), (2, 1, 45.2, -73.0), (3, 1, None, -73.0), (4, 2, 45.0101, -73.0001)],
                                     "stop_id long, routeId int, lat double, lon double")
    found = check_register(made_up_reports(spark), register).collect()
    assert {(r["stop_id"], r["status"], r["stop_cell_lat"]) for r in found} == {
        (None, "unlisted", 90020), (1, "confirmed", 90000), (2, "not_found", None), (3, "no_position", None),
        (4, "not_found", None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_register_check_matches_reference_sql_to_the_micrometre(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got, want = rows_of(trips.stop_register_check(spark, path)), duck(path, stops_sql.STOP_REGISTER_CHECK_SQL)
    rounded = lambda rows: [(*r[:-1], None if r[-1] is None else round(r[-1], 6)) for r in rows]
    ok, msg = same_rows(rounded(got), rounded(want))
    assert ok, msg
