"""A table over its life: restarts, compaction, reopening and registering."""

import datetime
import os

import pytest

from cdcflow import schemas
from cdcflow.operators.decode import conform
from cdcflow.sinks import catalog
from cdcflow.sinks.lake_table import LakeTable
from cdcflow.sources.lake import read_all_versions, read_snapshot


def report(key, route=1, kph=10, time=0):
    return (key, 7, route, "d", kph, 1, 5, 90, 1.0, 2.0, None, datetime.datetime(2024, 3, 4, 0, 0, time))


def reports(spark, *rows):
    order = ["record_id", "id", "routeid", "directionid", "kph", "predictable", "secssincereport", "heading", "lat", "lon",
             "leadingvehicleid", "event_time"]
    types = {f.name: f.dataType.simpleString() for f in schemas.SERVING_SCHEMA.fields}
    df = spark.createDataFrame(list(rows), ", ".join(f"{c} {types[c]}" for c in order))
    return df.select(*schemas.SERVING_COLUMNS)


def test_a_table_remembers_its_settings(spark, scratch):
    for name, options in (("plain", {}), ("ranged", {"key_range": 10})):
        table = LakeTable(spark, f"{scratch}/{name}", **options)
        table.upsert(reports(spark, report(1), report(25)), 0, ["event_time"])
        table.upsert(reports(spark, report(25, kph=20)), 1, ["event_time"])
        assert {(r.record_id, r.kph) for r in read_snapshot(spark, table.path).collect()} == {(1, 10), (25, 20)}
        assert read_all_versions(spark, table.path).count() == (4 if name == "plain" else 3)
    with pytest.raises(ValueError):
        LakeTable(spark, f"{scratch}/ranged", key_range=20)


def test_upsert_leaves_one_row_per_key(spark, scratch):
    table = LakeTable(spark, f"{scratch}/lake")
    table.write_version(reports(spark, report(1, time=1, kph=1), report(1, time=2, kph=2), report(2)), 0)
    table.upsert(reports(spark, report(3)), 1, ["event_time"])
    assert {(r.record_id, r.kph) for r in table.snapshot().collect()} == {(1, 2), (2, 10), (3, 10)}
    assert table.snapshot().count() == 3


def test_the_view_follows_the_lake(spark, scratch):
    first, second = (LakeTable(spark, f"{scratch}/{n}", key_range=10) for n in "ab")
    first.upsert(reports(spark, report(1)), 0, ["event_time"])
    second.upsert(reports(spark, report(2)), 0, ["event_time"])
    name = "life_" + os.path.basename(scratch).replace("-", "_")
    show = lambda t: catalog.setup_serving(spark, name, "reports", "latest", t.path, t.partition_values())
    served = lambda view: [r.record_id for r in spark.table(view).collect()]
    assert served(show(first)) == [1]
    assert served(show(second)) == [2]
    second.upsert(reports(spark, report(3)), 1, ["event_time"])
    assert served(show(second)) == [2, 3]
    catalog.teardown_serving(spark, name, "reports", "latest")


def test_whole_numbers_are_epoch_milliseconds(spark):
    row = conform(spark.createDataFrame([(1, 1709510400000)], "record_id long, event_time long")).first()
    assert row.event_time.year == 2024
