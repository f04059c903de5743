"""Clustered files and the repair of a lake table."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow.plans import lake, trips
from cdcflow.sinks.clustered import files_of, read_window, write_clustered
from cdcflow.sinks.lake_table import LakeTable, folder_value
from cdcflow.sinks.repair import differing_ranges, repair
from test_table_life import report, reports


def test_a_small_window_reads_few_files(spark, data_dir, scratch):
    rows = lake.lake_current_rows(spark, os.path.join(data_dir, "sf0.01")).cache()
    write_clustered(rows, scratch, rows_per_file=20)
    stored = spark.read.parquet(f"{scratch}/rows")
    assert stored.exceptAll(rows).isEmpty() and stored.count() == rows.count()
    files = spark.read.parquet(f"{scratch}/files").count()
    middle = rows.approxQuantile(["lat", "lon"], [0.5, 0.6], 0)
    window = {"lat": tuple(middle[0]), "lon": tuple(middle[1]), "event_time": ("2024-03-11", "2024-03-14")}
    expected = rows.where(F.col("lat").between(*middle[0]) & F.col("lon").between(*middle[1])
                          & (F.col("lat") < middle[0][1]) & (F.col("lon") < middle[1][1])
                          & (F.col("event_time") >= "2024-03-11") & (F.col("event_time") < "2024-03-14"))
    found = read_window(spark, scratch, window)
    assert sorted(found.collect()) == sorted(expected.collect())
    assert 0 < len(files_of(spark, scratch, window)) < files / 4
    assert read_window(spark, scratch, {"lat": (0.0, 1.0)}).count() == 0


def test_repair_rewrites_only_what_differs(spark, scratch):
    table = LakeTable(spark, f"{scratch}/lake")
    table.write_version(reports(spark, *[report(k, route=k % 4) for k in range(40)], report(100, route=9)), table.reserve())
    source = reports(spark, *[report(k, route=k % 4, kph=99 if k == 1 else 10) for k in range(40) if k != 2], report(41, route=5))
    ranges = differing_ranges(table.snapshot(), source, "routeid", "record_id", 10)
    assert sorted(map(tuple, ranges.collect())) == [(1, 0), (2, 0), (5, 4), (9, 10)]
    found = {r.routeid: tuple(r)[1:] for r in repair(table, source, 10).collect()}
    assert found == {0: (0, 0, 0, 10, False), 1: (0, 0, 1, 10, True), 2: (0, 1, 0, 9, True), 3: (0, 0, 0, 10, False),
                     5: (1, 0, 0, 1, True), 9: (0, 1, 0, 0, True)}
    assert sorted(table.snapshot().collect()) == sorted(source.collect())
    assert {v for v, _ in table.folders()} == {0, 1}
    assert not any(r.rewritten for r in repair(table, source, 10).collect()) and table.versions() == [0, 1]


def test_the_listing_finds_every_complete_folder(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("line", T.StringType())])
    lines = [None, "a/b", "50%", "x y", "ü", "{1}", *map(str, range(60))]
    rows = spark.createDataFrame(list(enumerate(lines)), schema)
    table = LakeTable(spark, f"{scratch}/lake", schema, key="id", partition="line", key_range=10)
    assert table.folders() == [] and table.versions() == []
    for version in range(3):
        table.write_version(rows, version)
    names = {f"line={folder_value(line)}/key_range={i // 10}" for i, line in enumerate(lines)}
    assert table.folders() == sorted((v, name) for v in range(3) for name in names)
    # The last version loses its marker, as if its writer had died, but one of its folders has its own.
    folder = f"{scratch}/lake/version=2".removeprefix("file:")
    os.remove(f"{folder}/_SUCCESS")
    own = f"line={folder_value('a/b')}/key_range=0"
    open(f"{folder}/{own}/_SUCCESS", "w").close()
    table.refresh()
    assert table.versions() == [0, 1] and table.versions(complete_only=False) == [0, 1, 2]
    assert table.current_folders() == {name: 2 if name == own else 1 for name in names}
    assert sorted(table.snapshot().collect(), key=lambda r: r.id) == rows.orderBy("id").collect()
    assert table.expired_folders(keep=2) == [f"{table.path}/version=0/{own}"]


def test_forecasts_beat_the_timetable(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    forecast = trips.arrival_forecast(spark, folder)
    assert forecast.where("forecast_time is null or forecast_time < made_at").isEmpty()
    made = trips.schedule_adherence(spark, folder).where("status = 'arrived'").join(forecast, "call_id")
    error = lambda c: F.avg(F.abs(F.unix_micros(c) - F.unix_micros("arrival_time")))
    count, ours, planned = made.agg(F.count("*"), error("forecast_time"), error("planned_time")).first()
    assert count >= 30 and ours <= 0.7 * planned
