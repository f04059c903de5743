"""Jobs over the lake read as plain files (`lake_files`: every version folder
with its completeness flag)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow import schemas
from cdcflow.operators import lake_history
from cdcflow.operators.decode import decode_changes
from cdcflow.operators.dedup import deduplicate
from cdcflow.session import read_table, reliable_checkpoint, work_path
from cdcflow.sinks import catalog
from cdcflow.sinks.clustered import read_window, write_clustered
from cdcflow.sinks.lake_table import LakeTable

TABLE = "lake_files"


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def all_versions_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete copy, superseded ones included, as the serving table sees them."""
    return lake_history.complete_rows(files(spark, folder))


def lake_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's current state: each route's newest complete folder."""
    return lake_history.current_rows(files(spark, folder))


def lake_dedup_view(spark: SparkSession, folder: str) -> DataFrame:
    """The serving query: one row per report (any stored copy), dedup = 1, in key order."""
    done = lake_history.complete_rows(files(spark, folder))
    return deduplicate(done, "record_id", columns=schemas.SERVING_COLUMNS)


def serving_dedup_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The serving dedup taking each report's copy from its newest complete version."""
    return lake_history.serving_dedup_ordered(files(spark, folder))


def rank_lake_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored copy of each report numbered newest first."""
    return lake_history.rank_copies(files(spark, folder))


def incomplete_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version folders lacking their success marker."""
    return lake_history.incomplete_versions(files(spark, folder))


def retention_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Folders deletable while keeping each route's newest two complete versions."""
    return lake_history.retention_candidates(files(spark, folder), keep=2)


def lake_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What each version changed on each route against the route's previous one."""
    return lake_history.version_diff(files(spark, folder))


def write_amplification(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rewritten against rows changed, per version."""
    return lake_history.write_amplification(files(spark, folder))


def serving_copy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose stored copies disagree, so an unordered dedup may serve a stale one."""
    return lake_history.copy_conflicts(files(spark, folder))


def lake_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far each route's newest complete version lags the newest captured change."""
    return lake_history.lake_freshness(files(spark, folder), decode_changes(read_table(spark, folder, "change_events")))


def restored(spark: SparkSession, folder: str, name: str) -> LakeTable:
    """The exported lake, written back as folders of a new table."""
    table = LakeTable(spark, f"{work_path(spark, name)}/lake")
    table.restore(files(spark, folder))
    return table


def serving_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What dashboards see as each lake version is added to the serving table."""
    table = restored(spark, folder, "serving_new_versions")
    shown = catalog.show_versions(spark, "serving_versions", "vehicle_status", "vehicle_status_dedup", table.path,
                                  table.versions(complete_only=False), table.partition_values())
    return spark.createDataFrame(shown, "version long, folders_added long, table_rows long, view_rows long")


def lake_retention_apply(spark: SparkSession, folder: str, keep: int = 2) -> DataFrame:
    """Deletes the folders the lake no longer needs; per route, what went and whether its current rows stayed."""
    table = restored(spark, folder, "lake_retention_apply")
    stored = reliable_checkpoint(table.all_versions(complete_only=False).groupBy("routeid", "version").agg(
        F.count(F.lit(1)).alias("rows")))
    before = reliable_checkpoint(table.snapshot(with_version=True).distinct())
    gone = [tuple(int(p.split("=")[1]) for p in path.split("/")[-2:]) for path in table.drop_expired(keep)]
    return lake_history.retention_report(stored, spark.createDataFrame(gone, "version long, routeid int"), before,
                                         table.snapshot(with_version=True).distinct(),
                                         table.all_versions(complete_only=False))


def lake_map_window(spark: SparkSession, folder: str, lat: tuple = (45.66, 45.70), lon: tuple = (-73.80, -73.70),
                    period: tuple = ("2024-03-11", "2024-03-18")) -> DataFrame:
    """The lake's current rows stored by place and time, and those within a map window and a period."""
    path = work_path(spark, "lake_map_window")
    write_clustered(lake_current_rows(spark, folder), path)
    return read_window(spark, path, {"lat": lat, "lon": lon, "event_time": period})
