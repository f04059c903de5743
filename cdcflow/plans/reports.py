"""Jobs over the source table of vehicle reports: dashboards and map layers.

Each job takes the folder holding the tables and returns a DataFrame; the
table is read from `<folder>/vehicle_reports.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow import schemas
from cdcflow.operators import dashboard, dedup
from cdcflow.operators.decode import conform
from cdcflow.session import read_table, work_path
from cdcflow.sinks import catalog

TABLE = "vehicle_reports"


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def route_hour_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard dataset: reports, vehicles, mean and max speed per route-hour."""
    return dashboard.route_hour_metrics(reports(spark, folder))


def map_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Map layer: reports, vehicles and mean speed per 0.01-degree cell."""
    return dashboard.map_grid(reports(spark, folder), 0.01)


def latest_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Map layer: each vehicle's last known report."""
    return dashboard.latest_positions(reports(spark, folder))


def busiest_routes_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Overview panel: the ten routes with the most reports."""
    return dashboard.busiest_routes(reports(spark, folder), 10)


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Speed distribution per route in 10 kph buckets."""
    return dashboard.speed_histogram(reports(spark, folder), 10)


def heading_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Direction rose: reports per compass sector and route."""
    return dashboard.heading_sectors(reports(spark, folder))


def direction_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per route and direction tag with the tag's share."""
    return dashboard.direction_balance(reports(spark, folder))


def predictable_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reports flagged predictable per route and day."""
    return dashboard.predictable_share_daily(reports(spark, folder))


def active_vehicles_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active vehicles per hour, per route and over all routes."""
    return dashboard.active_vehicles_rollup(reports(spark, folder))


def route_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's bounding box, report count and time span."""
    return dashboard.route_extent(reports(spark, folder))


def stale_fix_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stale fixes per route and day."""
    return dashboard.stale_fix_share(reports(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten source rows in key order, to check the table is live."""
    return dedup.preview(reports(spark, folder), 10, ["record_id"])


def extract_source(spark: SparkSession, source: DataFrame, path: str, table: str) -> DataFrame:
    """Copies the source table into the lake: conformed to the serving schema,
    written partitioned by route (rebalanced so a hot route is split over
    writers) and registered as `table`. `source` is typically read_jdbc(...)
    split into record_id ranges."""
    conformed = conform(source, schema=schemas.SERVING_SCHEMA)
    catalog.write_partitioned(conformed, path, "routeid")
    catalog.register_folder_table(spark, table, path)
    return spark.table(table).select(*schemas.SERVING_COLUMNS)


def source_table_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The source table copied into the lake in the serving schema (kph fifth,
    lower-case names), partitioned by route and registered."""
    work = work_path(spark, "source_extract")
    name = "source_extract_" + os.path.basename(work).rsplit("-", 1)[-1]
    return extract_source(spark, reports(spark, folder), f"{work}/lake", name)


def map_tile_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Map layers from city to street level, in the tiles of web street maps."""
    return dashboard.map_tiles(reports(spark, folder))
