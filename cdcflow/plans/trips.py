"""Jobs over vehicle movement: trajectories, proximity, platoons, sketches, stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.operators import graph, sketches, stops, trajectories
from cdcflow.plans.reports import reports
from cdcflow.session import read_table, work_path


def gps_glitches(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with impossible reported or implied speed."""
    return trajectories.gps_glitches(reports(spark, folder))


def stalled_vehicle_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of zero speed lasting ten minutes or more."""
    return trajectories.stalled_episodes(reports(spark, folder), 600)


def vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Service sessions separated by gaps over thirty minutes."""
    return trajectories.sessions(reports(spark, folder), 1800)


def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance each vehicle covered per day."""
    return trajectories.daily_distance(reports(spark, folder))


def vehicle_bunching(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of vehicles bunched on a route and direction (60 s, 200 m)."""
    return trajectories.bunching(reports(spark, folder), 60, 200.0)


def leader_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Headway from each report to its leader's nearest report within 120 s."""
    return trajectories.leader_gaps(reports(spark, folder), 120)


def duplicate_fix_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows repeating an earlier row's fix under a new record id."""
    return trajectories.duplicate_fixes(reports(spark, folder))


def platoon_components(spark: SparkSession, folder: str) -> DataFrame:
    """Platoons: connected components of the vehicle-follows-vehicle graph."""
    edges = reports(spark, folder).where(
        F.col("leadingVehicleId").isNotNull() & (F.col("leadingVehicleId") != F.col("id"))).select(
        F.col("id").alias("src"), F.col("leadingVehicleId").alias("dst"))
    comp = graph.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").cast("int").alias("id"), F.col("component").cast("int").alias("component"), "size")


def approx_distinct_vehicles_route_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicles per route and day from fixed-size sketches."""
    r = reports(spark, folder).where(F.col("event_time").isNotNull())
    return sketches.approx_distinct_per_group(
        r, ["routeId", F.to_date("event_time").alias("day")], "id").withColumnRenamed("estimate", "vehicles_est")


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile speed per route from mergeable summaries."""
    q = sketches.approx_quantiles(reports(spark, folder), "routeId", "kph", [0.5, 0.9, 0.99])
    return q.select("routeId", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_busiest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest 0.01-degree cells."""
    return sketches.top_cells(reports(spark, folder), 0.01, 20)


def stratified_sample_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 1% sample of every route, at least one row each."""
    return sketches.stratified_sample(reports(spark, folder), "routeId", "record_id", 0.01, seed=42)


def stop_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred stops per route: clusters of positions where vehicles stood still."""
    return stops.infer_stops(reports(spark, folder))


def track_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of whole trips, polled often enough to see every stop."""
    return read_table(spark, folder, "track_reports")


def vehicle_stop_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and the time vehicles spend at each inferred stop, per hour."""
    return stops.stop_dwell(track_reports(spark, folder))


def stop_register_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which known stops are confirmed by inferred ones, and which the register lacks."""
    return stops.check_register(track_reports(spark, folder), read_table(spark, folder, "route_stops"))


def schedule_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Each planned call at a stop with the vehicle's actual arrival and delay."""
    return stops.schedule_adherence(read_table(spark, folder, "stop_calls"), read_table(spark, folder, "route_stops"),
                                    track_reports(spark, folder))


def running_times(spark: SparkSession, folder: str) -> DataFrame:
    """Planned and real running times between neighbouring stops."""
    return stops.running_times(stops.legs(schedule_adherence(spark, folder)))


def arrival_forecast(spark: SparkSession, folder: str, since: str = "2024-03-08 00:00:00") -> DataFrame:
    """When each vehicle that has made a call reaches its next one, learnt from the trips before `since`.

    The learnt running times and the forecast's mean error, beside the timetable's,
    are written under the work folder.
    """
    work = work_path(spark, "arrival_forecast")
    calls, register, seen = read_table(spark, folder, "stop_calls"), read_table(spark, folder, "route_stops"), track_reports(spark, folder)
    earlier = seen.where(F.col("event_time") < F.lit(since).cast("timestamp"))
    stops.running_times(stops.legs(stops.schedule_adherence(calls, register, earlier))).write.parquet(f"{work}/model")
    legs = stops.legs(schedule_adherence(spark, folder)).where(F.col("planned_time") >= F.lit(since).cast("timestamp"))
    stops.forecast_arrivals(legs, spark.read.parquet(f"{work}/model")).write.parquet(f"{work}/forecast")
    made = spark.read.parquet(f"{work}/forecast")
    error = lambda c: F.avg(F.abs(F.unix_micros(c) - F.unix_micros("arrival_time")) / 1_000_000).alias(f"{c}_error")
    made.agg(F.count("arrival_time").alias("arrived"), error("forecast_time"), error("planned_time")).write.parquet(f"{work}/error")
    return made.select("call_id", "made_at", "forecast_time")
