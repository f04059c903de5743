"""Stops inferred from where vehicles stood still, and what vehicles do at them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.geo import grid_cell, haversine_m
from cdcflow.operators.graph import connected_components
from cdcflow.operators.sequences import running_count, with_previous

CELL_DEG = 0.0005  # about 55 m of latitude
STOP = ["routeId", "stop_cell_lat", "stop_cell_lon"]
# Metres in a degree of latitude, taken a little low so that bands are never too narrow.
METRES_PER_DEGREE = 110_000.0


def _cells(df: DataFrame, cell_deg: float) -> DataFrame:
    return df.withColumn("cy", grid_cell(F.col("lat"), cell_deg)).withColumn("cx", grid_cell(F.col("lon"), cell_deg))


def stop_cells(df: DataFrame, cell_deg: float = CELL_DEG, min_reports: int = 3, min_vehicles: int = 2,
               max_kph: int = 0) -> DataFrame:
    """The grid cells (routeId, cy, cx) that make up each route's stops.

    A cell is dense when it holds at least `min_reports` stationary reports
    (kph <= max_kph) from at least `min_vehicles` vehicles; dense cells that
    touch (8-neighbourhood) on the same route form one stop, found as connected
    components. The stop is named by its smallest cell, stop_cell_lat and
    stop_cell_lon. Each cell carries its reports and the sums of their positions.
    """
    still = _cells(df.where(F.col("kph") <= max_kph), cell_deg)
    cells = still.groupBy("routeId", "cy", "cx").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("id").alias("vehicles"),
        F.sum("lat").alias("lat_sum"), F.sum("lon").alias("lon_sum"))
    dense = cells.where((F.col("reports") >= min_reports) & (F.col("vehicles") >= min_vehicles)).drop("vehicles")
    dense = dense.withColumn("vertex", F.format_string("%d:%d:%d", "routeId", "cy", "cx"))
    shifts = F.array(*[F.struct(F.lit(i).alias("dy"), F.lit(j).alias("dx"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1) if (i, j) != (0, 0)])
    nb = dense.select("routeId", "cy", "cx", "vertex", F.explode(shifts).alias("s")).select(
        "routeId", (F.col("cy") + F.col("s.dy")).alias("cy"), (F.col("cx") + F.col("s.dx")).alias("cx"),
        F.col("vertex").alias("src"))
    edges = nb.join(dense.select("routeId", "cy", "cx", F.col("vertex").alias("dst")), ["routeId", "cy", "cx"])
    comp = connected_components(edges.select("src", "dst"))
    labelled = dense.join(comp, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    names = labelled.groupBy("component").agg(F.min(F.struct("cy", "cx")).alias("low")).select(
        "component", F.col("low.cy").alias("stop_cell_lat"), F.col("low.cx").alias("stop_cell_lon"))
    return labelled.join(names, "component").select(*STOP, "cy", "cx", "reports", "lat_sum", "lon_sum")


def _centre() -> list[Column]:
    return [(F.sum("lat_sum") / F.sum("reports")).alias("lat"), (F.sum("lon_sum") / F.sum("reports")).alias("lon")]


def infer_stops(df: DataFrame, cell_deg: float = CELL_DEG, max_kph: int = 0, **density: int) -> DataFrame:
    """Stops per route: weighted centre, stationary reports, vehicles and cells."""
    cells = stop_cells(df, cell_deg, max_kph=max_kph, **density)
    # Vehicles per stop are counted from the reports, not summed over cells.
    vehicles = (_cells(df.where(F.col("kph") <= max_kph), cell_deg).join(cells.select(*STOP, "cy", "cx"), ["routeId", "cy", "cx"])
                .groupBy(*STOP).agg(F.count_distinct("id").alias("vehicles")))
    stops = cells.groupBy(*STOP).agg(*_centre(), F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("cells"))
    return stops.join(vehicles, STOP).select(*STOP, "lat", "lon", "reports", "vehicles", "cells")


def stop_dwell(df: DataFrame, gap_seconds: int = 300, cell_deg: float = CELL_DEG) -> DataFrame:
    """Time that vehicles spend within each stop, per hour in which their visits begin.

    A visit is a longest run of one vehicle's consecutive reports at one stop of
    their own route, at most `gap_seconds` apart, whatever the speed. Reports
    without a time are left out.
    """
    cells = stop_cells(df, cell_deg).select(*STOP, "cy", "cx")
    timed = df.where(F.col("event_time").isNotNull()).select("id", "routeId", "record_id", "event_time", "lat", "lon")
    placed = _cells(timed, cell_deg).join(cells, ["routeId", "cy", "cx"], "left").withColumn(
        "stop", F.when(F.col("stop_cell_lat").isNotNull(), F.struct(*STOP))).select("id", "record_id", "event_time", "stop")
    order = ["event_time", "record_id"]
    seq = with_previous(placed, ["id"], order, ["event_time", "stop"])
    gap = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    goes_on = F.col("stop").eqNullSafe(F.col("prev_stop")) & (gap <= gap_seconds * 1_000_000)
    seq = running_count(seq.withColumn("_new", ~F.coalesce(goes_on, F.lit(False))), ["id"], order, "_new", "_visit")
    visits = seq.where(F.col("stop").isNotNull()).groupBy("id", "_visit", "stop").agg(
        F.min("event_time").alias("begin"), F.max("event_time").alias("end"))
    seconds = (F.unix_micros("end") - F.unix_micros("begin")) / F.lit(1_000_000.0)
    return visits.select("id", "stop.*", F.date_trunc("hour", "begin").alias("hour"), seconds.alias("seconds")).groupBy(
        *STOP, "hour").agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("id").alias("vehicles"),
                           F.sum("seconds").alias("dwell_seconds"), F.max("seconds").alias("max_dwell_seconds"))


def check_register(df: DataFrame, register: DataFrame, max_metres: float = 100.0, cell_deg: float = CELL_DEG) -> DataFrame:
    """Compares a register of known stops with the stops inferred from reports.

    A register row is `confirmed` by the nearest inferred stop of its route
    within `max_metres`, else `not_found`, or `no_position` where it has none.
    Inferred stops that no register row is near to are `unlisted`.
    """
    inferred = stop_cells(df, cell_deg).groupBy(*STOP).agg(*_centre())
    band = max_metres / METRES_PER_DEGREE
    near_bands = F.explode(F.array(*[F.floor(F.col("lat") / band) + i for i in (-1, 0, 1)])).alias("band")
    known = register.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "routeId", "stop_id", F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), near_bands)
    pairs = known.join(inferred.withColumn("band", F.floor(F.col("lat") / band)), ["routeId", "band"]).withColumn(
        "distance_m", haversine_m(F.col("r_lat"), F.col("r_lon"), F.col("lat"), F.col("lon"))).where(
        F.col("distance_m") <= max_metres)
    nearest = pairs.groupBy("stop_id").agg(F.min(F.struct("distance_m", "stop_cell_lat", "stop_cell_lon")).alias("m"))
    status = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), "no_position")
              .when(F.col("m").isNotNull(), "confirmed").otherwise("not_found"))
    listed = register.join(nearest, "stop_id", "left").select(
        "routeId", "stop_id", "m.stop_cell_lat", "m.stop_cell_lon", status.alias("status"), "m.distance_m")
    unlisted = inferred.join(pairs.select(*STOP), STOP, "left_anti").select(
        "routeId", F.lit(None).cast("bigint").alias("stop_id"), "stop_cell_lat", "stop_cell_lon",
        F.lit("unlisted").alias("status"), F.lit(None).cast("double").alias("distance_m"))
    return listed.unionByName(unlisted)


def schedule_adherence(calls: DataFrame, register: DataFrame, df: DataFrame, early: int = 600, late: int = 1800,
                       max_metres: float = 50.0) -> DataFrame:
    """Each planned call with the vehicle's first report near the stop, from `early`
    seconds before the planned time to `late` seconds after.

    Calls and reports meet on vehicle, route and a time bucket as long as that
    window, so a call looks at two buckets of its vehicle at most.
    """
    places = register.select("stop_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    placed = calls.join(places, "stop_id", "left")
    planned = F.unix_seconds("planned_time")
    bucket = lambda seconds: F.floor(seconds / (early + late))
    wanted = placed.where(F.col("s_lat").isNotNull() & F.col("s_lon").isNotNull()).select(
        "call_id", "id", "routeId", "planned_time", "s_lat", "s_lon",
        F.explode(F.array_distinct(F.array(bucket(planned - early), bucket(planned + late)))).alias("bucket"))
    seen = df.where(F.col("event_time").isNotNull()).select(
        "id", "routeId", "event_time", "lat", "lon", bucket(F.unix_seconds("event_time")).alias("bucket"))
    after = F.unix_micros("event_time") - F.unix_micros("planned_time")
    arrivals = (wanted.join(seen, ["id", "routeId", "bucket"])
                .where(after.between(-early * 1_000_000, late * 1_000_000)
                       & (haversine_m(F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon")) <= max_metres))
                .groupBy("call_id").agg(F.min("event_time").alias("arrival_time")))
    status = (F.when(F.col("s_lat").isNull() | F.col("s_lon").isNull(), "unknown_stop")
              .when(F.col("arrival_time").isNull(), "missed").otherwise("arrived"))
    delay = (F.unix_micros("arrival_time") - F.unix_micros("planned_time")) / F.lit(1_000_000.0)
    return placed.join(arrivals, "call_id", "left").select(
        "call_id", "id", "routeId", "stop_id", "planned_time", "arrival_time", delay.alias("delay_seconds"),
        status.alias("status"))


def legs(arrivals: DataFrame, max_seconds: int = 1800) -> DataFrame:
    """Pairs of calls that a vehicle makes one after the other on a route, planned at most `max_seconds` apart.

    `arrivals` is what `schedule_adherence` gives; the earlier call's columns have the prefix `prev_`.
    """
    pairs = with_previous(arrivals, ["id", "routeId"], ["planned_time", "call_id"],
                          ["call_id", "stop_id", "planned_time", "arrival_time"], time="planned_time")
    apart = F.unix_micros("planned_time") - F.unix_micros("prev_planned_time")
    return pairs.where(apart <= max_seconds * 1_000_000).drop("_bucket")


def running_times(pairs: DataFrame) -> DataFrame:
    """Planned and real running times between neighbouring stops, over the legs whose calls were both made."""
    seconds = lambda c: (F.unix_micros(c) - F.unix_micros(f"prev_{c}")) / F.lit(1_000_000.0)
    return (pairs.where(F.col("arrival_time").isNotNull() & F.col("prev_arrival_time").isNotNull())
            .groupBy("routeId", F.col("prev_stop_id").alias("from_stop_id"), F.col("stop_id").alias("to_stop_id"))
            .agg(F.count("*").alias("runs"), F.avg(seconds("planned_time")).alias("planned_seconds"),
                 F.avg(seconds("arrival_time")).alias("running_seconds"), F.median(seconds("arrival_time")).alias("median_seconds")))


def forecast_arrivals(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """When each vehicle that has made a call will reach its next one: after the usual running
    time of that leg in `model` (see `running_times`), or the planned one where it has none."""
    known = model.select("routeId", F.col("from_stop_id").alias("prev_stop_id"), F.col("to_stop_id").alias("stop_id"), "median_seconds")
    planned = (F.unix_micros("planned_time") - F.unix_micros("prev_planned_time")) / F.lit(1_000_000.0)
    after = F.greatest(F.lit(0.0), F.coalesce("median_seconds", planned))
    made = pairs.where(F.col("prev_arrival_time").isNotNull()).join(known, ["routeId", "prev_stop_id", "stop_id"], "left")
    return made.select("call_id", F.col("prev_arrival_time").alias("made_at"),
                       F.timestamp_micros(F.unix_micros("prev_arrival_time") + (after * 1_000_000).cast("long")).alias("forecast_time"),
                       "planned_time", "arrival_time")
