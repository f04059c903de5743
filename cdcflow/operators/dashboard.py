"""Dashboard datasets over report rows (source column names).

All are hash aggregations with map-side combine: a hot route is reduced
in every task before the shuffle, so skew costs nothing extra.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.geo import grid_cell

# Compass sectors, clockwise from north, 45 degrees each.
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _timed(df: DataFrame, time: str = "event_time") -> DataFrame:
    return df.where(F.col(time).isNotNull())


def dashboard_metrics(df: DataFrame, dims: list[str], grain: str | None, metrics: dict,
                      time: str = "event_time") -> DataFrame:
    """Aggregates by dimensions and a time bucket (`grain`: 'minute', 'hour',
    'day', ... or None for no time bucket). `metrics` maps output names to
    aggregate columns, e.g. {"reports": F.count(F.lit(1))}. Rows without a
    time are left out when a grain is given."""
    keys = [F.col(d) for d in dims]
    if grain:
        df = df.where(F.col(time).isNotNull())
        keys.append(F.date_trunc(grain, F.col(time)).alias(grain))
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in metrics.items()])


def route_hour_metrics(df: DataFrame) -> DataFrame:
    """Reports, distinct vehicles, mean and max speed per route and hour."""
    return dashboard_metrics(df, ["routeId"], "hour", {
        "reports": F.count(F.lit(1)), "vehicles": F.count_distinct("id"),
        "avg_kph": F.avg("kph"), "max_kph": F.max("kph")})


def map_grid(df: DataFrame, cell: float = 0.01) -> DataFrame:
    """Reports, vehicles and mean speed per grid cell."""
    return (df.groupBy(grid_cell(F.col("lat"), cell).alias("cell_lat"),
                       grid_cell(F.col("lon"), cell).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("id").alias("vehicles"),
                 F.avg("kph").alias("avg_kph")))


def latest_positions(df: DataFrame, vehicle: str = "id",
                     columns: list[str] | None = None) -> DataFrame:
    """Each vehicle's report with the greatest event_time (nulls lowest), then record_id."""
    columns = columns or ["record_id", "routeId", "directionId", "kph", "heading", "lat", "lon",
                          "secsSinceReport", "event_time"]
    rest = [c for c in columns if c not in ("event_time", "record_id")]
    best = df.groupBy(vehicle).agg(F.max(F.struct(
        F.col("event_time"), F.col("record_id"), *[F.col(c) for c in rest])).alias("m"))
    return best.select(vehicle, *[F.col(f"m.{c}").alias(c) for c in columns])


def busiest_routes(df: DataFrame, n: int = 10) -> DataFrame:
    """Top-n routes by report count, ties to the smaller route, with share of all rows."""
    counts = df.groupBy("routeId").agg(F.count(F.lit(1)).alias("reports"))
    # The table's row count is a scalar subquery, evaluated once, not a join.
    total = df.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("reports").desc(), F.col("routeId").asc()).limit(n)
    w = Window.orderBy(F.col("reports").desc(), F.col("routeId").asc())
    # The window runs over at most n rows, after the top-n cut.
    return top.select(F.row_number().over(w).alias("rank"), "routeId", "reports",
                      (F.col("reports") / total).alias("share"))


def speed_histogram(df: DataFrame, width: int = 10) -> DataFrame:
    """Reports per route and speed bucket of `width` kph."""
    bucket = (F.floor(F.col("kph") / width) * width).cast("int")
    return df.groupBy("routeId", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("reports"))


def heading_sector(heading) -> F.Column:
    idx = F.floor(F.pmod(heading + F.lit(22.5), F.lit(360.0)) / 45).cast("int")
    valid = heading.isNotNull() & (heading >= 0) & (heading < 360)
    return F.when(valid, F.element_at(F.array(*[F.lit(s) for s in SECTORS]), idx + 1)).otherwise("unknown")


def heading_sectors(df: DataFrame) -> DataFrame:
    """Reports per route and compass sector; missing or out-of-range headings are 'unknown'."""
    return df.groupBy("routeId", heading_sector(F.col("heading")).alias("sector")).agg(
        F.count(F.lit(1)).alias("reports"))


def direction_balance(df: DataFrame) -> DataFrame:
    """Reports per route and direction tag, with the tag's share of the route."""
    per = df.groupBy("routeId", "directionId").agg(F.count(F.lit(1)).alias("reports"))
    route = df.groupBy("routeId").agg(F.count(F.lit(1)).alias("route_reports"))
    return per.join(route, "routeId").select(
        "routeId", "directionId", "reports", (F.col("reports") / F.col("route_reports")).alias("share"))


def predictable_share_daily(df: DataFrame) -> DataFrame:
    """Per route and day: reports, flagged reports and the share flagged predictable."""
    return (_timed(df).groupBy("routeId", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("reports"), F.count("predictable").alias("flagged"),
                 F.count(F.when(F.col("predictable") == 1, 1)).alias("ones"))
            .select("routeId", "day", "reports", "flagged",
                    F.when(F.col("flagged") > 0, F.col("ones") / F.col("flagged")).alias("predictable_share")))


def active_vehicles_rollup(df: DataFrame) -> DataFrame:
    """Distinct vehicles per (route, hour) plus an all-routes row per hour (route null)."""
    return (_timed(df).rollup(F.date_trunc("hour", "event_time").alias("hour"), "routeId")
            .agg(F.count_distinct("id").alias("vehicles"), F.grouping_id().alias("g"))
            .where(F.col("g") <= 1).where(F.col("hour").isNotNull())
            .select("routeId", "hour", "vehicles"))


def route_extent(df: DataFrame) -> DataFrame:
    """Bounding box, report count and time span of each route."""
    return df.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("reports"), F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def stale_fix_share(df: DataFrame, stale_secs: int = 120) -> DataFrame:
    """Per route and day: reports, stale fixes, their share and the oldest age."""
    return (_timed(df).groupBy("routeId", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(F.col("secsSinceReport") > stale_secs, 1)).alias("stale"),
                 F.max("secsSinceReport").alias("max_secs"))
            .select("routeId", "day", "reports", "stale", (F.col("stale") / F.col("reports")).alias("stale_share"),
                    "max_secs"))

def map_tiles(df: DataFrame, low: int = 10, high: int = 16) -> DataFrame:
    """Reports, vehicles and mean speed per web map tile, for each zoom level from `low` to `high`.

    The finest tiles are counted in one pass over the reports. A tile's number
    at a coarser level is its own without the last bits, so those levels come
    from the counts, which are kept per vehicle to keep distinct vehicles exact.
    """
    scale = float(1 << high)
    x = F.floor((F.col("lon") + 180) / 360 * scale)
    y = F.floor((1 - F.asinh(F.tan(F.radians("lat"))) / F.lit(math.pi)) / 2 * scale)
    fine = (df.where(F.col("lat").between(-85.0511, 85.0511) & (F.col("lon") >= -180) & (F.col("lon") < 180))
            .groupBy(x.alias("x"), y.alias("y"), "id").agg(F.count("*").alias("reports"), F.sum("kph").alias("kph")))
    levels = fine.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in range(low, high + 1)])))
    coarser = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), high - F.col("zoom"))).cast("long").alias(f"tile_{c}")
    tile = ["zoom", "tile_x", "tile_y"]
    return (levels.groupBy("zoom", coarser("x"), coarser("y"), "id").agg(F.sum("reports").alias("reports"), F.sum("kph").alias("kph"))
            .groupBy(*tile).agg(F.sum("reports").alias("reports"), F.count("*").alias("vehicles"),
                                (F.sum("kph") / F.sum("reports")).alias("avg_kph")))
