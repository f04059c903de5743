"""Per-vehicle trajectory analyses over report rows (source column names)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.geo import haversine_km, haversine_m
from cdcflow.operators.sequences import running_count, with_previous

ORDER = ["event_time", "record_id"]


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("event_time").isNotNull())


def _seconds_between(a: str, b: str) -> F.Column:
    """b - a in (fractional) seconds."""
    return (F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))) / F.lit(1_000_000.0)


def gps_glitches(df: DataFrame, max_kph: int = 120, max_implied_kph: float = 150.0) -> DataFrame:
    """Reports with an impossible reported speed, or implied by the jump from the
    vehicle's previous report (haversine distance over elapsed hours)."""
    d = with_previous(_timed(df), ["id"], ORDER, ["lat", "lon", "event_time"])
    hours = _seconds_between("prev_event_time", "event_time") / 3600.0
    dist = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    implied = F.when(F.col("prev_event_time").isNotNull() & (hours != 0), dist / hours)
    d = d.withColumn("implied_kph", implied)
    reported = F.col("kph") > max_kph
    jumped = F.coalesce(F.col("implied_kph") > max_implied_kph, F.lit(False))
    reason = F.when(reported & jumped, "both").when(reported, "reported").when(jumped, "implied")
    return d.where(reported | jumped).select("record_id", "id", "kph", "implied_kph", reason.alias("reason"))


def stalled_episodes(df: DataFrame, min_seconds: int = 600) -> DataFrame:
    """Maximal runs of consecutive zero-speed reports lasting at least `min_seconds`."""
    d = with_previous(_timed(df), ["id"], ORDER, ["kph"])
    d = d.withColumn("_start", (F.col("kph") == 0) & (F.col("prev_kph").isNull() | (F.col("prev_kph") != 0)))
    d = running_count(d, ["id"], ORDER, "_start", "_run")
    runs = d.where(F.col("kph") == 0).groupBy("id", "_run").agg(
        F.min(F.struct("event_time", "record_id", "routeId")).alias("first"),
        F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("reports"))
    runs = runs.select("id", F.col("first.event_time").alias("start_time"), "end_time", "reports",
                       F.col("first.routeId").alias("routeId"))
    return runs.where(_seconds_between("start_time", "end_time") >= min_seconds)


def sessions(df: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Service sessions: a new one starts wherever the gap to the previous report exceeds the limit."""
    d = with_previous(_timed(df), ["id"], ORDER, ["event_time"])
    d = d.withColumn("_new", F.col("prev_event_time").isNull()
                     | (_seconds_between("prev_event_time", "event_time") > gap_seconds))
    d = running_count(d, ["id"], ORDER, "_new", "_session")
    return d.groupBy("id", "_session").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("reports"), F.count_distinct("routeId").alias("routes")).drop("_session")


def daily_distance(df: DataFrame) -> DataFrame:
    """Distance per vehicle and UTC day from consecutive reported positions."""
    d = _timed(df).withColumn("day", F.to_date("event_time"))
    w = Window.partitionBy("id", "day").orderBy(*ORDER)
    d = d.withColumn("_step", haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")))
    return d.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("reports"), F.coalesce(F.sum("_step"), F.lit(0.0)).alias("distance_km"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def bunching(df: DataFrame, max_seconds: int = 60, max_metres: float = 200.0) -> DataFrame:
    """Pairs of reports of different vehicles on one route and direction, close in time and space.

    Candidates meet on (route, direction, time bucket, latitude band), the
    bucket and band sized to the thresholds; one side is copied to the
    neighbouring buckets and bands, so every qualifying pair is found once
    and no group is paired wholesale.
    """
    lat_band = max_metres / 111_000.0 * 1.01
    base = df.where(F.col("event_time").isNotNull() & F.col("directionId").isNotNull()).select(
        "record_id", "id", "routeId", "directionId", "lat", "lon", "event_time",
        F.floor(F.unix_seconds("event_time") / max_seconds).alias("_tb"),
        F.floor(F.col("lat") / lat_band).alias("_lb"))
    a = base.select(*[F.col(c).alias(f"a_{c}") for c in base.columns])
    shifts = F.array(*[F.struct(F.lit(i).alias("dt"), F.lit(j).alias("dl")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in base.columns], F.explode(shifts).alias("_s")).select(
        "*", (F.col("b__tb") + F.col("_s.dt")).alias("k_tb"), (F.col("b__lb") + F.col("_s.dl")).alias("k_lb"))
    j = a.join(b, (F.col("a_routeId") == F.col("b_routeId")) & (F.col("a_directionId") == F.col("b_directionId"))
               & (F.col("a__tb") == F.col("k_tb")) & (F.col("a__lb") == F.col("k_lb"))
               & (F.col("a_record_id") < F.col("b_record_id")) & (F.col("a_id") != F.col("b_id")))
    secs = F.abs(F.unix_micros("b_event_time") - F.unix_micros("a_event_time")) / 1_000_000.0
    dist = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    out = j.select(F.col("a_record_id").alias("record_id_a"), F.col("b_record_id").alias("record_id_b"),
                   F.col("a_routeId").alias("routeId"), F.col("a_id").alias("id_a"), F.col("b_id").alias("id_b"),
                   dist.alias("distance_m"), secs.alias("_secs"))
    return out.where((F.col("_secs") <= max_seconds) & (F.col("distance_m") <= max_metres)).select(
        "record_id_a", "record_id_b", "routeId", "id_a", "id_b", "distance_m",
        F.floor("_secs").cast("bigint").alias("seconds_apart"))


def leader_gaps(df: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Distance from each report to its leading vehicle's report nearest in time."""
    timed = _timed(df)
    r = timed.where(F.col("leadingVehicleId").isNotNull()).select(
        "record_id", "leadingVehicleId", "lat", "lon", "event_time",
        F.floor(F.unix_seconds("event_time") / window_seconds).alias("_tb"))
    lead = timed.select(F.col("id").alias("l_id"), F.col("record_id").alias("l_record_id"),
                        F.col("lat").alias("l_lat"), F.col("lon").alias("l_lon"),
                        F.col("event_time").alias("l_time"),
                        F.explode(F.array(*[F.floor(F.unix_seconds("event_time") / window_seconds) + i
                                            for i in (-1, 0, 1)])).alias("_tb"))
    j = r.join(lead, (r["leadingVehicleId"] == lead["l_id"]) & (r["_tb"] == lead["_tb"]))
    diff_us = F.unix_micros("l_time") - F.unix_micros("event_time")
    j = j.where(F.abs(diff_us) <= window_seconds * 1_000_000)
    best = j.groupBy("record_id").agg(F.min(F.struct(
        F.abs(diff_us).alias("adiff"), F.col("l_time"), F.col("l_record_id"),
        diff_us.alias("diff"), "lat", "lon", "l_lat", "l_lon")).alias("m"))
    return best.select("record_id", F.col("m.l_record_id").alias("leader_record_id"),
                       haversine_m(F.col("m.lat"), F.col("m.lon"), F.col("m.l_lat"), F.col("m.l_lon")).alias("gap_m"),
                       (F.col("m.diff") / 1_000_000).cast("bigint").alias("seconds_apart"))


def duplicate_fixes(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Rows repeating another row in every column but the key (nulls equal)."""
    cols = [c for c in df.columns if c != key]
    groups = df.groupBy(*cols).agg(F.min(key).alias("kept_record_id"), F.count(F.lit(1)).alias("copies"))
    dup = groups.where(F.col("copies") > 1)
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(dup[c])
        cond = e if cond is None else cond & e
    return (df.join(dup, cond).where(df[key] != dup["kept_record_id"])
            .select(df[key].alias("record_id"), "kept_record_id", "copies"))
