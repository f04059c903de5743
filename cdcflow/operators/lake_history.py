"""Operators over a lake read as plain files, version folders included.

Input is a DataFrame of stored rows with a `version` column, a `complete`
flag (the folder has its success marker) and the serving columns, which is
what a listing of `version=<v>/routeid=<r>/` folders gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow import schemas

SERVING = schemas.SERVING_COLUMNS
STORED = ["version"] + SERVING


def complete_rows(files: DataFrame) -> DataFrame:
    """Rows of complete version folders, as stored (copies kept)."""
    return files.where(F.col("complete")).select(*STORED)


def current_rows(files: DataFrame) -> DataFrame:
    """Each route's newest complete folder; rows repeated whole count once.

    The chosen (route, version) pairs are one row per route; the semi-join
    against them is broadcast by adaptive execution once that size is known,
    and on a folder-partitioned lake it becomes dynamic partition pruning.
    """
    done = complete_rows(files)
    newest = done.groupBy("routeid").agg(F.max("version").alias("version"))
    return done.join(newest, ["routeid", "version"], "left_semi").select(*STORED).distinct()


def rank_copies(files: DataFrame) -> DataFrame:
    """Numbers every complete copy of each record, newest first.

    Copies repeated whole collapse first (counted map-side), the window runs
    over each record's distinct rows only, and each distinct row then takes a
    run of consecutive numbers, one per copy. A record stored many times over
    therefore never sorts all its copies in one task.
    """
    counted = complete_rows(files).groupBy(*STORED).agg(F.count(F.lit(1)).alias("_m"))
    order = [F.col("version").desc(), F.col("event_time").desc_nulls_last(), F.col("routeid").desc(),
             *[F.col(c).asc_nulls_first() for c in SERVING if c not in ("record_id", "event_time", "routeid")]]
    upto = Window.partitionBy("record_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = counted.withColumn("_end", F.sum("_m").over(upto).cast("int")).withColumn("_m", F.col("_m").cast("int"))
    return ends.select(*STORED, F.explode(F.sequence(F.col("_end") - F.col("_m") + 1, F.col("_end")))
                       .alias("copy_rank"))


def serving_dedup_ordered(files: DataFrame) -> DataFrame:
    """One row per record from its newest copy (version, event_time, routeid), in key order."""
    done = complete_rows(files)
    rest = [c for c in SERVING if c != "record_id"]
    best = done.groupBy("record_id").agg(F.max(F.struct(
        "version", F.col("event_time").alias("_t"), F.col("routeid").alias("_r"), *rest)).alias("m"))
    return best.select("record_id", *[F.col(f"m.{c}").alias(c) for c in rest],
                       F.lit(1).cast("bigint").alias("dedup")).orderBy("record_id")


def incomplete_versions(files: DataFrame) -> DataFrame:
    """Folders without a success marker, and whether a newer complete one exists."""
    folders = files.groupBy("routeid", "version").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("complete").cast("int")).alias("c"))
    newest = folders.where(F.col("c") == 1).groupBy("routeid").agg(F.max("version").alias("newest"))
    inc = folders.where(F.col("c") == 0).join(newest, "routeid", "left")
    return inc.select("routeid", "version", "rows",
                      F.coalesce(F.col("newest") > F.col("version"), F.lit(False)).alias("newer_complete"))


def retention_candidates(files: DataFrame, keep: int = 2) -> DataFrame:
    """Folders safe to delete while keeping the newest `keep` complete ones per route."""
    folders = files.groupBy("routeid", "version").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("complete").cast("int")).alias("c"))
    w = Window.partitionBy("routeid").orderBy(F.col("version").desc())
    done = folders.where(F.col("c") == 1).withColumn("rank", F.row_number().over(w))
    superseded = done.where(F.col("rank") > keep).select("routeid", "version", F.lit("superseded").alias("reason"), "rows")
    newest = done.where(F.col("rank") == 1).select("routeid", F.col("version").alias("newest"))
    stale = (folders.where(F.col("c") == 0).join(newest, "routeid")
             .where(F.col("version") < F.col("newest"))
             .select("routeid", "version", F.lit("incomplete").alias("reason"), "rows"))
    return superseded.unionByName(stale)


def _folder_rows(files: DataFrame) -> DataFrame:
    """One row per (route, version, record) of complete folders; a record held twice
    with different values is represented by its copy with the greatest event_time,
    remaining ties going to the greatest values in serving column order (nulls lowest)."""
    done = complete_rows(files).distinct()
    rest = [c for c in SERVING if c not in ("record_id", "routeid")]
    return (done.groupBy("routeid", "version", "record_id")
            .agg(F.max(F.struct(F.col("event_time").alias("_t"), *rest)).alias("m"))
            .select("routeid", "version", "record_id", *[F.col(f"m.{c}").alias(c) for c in rest]))


def version_diff(files: DataFrame) -> DataFrame:
    """Per route and version, records new (c), gone (d) or changed (u) against the
    route's previous complete version."""
    rows = _folder_rows(files)
    folders = rows.select("routeid", "version").distinct()
    w = Window.partitionBy("routeid").orderBy("version")
    pairs = folders.withColumn("prev", F.lag("version").over(w))
    cur = rows.join(pairs, ["routeid", "version"])
    prev = rows.select("routeid", F.col("version").alias("prev"), "record_id",
                       *[F.col(c).alias(f"p_{c}") for c in SERVING if c not in ("record_id", "routeid")])
    # Previous-version rows are matched to the version that follows them.
    nxt = pairs.where(F.col("prev").isNotNull()).select("routeid", "version", "prev")
    prev_rows = prev.join(nxt, ["routeid", "prev"])
    joined = cur.alias("c").join(prev_rows.alias("p"), ["routeid", "version", "record_id"], "full_outer")
    same = F.lit(True)
    for c in SERVING:
        if c in ("record_id", "routeid"):
            continue
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"p.p_{c}"))
    in_cur = F.col("c.id").isNotNull()
    in_prev = F.col("p.p_id").isNotNull()
    op = (F.when(in_cur & ~in_prev, "c").when(~in_cur & in_prev, "d")
          .when(~same, "u"))
    return joined.select("routeid", "version", "record_id", op.alias("op")).where(F.col("op").isNotNull())


def write_amplification(files: DataFrame) -> DataFrame:
    """Per version: routes written, rows written, rows changed and their ratio."""
    done = complete_rows(files).distinct()
    written = done.groupBy("version").agg(F.count_distinct("routeid").alias("routes"),
                                          F.count(F.lit(1)).alias("rows_written"))
    changed = (version_diff(files).where(F.col("op").isin("c", "u"))
               .groupBy("version").agg(F.count(F.lit(1)).alias("rows_changed")))
    out = written.join(changed, "version", "left").withColumn(
        "rows_changed", F.coalesce(F.col("rows_changed"), F.lit(0)).cast("bigint"))
    return out.select("version", "routes", "rows_written", "rows_changed",
                      F.when(F.col("rows_changed") > 0, F.col("rows_written") / F.col("rows_changed"))
                      .alias("amplification"))


def copy_conflicts(files: DataFrame) -> DataFrame:
    """Records whose complete stored copies disagree in some serving column.

    These are the records for which a dedup that keeps an arbitrary copy can
    serve a stale row. Per record: copies stored, distinct_rows (different
    value sets among them), and the oldest and newest version holding it.
    """
    done = complete_rows(files)
    rest = [c for c in SERVING if c != "record_id"]
    per_value = done.groupBy("record_id", *rest).agg(
        F.count(F.lit(1)).alias("n"), F.min("version").alias("lo"), F.max("version").alias("hi"))
    return (per_value.groupBy("record_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("lo").alias("first_version"), F.max("hi").alias("last_version"))
            .where(F.col("distinct_rows") > 1))


def lake_freshness(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Per route, its newest complete version and how far that lags the newest captured change.

    `changes` are decoded messages; those without a fault count for the route
    of their identifying image. A version number is its commit time, written
    as yyyyMMddHHmmss; one that is no such time gives null.
    """
    stored = files.where(F.col("complete")).groupBy("routeid").agg(F.max("version").alias("version"))
    captured = (changes.where(F.col("reason") == "ok").groupBy(F.col("image.routeId").alias("routeid"))
                .agg(F.timestamp_millis(F.max("source_ts_ms")).alias("newest_change")))
    commit = F.when(F.length(F.col("version").cast("string")) == 14,
                    F.try_to_timestamp(F.col("version").cast("string"), F.lit("yyyyMMddHHmmss")))
    lag = (F.unix_micros("newest_change") - F.unix_micros("commit_time")) / F.lit(1_000_000.0)
    return (stored.join(captured, "routeid", "full_outer").withColumn("commit_time", commit)
            .select("routeid", "version", "commit_time", "newest_change", lag.alias("lag_seconds")))


def retention_report(stored: DataFrame, deleted: DataFrame, before: DataFrame, after: DataFrame,
                     left: DataFrame) -> DataFrame:
    """Per route, what a deletion removed and whether the current rows are the same as before.

    `stored` has the rows of every folder before, `deleted` the removed folders,
    `before` and `after` the distinct current rows, and `left` all rows still stored.
    """
    removed = stored.join(deleted, ["routeid", "version"]).groupBy("routeid").agg(
        F.count(F.lit(1)).alias("folders_deleted"), F.sum("rows").alias("rows_deleted"))
    remaining = left.groupBy("routeid").agg(F.count_distinct("version").alias("folders_left"))
    sides = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1)))
    rows = sides.groupBy(*before.columns).agg(F.min("_after").alias("low"), F.max("_after").alias("high"))
    current = rows.groupBy("routeid").agg(
        F.max(F.when(F.col("high") == 1, F.col("version"))).alias("current_version"),
        F.sum("high").alias("current_rows"), F.every((F.col("low") == 0) & (F.col("high") == 1)).alias("unchanged"))
    out = stored.select("routeid").distinct()
    for part in (removed, remaining, current):
        out = out.join(part, "routeid", "left")
    return out.select("routeid", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                   ("folders_deleted", "rows_deleted", "folders_left")], "current_version",
                      F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
                      F.coalesce("unchanged", F.lit(True)).alias("unchanged"))
