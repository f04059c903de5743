"""A dashboard that stays true when reports are corrected, moved or deleted.

The counts are kept by difference. One small table holds what each report
counts for at present, with the log position it comes from; another holds the
counts per route, period and vehicle. A change that is newer than its report's
entry takes back what the entry counted for and adds what the new image does.
So changes delivered again or out of order count once, and there is one entry
per report however often it changes.

Each row of counts notes the batch that last changed it. A batch that is run
again after a crash, whichever of the two tables it had reached, changes nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdcflow.operators.decode import decode_changes, validate
from cdcflow.session import path_exists
from cdcflow.sinks.lake_table import DELETED, POSITION_COLUMNS, LakeTable

# Reports whose entries share a folder. Keys only grow, so most batches touch few folders.
REPORTS_PER_FOLDER = 10_000_000

ENTRY = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("routeid", T.IntegerType()),
    T.StructField("period", T.TimestampType()), T.StructField("id", T.IntegerType()),
    T.StructField("kph", T.IntegerType()), T.StructField("record_range", T.LongType()),
])
COUNT = T.StructType([
    T.StructField("routeid", T.IntegerType()), T.StructField("period", T.TimestampType()),
    T.StructField("id", T.IntegerType()), T.StructField("reports", T.LongType()), T.StructField("kph_sum", T.LongType()),
])
GROUP = ["routeid", "period", "id"]


def open_tables(spark: SparkSession, path: str) -> tuple[LakeTable, LakeTable]:
    """The tables of entries and of counts under `path`."""
    entries = LakeTable(spark, f"{path}/entries", ENTRY, "record_id", "record_range", policy="mirror")
    counts = LakeTable(spark, f"{path}/counts", COUNT, ["period", "id"], "routeid",
                       order_schema=T.StructType([T.StructField("_batch", T.LongType())]))
    return entries, counts


def entry_rows(good: DataFrame, grain: str) -> DataFrame:
    """What each change makes its report count for, as (record_id, entry), newer entries being greater."""
    image = F.col("image")
    return good.select("record_id", F.struct(
        F.col("server_id").alias("_server_id"), F.col("source_file").alias("_file"), F.col("source_pos").alias("_pos"),
        F.col("source_row").alias("_row"), (F.col("op") == "d").alias(DELETED), image["routeId"].alias("routeid"),
        F.date_trunc(grain, F.timestamp_millis(image["event_time"])).alias("period"), image["id"].alias("id"),
        image["kph"].alias("kph")).alias("entry"))


def newest_entries(rows: DataFrame) -> DataFrame:
    """What each changed report counts for after its newest change."""
    return rows.groupBy("record_id").agg(F.max("entry").alias("entry")).select(
        "record_id", "entry.*", F.floor(F.col("record_id") / REPORTS_PER_FOLDER).cast("long").alias("record_range"))


def newer(new: DataFrame, old: DataFrame) -> DataFrame:
    """Pairs of new entries with the stored entry of their report, if that is not as new."""
    position = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in POSITION_COLUMNS])
    return new.alias("new").join(old.alias("old"), F.col("new.record_id") == F.col("old.record_id"), "left").where(
        F.col("old.record_id").isNull() | (position("new") > position("old")))


def summed(pairs: DataFrame, signs: dict[str, int]) -> DataFrame:
    """How pairs change the counts of their groups: 1 adds what a side counts for, -1 takes it back."""
    counted = [F.struct(*[F.col(f"{side}.{c}").alias(c) for c in [*GROUP, "kph", DELETED]], F.lit(sign).alias("sign"))
               for side, sign in signs.items()]
    rows = pairs.select(F.explode(F.array(*counted)).alias("row")).select("row.*")
    return (rows.where(~F.col(DELETED) & F.col("period").isNotNull()).groupBy(*GROUP)
            .agg(F.sum("sign").alias("reports"), F.sum(F.col("sign") * F.col("kph")).alias("kph_sum"))
            .where("reports != 0 OR kph_sum != 0"))


def add_to_counts(counts: LakeTable, change: DataFrame, batch: int, version: int) -> None:
    """Adds differences to the stored counts, but for rows that this batch has already changed."""
    stored = counts.stored_beside(change).withColumnsRenamed({"reports": "_reports", "kph_sum": "_kph_sum"})
    done = F.coalesce(F.col("_batch") >= batch, F.lit(False))
    total = lambda c: F.coalesce(F.col(f"_{c}"), F.lit(0)) + F.when(done, 0).otherwise(F.col(c))
    rows = change.join(stored, GROUP, "left").select(
        *GROUP, total("reports").alias("reports"), total("kph_sum").alias("kph_sum"), F.lit(batch).cast("long").alias("_batch"))
    counts.upsert(rows, version, ["_batch"])


def live_counts(stream: DataFrame, path: str, checkpoint: str, name: str, grain: str = "hour", inserts: bool = False,
                trigger: dict | None = None) -> StreamingQuery:
    """Starts the stream that keeps the counts under `path` current.

    By default they cover the reports as they are now. With `inserts` they cover
    all reports as first recorded: each insert or snapshot read counts once and
    for good. Then a report's changes must first arrive in their order, as a
    topic delivers them.
    """
    spark = stream.sparkSession
    entries, counts = open_tables(spark, path)
    fresh = not path_exists(spark, f"{checkpoint.rstrip('/')}/offsets")
    for table in (entries, counts):
        table.bind_stream(checkpoint, fresh)

    def process(messages: DataFrame, batch_id: int) -> None:
        good = validate(decode_changes(messages))[0]
        rows = entry_rows(good.where(F.col("op").isin("c", "r")) if inserts else good, grain).persist()
        new = newest_entries(rows).persist()
        stored, batch = entries.stored_beside(new), counts.batch_number(batch_id)
        if inserts:
            change = summed(newer(rows.distinct().select("record_id", "entry.*"), stored), {"new": 1}).persist()
        else:
            change = summed(newer(new, stored), {"new": 1, "old": -1}).persist()
        try:
            counts.write_batch(batch_id, lambda version: add_to_counts(counts, change, batch, version))
            entries.write_batch(batch_id, lambda version: entries.apply_changes(new, version))
        finally:
            for df in (change, new, rows):
                df.unpersist()

    return (stream.writeStream.queryName(name).foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def route_periods(spark: SparkSession, path: str, name: str = "hour") -> DataFrame:
    """The dashboard: reports, vehicles and mean speed of every route and period that has reports."""
    return (open_tables(spark, path)[1].snapshot().where("reports > 0").groupBy("routeid", F.col("period").alias(name))
            .agg(F.sum("reports").alias("reports"), F.count("*").alias("vehicles"),
                 (F.sum("kph_sum") / F.sum("reports")).alias("avg_kph")))
