"""Streaming dashboard feeds kept current as changes arrive.

Aggregations run as Structured Streaming stateful operators in update
mode; each micro-batch's updated groups are upserted into a keyed,
versioned table (`LakeTable`), so the dashboard reads a consistent
snapshot and a restart resumes from the checkpoint's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdcflow.functions.envelope import serving_columns
from cdcflow.operators.decode import decode_changes
from cdcflow.session import path_exists
from cdcflow.sinks.lake_table import LakeTable

ROUTE_MINUTE_STATE = T.StructType([
    T.StructField("routeid", T.IntegerType()), T.StructField("minute", T.TimestampType()),
    T.StructField("id", T.IntegerType()), T.StructField("reports", T.LongType()),
    T.StructField("kph_sum", T.LongType()),
])

LATEST_POSITION = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("record_id", T.LongType()),
    T.StructField("routeid", T.IntegerType()), T.StructField("kph", T.IntegerType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("vehicle_bucket", T.IntegerType()),
])

CHANGE_RATE = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("kind", T.StringType()),
    T.StructField("messages", T.LongType()), T.StructField("bytes", T.LongType()),
])

# Folders the latest-position table spreads vehicles over.
VEHICLE_BUCKETS = 16


def _upsert_each_batch(table: LakeTable):
    def process(batch: DataFrame, batch_id: int) -> None:
        def write(version: int) -> None:
            if table.is_complete(version):
                # Written before a crash. Spark commits a batch's state only once its rows have been read.
                batch.write.format("noop").mode("overwrite").save()
            else:
                table.upsert(batch.withColumn("_batch", F.lit(version)), version, ["_batch"])

        table.write_batch(batch_id, write)
    return process


def _start(df: DataFrame, table: LakeTable, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    table.bind_stream(checkpoint, fresh=not path_exists(table.spark, f"{checkpoint.rstrip('/')}/offsets"))
    return (df.writeStream.queryName(name).outputMode("update").foreachBatch(_upsert_each_batch(table))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def route_minute_counts(stream: DataFrame, table: LakeTable, checkpoint: str, name: str,
                        trigger: dict | None = None, redelivery_horizon: str | None = None) -> StreamingQuery:
    """Reports per route and event-time minute, late changes included.

    A redelivered change (same log position and key) counts once: streaming
    deduplication keeps the change ids in the state store. By default the
    state keeps every change id, so the count is exact however late a copy
    arrives. With `redelivery_horizon` (e.g. "1 day") copies are matched only
    within that much broker time of the first delivery, which bounds the
    state; event-time minutes are never cut off either way.
    """
    d = decode_changes(stream)
    ok = d.where((F.col("reason") == "ok") & F.col("op").isin("c", "r") & F.col("after.event_time").isNotNull())
    rows = ok.select("timestamp", "server_id", "source_file", "source_pos", "source_row", "record_id",
                     *serving_columns("after")[1:])
    change = ["server_id", "source_file", "source_pos", "source_row", "record_id"]
    if redelivery_horizon:
        rows = rows.withWatermark("timestamp", redelivery_horizon).dropDuplicatesWithinWatermark(change)
    else:
        rows = rows.dropDuplicates(change)
    agg = (rows.groupBy("routeid", F.date_trunc("minute", "event_time").alias("minute"), "id")
           .agg(F.count(F.lit(1)).alias("reports"), F.sum("kph").cast("bigint").alias("kph_sum")))
    return _start(agg, table, checkpoint, name, trigger)


def route_minute_view(table: LakeTable) -> DataFrame:
    """The dashboard rows from the per-vehicle state table."""
    return (table.snapshot().groupBy("routeid", "minute")
            .agg(F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("vehicles"),
                 (F.sum("kph_sum") / F.sum("reports")).alias("avg_kph")))


def latest_positions(stream: DataFrame, table: LakeTable, checkpoint: str, name: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Each vehicle's latest image: greatest event_time (nulls lowest), then log position."""
    d = decode_changes(stream)
    ok = d.where((F.col("reason") == "ok") & F.col("op").isin("c", "r", "u"))
    agg = ok.groupBy(F.col("after.id").alias("id")).agg(F.max(F.struct(
        F.col("after.event_time").alias("t"), "source_file", "source_pos", "source_row",
        F.col("after.record_id").alias("record_id"), F.col("after.routeId").alias("routeid"),
        F.col("after.kph").alias("kph"), F.col("after.lat").alias("lat"),
        F.col("after.lon").alias("lon"))).alias("m"))
    out = agg.select("id", "m.record_id", "m.routeid", "m.kph", "m.lat", "m.lon",
                     F.timestamp_millis("m.t").alias("event_time"),
                     F.pmod(F.col("id"), F.lit(VEHICLE_BUCKETS)).alias("vehicle_bucket"))
    table.even_folders = True
    return _start(out, table, checkpoint, name, trigger)


def message_kind(d: DataFrame) -> F.Column:
    return (F.when(F.col("tombstone"), "tombstone").when(F.col("reason") == "ok", F.col("op"))
            .otherwise("rejected"))


def change_rate_hourly(stream: DataFrame, table: LakeTable, checkpoint: str, name: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Messages and bytes per hour of broker arrival and kind (op, tombstone, rejected)."""
    d = decode_changes(stream)
    agg = (d.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), message_kind(d).alias("kind"))
           .agg(F.count(F.lit(1)).alias("messages"), F.sum("value_bytes").cast("bigint").alias("bytes")))
    return _start(agg, table, checkpoint, name, trigger)


def late_changes(stream: DataFrame, path: str, checkpoint: str, name: str, late_ms: int = 300_000,
                 trigger: dict | None = None) -> StreamingQuery:
    """Appends, as they arrive, messages that reached the topic over `late_ms` after commit."""
    d = decode_changes(stream)
    delay = F.unix_millis("timestamp") - F.col("source_ts_ms")
    late = d.where(F.col("has_payload") & F.col("source_ts_ms").isNotNull() & (delay > late_ms)).select(
        "partition", "offset", "op", "record_id", delay.alias("delay_ms"))
    return (late.writeStream.queryName(name).format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
