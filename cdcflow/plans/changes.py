"""Jobs over the change topic read as a bounded batch (`change_events`), and
its record of micro-batches (`offset_log`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow import schemas
from cdcflow.functions.envelope import serving_columns
from cdcflow.operators import change_log as cl
from cdcflow.operators.decode import decode_changes, distinct_messages
from cdcflow.operators.dedup import precombine
from cdcflow.session import read_table, work_path
from cdcflow.sources.change_log import assign_batches, batch_ids


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_events")


def offset_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_log")


def decoded(spark: SparkSession, folder: str, with_value: bool = False) -> DataFrame:
    """One decoded row per distinct (partition, offset)."""
    return distinct_messages(decode_changes(messages(spark, folder), with_value=with_value))


def decoded_rows(spark: SparkSession, folder: str, with_value: bool = False) -> DataFrame:
    """Decoded rows, whole-row copies included: for jobs that keep one output row
    per message, which drop copies after narrowing, so the shuffle moves less."""
    return decode_changes(messages(spark, folder), with_value=with_value)


def decoded_in_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages tagged with the recorded batch that read them."""
    return assign_batches(decoded(spark, folder), offset_log(spark, folder))


def decode_change_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields, log position and both images' keys of every message with a payload."""
    return distinct_messages(cl.envelope_fields(decoded_rows(spark, folder)))


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Validation outcome of every non-tombstone message."""
    return distinct_messages(cl.classify(decoded_rows(spark, folder)))


def after_images(spark: SparkSession, folder: str) -> DataFrame:
    """Typed serving rows of valid insert, snapshot and update messages."""
    return distinct_messages(cl.after_images(decoded_rows(spark, folder)))


def change_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages with their reason and unchanged text, written to their
    own table (the streaming load writes the same rows batch by batch)."""
    path = f"{work_path(spark, 'change_quarantine')}/quarantine"
    distinct_messages(cl.quarantine(decoded_rows(spark, folder, with_value=True))).write.parquet(path)
    return spark.read.parquet(path)


def reject_counts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per recorded batch and outcome (ok, tombstone or the rule broken)."""
    return (decoded_in_batches(spark, folder).groupBy("batch_id", F.col("reason").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("messages")))


def change_counts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorded batch (empty ones included): changes by kind, rejects and keys touched."""
    d = decoded_in_batches(spark, folder)
    ok = F.col("reason") == "ok"
    counts = d.groupBy("batch_id").agg(
        F.count(F.when(ok & (F.col("op") == "c"), 1)).alias("inserts"),
        F.count(F.when(ok & (F.col("op") == "r"), 1)).alias("snapshots"),
        F.count(F.when(ok & (F.col("op") == "u"), 1)).alias("updates"),
        F.count(F.when(ok & (F.col("op") == "d"), 1)).alias("deletes"),
        F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
        F.count(F.when(~F.col("tombstone") & ~ok, 1)).alias("rejected"),
        F.count_distinct(F.when(ok, F.col("record_id"))).alias("keys"),
    )
    batches = batch_ids(offset_log(spark, folder))
    cols = ["inserts", "snapshots", "updates", "deletes", "tombstones", "rejected", "keys"]
    return batches.join(counts, "batch_id", "left").select(
        "batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols], "committed")


def route_change_volume_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes per route and recorded batch, with the route's share of the batch."""
    d = decoded_in_batches(spark, folder).where(F.col("reason") == "ok")
    per = d.groupBy("batch_id", F.col("image.routeId").alias("routeid")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("record_id").alias("keys"))
    # The batch total is the sum over its routes: a window over the small
    # per-route table, not a second pass over the messages.
    total = F.sum("changes").over(Window.partitionBy("batch_id"))
    return per.select("batch_id", "routeid", "changes", "keys", (F.col("changes") / total).alias("share"))


def precombine_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorded batch, one after image per (route, key): greatest event_time
    (nulls lowest), then log position, then offset."""
    d = decoded_in_batches(spark, folder).where(
        (F.col("reason") == "ok") & F.col("op").isin("c", "r", "u"))
    rows = d.select("batch_id", "partition", "offset", "source_file", "source_pos", "source_row",
                    F.col("after.event_time").alias("_t"), *serving_columns("after"))
    keys = ["batch_id", "routeid", "record_id"]
    best = precombine(rows, keys, ["_t", "source_file", "source_pos", "source_row", "offset"],
                      ["partition", "offset"] + [c for c in schemas.SERVING_COLUMNS if c not in keys])
    return best.select("batch_id", "partition", "offset", *schemas.SERVING_COLUMNS)


def redelivered_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose change already appeared at a smaller offset of the partition."""
    return cl.redelivered(decoded(spark, folder))


def capture_lag_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Capture latency per hour of source commit."""
    return cl.capture_lag_hourly(decoded(spark, folder))


def route_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that moved a report to another route."""
    return cl.route_moves(decoded(spark, folder))


def key_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: its life in the change log."""
    return cl.key_change_history(decoded(spark, folder))


def before_image_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Updates and deletes whose before image breaks the log's continuity."""
    return cl.before_image_mismatches(decoded(spark, folder))


def out_of_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose event_time goes backwards."""
    return cl.out_of_order_updates(decoded(spark, folder))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Image fields the declared schema lacks."""
    return cl.schema_drift_fields(messages(spark, folder).select("partition", "offset", "value"))


def point_in_time_state(spark: SparkSession, folder: str, as_of: str = "2024-03-15 00:00:00") -> DataFrame:
    """The source table as it stood at `as_of` (UTC), rebuilt from the change log."""
    cutoff = F.unix_millis(F.to_timestamp(F.lit(as_of)))
    d = decoded(spark, folder).where(F.col("source_ts_ms") < cutoff)
    return cl.latest_change_state(d)


def fleet_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each fleet vehicle with the period in which it held."""
    fleet = schemas.FLEET_SCHEMA
    changes = decode_changes(read_table(spark, folder, "fleet_changes"), row=fleet, key="vehicle_no", required=[], direction=None)
    return cl.record_history(changes.where("reason = 'ok'"), "vehicle_no", fleet.names[1:])
