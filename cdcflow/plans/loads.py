"""Loading jobs: backfill from the change log, change encoding, envelope schema
inference and the end-to-end path from the feed to the serving view."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.operators.ingest import encode_changes as encode, source_rows
from cdcflow.plans.changes import decoded
from cdcflow.plans.feed import read_feed_typed
from cdcflow.plans.reports import reports
from cdcflow.session import read_table, work_path
from cdcflow.sinks import catalog
from cdcflow.sinks.lake_table import LakeTable
from cdcflow.sources.change_log import read_change_stream
from cdcflow.sources.schema_infer import schema_fields
from cdcflow.streaming.upsert_stream import ORDER, precombine_rows, run_to_end, stream_upsert
from cdcflow.streaming.topic import LANDED_SCHEMA


def change_log_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded read of the whole log, loaded into an empty lake as one version."""
    d = decoded(spark, folder).where(F.col("reason") == "ok")
    table = LakeTable(spark, f"{work_path(spark, 'change_log_backfill')}/lake")
    # One upsert of the whole log: every row is in batch 0.
    table.upsert(precombine_rows(d, 0), 0, ORDER)
    return table.snapshot()


def encode_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows wrapped as snapshot change messages."""
    return encode(reports(spark, folder), op="r", commit_ms=F.lit(0).cast("bigint"))


def infer_envelope_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf field of the schema inferred from the sample messages."""
    return schema_fields(spark, read_table(spark, folder, "schema_samples"), "body")


def feed_to_lake_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Feed responses -> source rows -> change messages -> lake -> dedup view."""
    work = work_path(spark, "feed_to_lake")
    rows = source_rows(read_feed_typed(spark, folder), start=0)
    # The source table (a JDBC table in production; Parquet here).
    rows.write.parquet(f"{work}/source")
    source = spark.read.parquet(f"{work}/source")
    # Publish the inserts to the topic: Kafka-shaped rows, one batch.
    msgs = encode(source, op="c", commit_ms=F.unix_millis("event_time")).select(
        F.to_binary(F.concat(F.lit('{"record_id":'), F.col("record_id").cast("string"), F.lit("}")),
                    F.lit("utf-8")).alias("key"),
        F.to_binary("value", F.lit("utf-8")).alias("value"), F.lit("positions").alias("topic"),
        F.lit(0).alias("partition"), F.col("record_id").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(True).alias("committed"), F.lit(0).cast("bigint").alias("batch_id"))
    msgs.write.partitionBy("batch_id").parquet(f"{work}/topic")
    stream = read_change_stream(spark, "parquet", f"{work}/topic", schema=LANDED_SCHEMA)
    table = LakeTable(spark, f"{work}/lake")
    name = os.path.basename(work).replace("-", "_")
    run_to_end(stream_upsert(stream, table, f"{work}/checkpoint", name, quarantine_path=f"{work}/quarantine"))
    view = catalog.setup_serving(spark, name, "vehicle_status", "vehicle_status_dedup", table.path,
                                 table.partition_values())
    return spark.table(view)
