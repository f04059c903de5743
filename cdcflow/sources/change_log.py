"""Change-log sources: the topic read as a bounded batch or as a stream."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Offsets per bucket when matching messages to offset ranges. A recorded
# range expands to about (length / OFFSET_BUCKET + 1) bucket rows, which keeps
# the range lookup an equi-join instead of a per-partition nested loop.
OFFSET_BUCKET = 1 << 16


def read_change_log(spark: SparkSession, format: str = "kafka", path: str | None = None,
                    **options: str) -> DataFrame:
    """Reads a bounded part of the change log for inspection or backfill.

    format='kafka' takes the usual Kafka options (kafka.bootstrap.servers,
    subscribe, startingOffsets, endingOffsets). Any file format holding
    Kafka-shaped rows (parquet, json) reads `path` instead.
    """
    reader = spark.read.format(format).options(**options)
    return reader.load(path) if path is not None else reader.load()


def read_change_stream(spark: SparkSession, format: str = "kafka", path: str | None = None,
                       schema=None, starting_at: str | None = None, **options: str) -> DataFrame:
    """Subscribes to a stream of change messages.

    With Kafka, pass kafka.bootstrap.servers and subscribe; startingOffsets
    defaults to 'earliest' so rows landed before the first start are kept.
    `starting_at` (a UTC time such as '2024-03-10 00:00:00') starts every
    partition at its first offset with a broker time at or after it, as a
    stream started at 'latest' at that moment would. File formats read
    Kafka-shaped rows landed under `path` and need `schema`.
    """
    reader = spark.readStream.format(format)
    if format == "kafka":
        if starting_at is not None:
            moment = datetime.datetime.fromisoformat(starting_at).replace(tzinfo=datetime.timezone.utc)
            options.setdefault("startingTimestamp", str(int(moment.timestamp() * 1000)))
            # A partition with no message since then has nothing to read yet.
            options.setdefault("startingOffsetsByTimestampStrategy", "latest")
        options.setdefault("startingOffsets", "earliest")
    elif starting_at is not None:
        raise ValueError("starting_at needs broker offsets; for landed files filter the replay instead")
    if schema is not None:
        reader = reader.schema(schema)
    reader = reader.options(**options)
    return reader.load(path) if path is not None else reader.load()


def assign_batches(messages: DataFrame, offset_log: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Tags each message with the recorded micro-batch whose offset range holds it.

    offset_log has one row per (batch_id, partition) with the half-open range
    [start_offset, end_offset). The range join becomes an equi-join on
    (partition, offset bucket) followed by an exact range filter; the
    expanded range side is small, so adaptive execution can broadcast it
    once its runtime size is known.
    """
    ranges = (
        offset_log.where(F.col("end_offset") > F.col("start_offset"))
        .select(
            "batch_id", F.col("partition").alias("_p"), "start_offset", "end_offset", "committed",
            F.explode(F.sequence(F.floor(F.col("start_offset") / bucket),
                                 F.floor((F.col("end_offset") - 1) / bucket))).alias("_b"),
        )
    )
    tagged = messages.withColumn("_b", F.floor(F.col("offset") / bucket))
    joined = tagged.join(
        ranges,
        (tagged["partition"] == ranges["_p"]) & (tagged["_b"] == ranges["_b"])
        & (tagged["offset"] >= ranges["start_offset"]) & (tagged["offset"] < ranges["end_offset"]),
        "inner",
    )
    return joined.drop("_p", "_b", "start_offset", "end_offset")


def batch_ids(offset_log: DataFrame) -> DataFrame:
    """One row per recorded batch: batch_id and whether it was committed."""
    return offset_log.groupBy("batch_id").agg(F.min("committed").alias("committed"))


def starting_offsets_at(messages: DataFrame, start_time: str) -> DataFrame:
    """Per partition, the first offset whose broker timestamp is at or after a time.

    This is what a stream started at 'latest' at that moment would read from.
    Partitions with no such message are absent (nothing is read from them).
    """
    return (messages.where(F.col("timestamp") >= F.to_timestamp(F.lit(start_time)))
            .groupBy("partition").agg(F.min("offset").alias("start_offset")))


def messages_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after each partition's starting offset."""
    s = starts.withColumnRenamed("partition", "_sp")
    return (messages.join(s, messages["partition"] == s["_sp"], "inner")
            .where(F.col("offset") >= F.col("start_offset")).drop("_sp", "start_offset"))
