"""Replaying a recorded topic as a file stream.

A dump of the change topic (Kafka rows) plus the stream's offset log can be
replayed through the same streaming jobs: each recorded micro-batch lands as
its own `batch_id=<b>` folder, and the file source reads them in order. The
recorded batch id travels with every row so that the upsert orders batches
exactly as the original stream did, however Spark groups the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cdcflow import schemas
from cdcflow.sources.change_log import assign_batches

LANDED_SCHEMA = T.StructType(list(schemas.MESSAGE_SCHEMA.fields) + [
    T.StructField("committed", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])


def land_recorded_batches(messages: DataFrame, offset_log: DataFrame, path: str,
                          mode: str = "errorifexists") -> None:
    """Writes each recorded micro-batch's messages under `<path>/batch_id=<b>/`.

    A topic holds each (partition, offset) once, so whole-row copies in the
    dump are written once: the replay then behaves like the live source.
    """
    tagged = assign_batches(messages.dropDuplicates(["partition", "offset"]), offset_log)
    cols = [f.name for f in LANDED_SCHEMA.fields]
    # Rebalance rather than hash-partition by batch: adaptive execution splits
    # a large batch over several writers instead of one.
    (tagged.select(*cols).hint("rebalance", "batch_id")
     .write.mode(mode).partitionBy("batch_id").parquet(path))
