"""Brings a lake table back to the state of its source after an outage of the capture.

Both sides are first reduced to digests per partition and range of keys. Only
ranges whose digests differ are compared row by row, and only partitions with
a difference are written again, as one new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.session import reliable_checkpoint
from cdcflow.sinks.lake_table import LakeTable

KEYS_PER_RANGE = 1_000_000
DIGEST = ["rows", "low", "high", "mixed"]


def with_range(df: DataFrame, key: str, keys: int) -> DataFrame:
    return df.withColumn("_range", F.floor(F.col(key) / keys))


def digests(df: DataFrame, partition: str, key: str, columns: list[str], keys: int) -> DataFrame:
    """One row per partition and range of keys; equal sets of rows have equal digests."""
    row = with_range(df, key, keys).withColumn("_hash", F.xxhash64(*[F.col(c).isNull() for c in columns], *columns))
    half = (1 << 32) - 1
    return row.groupBy(partition, "_range").agg(
        F.count("*").alias("rows"), F.sum(F.col("_hash").bitwiseAND(F.lit(half))).alias("low"),
        F.sum(F.shiftrightunsigned("_hash", 32)).alias("high"), F.bit_xor("_hash").alias("mixed"))


def differing_ranges(lake: DataFrame, source: DataFrame, partition: str, key: str, keys: int = KEYS_PER_RANGE) -> DataFrame:
    """(partition, _range) of the key ranges in which the two tables differ."""
    sides = [digests(df, partition, key, lake.columns, keys) for df in (lake, source)]
    return sides[0].unionByName(sides[1]).groupBy(partition, "_range", *DIGEST).count().where("count = 1").select(
        partition, "_range").distinct()


def compare(lake: DataFrame, source: DataFrame, ranges: DataFrame, partition: str, key: str, keys: int) -> DataFrame:
    """Per partition, the keys that only one side has and those whose rows differ, within the given ranges."""
    at = [partition, "_range"]
    old, new = (with_range(df, key, keys).join(ranges, at, "left_semi").select(partition, key, F.struct(*lake.columns).alias(name))
                for df, name in ((lake, "old"), (source, "new")))
    return old.join(new, [partition, key], "full_outer").groupBy(partition).agg(
        F.count_if(F.col("old").isNull()).alias("missing"), F.count_if(F.col("new").isNull()).alias("surplus"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"))


def repair(table: LakeTable, source: DataFrame, keys: int = KEYS_PER_RANGE) -> DataFrame:
    """Makes the table equal to `source`, which has its columns, and reports per partition value what differed.

    A partition that the source no longer has becomes an empty folder.
    """
    partition, key = table.partition, table.key[0]
    source, lake = source.select(*table.schema.names), table.snapshot()
    ranges = reliable_checkpoint(differing_ranges(lake, source, partition, key, keys))
    values = [r[0] for r in ranges.select(partition).distinct().collect()]
    found = compare(table.snapshot(values), source.where(F.col(partition).isin(values)), ranges, partition, key, keys)
    before = reliable_checkpoint(lake.select(partition).union(source.select(partition)).distinct().join(found, partition, "left")
                                 .fillna(0, ["missing", "surplus", "changed"]))
    if values:
        version = table.reserve()
        rows = source.where(F.col(partition).isin(values))
        table.write_version(rows, version)
        left = {r[0] for r in rows.select(partition).distinct().collect()}
        for value in set(values) - left:
            rows.drop(partition).limit(0).write.parquet(f"{table.version_path(version)}/{table.folder_of((value,))}")
        table.refresh()
        if not differing_ranges(table.snapshot(), source, partition, key, keys).isEmpty():
            raise RuntimeError(f"{table.path} changed while it was repaired")
    after = table.snapshot().groupBy(partition).agg(F.count("*").alias("rows_after"))
    return before.join(after, partition, "left").fillna(0, ["rows_after"]).select(
        "*", (F.col("missing") + F.col("surplus") + F.col("changed") > 0).alias("rewritten"))
