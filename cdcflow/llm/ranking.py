"""Positions of rows in a total order, found without one task that sees them all."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.session import reliable_checkpoint, work_path

# monotonically_increasing_id() holds the partition above this many bits of row number.
ROW_BITS = 33


def join_rows(df: DataFrame, found: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Joins what was found for some rows back to them; a null in `on` equals a null. Keeps one copy of `on`."""
    right = found.withColumnsRenamed({c: f"_of_{c}" for c in on})
    same = reduce(and_, [df[c].eqNullSafe(right[f"_of_{c}"]) for c in on])
    return df.join(right, same, how).drop(*[f"_of_{c}" for c in on])


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table under the work folder: of known size, and column by column."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, name: str = "_row_id") -> DataFrame:
    """Adds a unique number to each row.

    The rows are written under the work folder, so that a row keeps its number
    at every use, and whoever needs few columns reads only those.
    """
    return written(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def add_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Adds each row's position, from 0, in the total order of the columns `order`.

    Rows are dealt into ranges and sorted there; a range's rows follow those
    of all earlier ranges. The table of ranges has one row per shuffle
    partition, so it is safe to broadcast.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = reliable_checkpoint(df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                                 .withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.select("*", F.shiftright("_at", ROW_BITS).alias("_range"),
                           F.col("_at").bitwiseAND((1 << ROW_BITS) - 1).alias("_row")).drop("_at")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.col("_row")).drop("_range", "_row", "_start"))
