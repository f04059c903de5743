"""A table whose files each hold rows that are near in place and time.

Rows are sorted along a space-filling curve over latitude, longitude and time,
and cut into files. A list of the files with their bounds lies beside them, so
a map window over a period opens only the files that can hold a match, and
within those Parquet skips row groups by the same columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 21
AXES = {"lat": "double", "lon": "double", "event_time": "timestamp"}


def curve_position(lat: Column, lon: Column, time: Column) -> Column:
    """The place of a row on a Z-order curve: the bits of the three coordinates in turn.

    A step is about 10 metres in latitude, 20 in longitude and an hour in time;
    the range covers the globe and 239 years. A missing time counts as the first.
    """
    steps = [(lat + 90) / 180 * (1 << BITS), (lon + 180) / 360 * (1 << BITS), F.unix_seconds(time) / 3600]
    whole = [F.coalesce(F.greatest(F.lit(0), F.least(F.lit((1 << BITS) - 1), F.floor(s))), F.lit(0)).cast("long") for s in steps]
    return reduce(or_bits, [F.shiftleft(F.shiftright(c, bit).bitwiseAND(F.lit(1).cast("long")), 3 * bit + axis)
                            for bit in range(BITS) for axis, c in enumerate(whole)])


def or_bits(a: Column, b: Column) -> Column:
    return a.bitwiseOR(b)


def write_clustered(df: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Writes all rows under `path`, in files of near rows, and the list of the files' bounds."""
    # The curve is computed behind a range exchange, and dropped before the write.
    placed = df.withColumn("_curve", curve_position(*[F.col(c) for c in AXES]))
    (placed.repartitionByRange("_curve").sortWithinPartitions("_curve").drop("_curve")
     .write.option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/rows"))
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    bounds = [f(c).alias(f"{name}_{c}") for c in AXES for name, f in (("min", F.min), ("max", F.max))]
    rows.groupBy(F.input_file_name().alias("file")).agg(*bounds).coalesce(1).write.parquet(f"{path}/files")


def files_of(spark: SparkSession, path: str, window: dict[str, tuple]) -> list[str]:
    """The files that can hold rows within the window: for each axis, from a value to below another."""
    listed = spark.read.parquet(f"{path}/files")
    for column, (start, end) in window.items():
        kind = AXES[column]
        listed = listed.where((F.col(f"max_{column}") >= F.lit(start).cast(kind)) & (F.col(f"min_{column}") < F.lit(end).cast(kind)))
    return [r.file for r in listed.select("file").collect()]


def read_window(spark: SparkSession, path: str, window: dict[str, tuple]) -> DataFrame:
    """The rows within a window such as {"lat": (45.6, 45.7), "event_time": ("2024-03-11", "2024-03-18")}.

    Each range includes its start but not its end, and leaves out nulls."""
    schema = spark.read.parquet(f"{path}/rows").schema
    files = files_of(spark, path, window)
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    for column, (start, end) in window.items():
        rows = rows.where((F.col(column) >= F.lit(start).cast(AXES[column])) & (F.col(column) < F.lit(end).cast(AXES[column])))
    return rows
