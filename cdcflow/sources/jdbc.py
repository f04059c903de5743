"""The source table over JDBC, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcflow import schemas


def read_jdbc(spark: SparkSession, url: str, table: str, split: str = schemas.KEY,
              lower: int | None = None, upper: int | None = None, partitions: int = 64,
              **options: str) -> DataFrame:
    """Reads `table`, split into `partitions` ranges of `split` between the bounds.

    Without bounds, one small query fetches min and max of the split column
    first. Rows outside the bounds still land in the first or last range.
    """
    if lower is None or upper is None:
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {table}) b",
                                  properties=options).collect()[0])
        lower = bounds["lo"] if lower is None else lower
        upper = bounds["hi"] if upper is None else upper
    if lower is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(url, table, column=split, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=partitions, properties=options)
