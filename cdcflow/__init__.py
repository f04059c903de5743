"""cdcflow: change-data-capture analytics on Spark.

Decodes a change stream of vehicle position reports, validates and upserts it
into a route-partitioned Parquet lake with restartable Structured Streaming
jobs, and serves deduplicated views and dashboard datasets through Spark SQL.
"""

__version__ = "0.1.0"
