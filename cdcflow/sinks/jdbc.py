"""Appending rows to the source table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, **options: str) -> None:
    """Appends `df` to `table`; each task inserts its rows in batches."""
    props = dict(options)
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
