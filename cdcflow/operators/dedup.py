"""Numbering, deduplication, sorting and preview (the serving query's operators)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, key: list[str] | str, order_by: list[Column | str],
                name: str = "dedup") -> DataFrame:
    """Numbers each key's rows from 1 in `order_by` order, as column `name`."""
    key = [key] if isinstance(key, str) else key
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by)))


def precombine(batch: DataFrame, key: list[str] | str, order_by: list[str],
               columns: list[str] | None = None) -> DataFrame:
    """Keeps, per key, the row with the greatest `order_by` tuple (nulls lowest).

    A max over a struct led by the order columns, combined map-side, so a hot
    key is reduced in every task before the shuffle. Equivalent to numbering rows by a descending
    window and keeping the first. Returns the key and `columns`.
    """
    key = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or batch.columns) if c not in key]
    order = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    best = batch.groupBy(*key).agg(F.max(F.struct(*order, *[F.col(c) for c in columns])).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in columns])


def first_ranked(df: DataFrame, name: str = "dedup") -> DataFrame:
    """Keeps rank 1."""
    return df.where(F.col(name) == 1)


def sort_by_key(df: DataFrame, key: list[str] | str) -> DataFrame:
    """Global ascending sort (range-partitioned, so it scales out)."""
    key = [key] if isinstance(key, str) else key
    return df.orderBy(*key)


def deduplicate(df: DataFrame, key: str, order_by: list[Column] | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """One row per key with `dedup` = 1, sorted by key.

    With `order_by`, the kept row is the greatest by that order, computed as
    a max over a struct that combines map-side, so a key
    with many copies never lands whole in one sort. Without an order any
    copy will do, and the first seen is kept.
    """
    columns = columns or [c for c in df.columns if c != key]
    rest = [c for c in columns if c != key]
    if order_by:
        order = [c.alias(f"_o{i}") for i, c in enumerate(order_by)]
        best = df.groupBy(key).agg(F.max(F.struct(*order, *[F.col(c) for c in rest])).alias("m"))
    else:
        best = df.groupBy(key).agg(F.first(F.struct(*[F.col(c) for c in rest])).alias("m"))
    out = best.select(key, *[F.col(f"m.{c}").alias(c) for c in rest], F.lit(1).cast("bigint").alias("dedup"))
    return sort_by_key(out, key)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first `n` rows by `order_by`: a top-k that keeps only n rows per task."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
