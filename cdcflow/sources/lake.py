"""Reading the lake: the current snapshot, or every stored copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcflow.sinks.lake_table import LakeTable


def read_snapshot(spark: SparkSession, path: str, **table_options) -> DataFrame:
    """Current state: per route, the newest complete version folder; mirror
    tables also hide delete markers."""
    return LakeTable(spark, path, **table_options).snapshot()


def read_all_versions(spark: SparkSession, path: str, complete_only: bool = True, **table_options) -> DataFrame:
    """Every stored copy across version folders, with `version`, as a plain
    Parquet reader of the lake sees it (superseded copies included)."""
    return LakeTable(spark, path, **table_options).all_versions(complete_only)
