"""Approximate and sampled summaries with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.geo import grid_cell


def approx_distinct_per_group(df: DataFrame, groups: list, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-count estimate per group; each sketch has fixed size."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(column, rsd).alias("estimate"))


def approx_quantiles(df: DataFrame, group: str, column: str, qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, quantile estimates from a mergeable summary (rank error about n / accuracy)
    and the exact row count. Returned values are values of the column."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx(column, qs, accuracy).alias("q"))


def top_cells(df: DataFrame, cell: float = 0.01, n: int = 20) -> DataFrame:
    """The n busiest grid cells with their report counts.

    Counting is a hash aggregate over cells (memory bounded by the number of
    cells, combined map-side), and the top-n keeps n rows per task; the
    counts are exact, so they meet any error bound.
    """
    counts = df.groupBy(grid_cell(F.col("lat"), cell).alias("cell_lat"),
                        grid_cell(F.col("lon"), cell).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("reports_est"))
    return counts.orderBy(F.col("reports_est").desc(), "cell_lat", "cell_lon").limit(n)


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample of each stratum, at least one row per stratum; repeatable by seed.

    Each row's draw is a hash of (seed, key), so it does not depend on
    partitioning or task retries. A stratum left empty by the draw keeps its
    row with the smallest draw, found by a grouped min (one row per stratum).
    """
    draw = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))
    d = df.withColumn("_u", draw)
    kept = d.where(F.col("_u") < fraction)
    counts = d.groupBy(stratum).agg(
        F.count(F.when(F.col("_u") < fraction, 1)).alias("_kept"),
        F.min(F.struct(F.col("_u"), F.col(key))).alias("_first"))
    fill_keys = counts.where(F.col("_kept") == 0).select(stratum, F.col("_first").getField(key).alias("_fk"))
    fill = d.join(fill_keys, (d[stratum] == fill_keys[stratum]) & (d[key] == fill_keys["_fk"]), "left_semi")
    return kept.unionByName(fill).drop("_u")
