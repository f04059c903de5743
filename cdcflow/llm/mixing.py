"""Mixing sources to target weights by systematic sampling.

Each source gets a target in words. Its documents stand in a row, smallest
first, and each adds the same expected number of copies to a running sum that
starts at one random offset per source. A document is taken once for every
whole number that the sum crosses at it, so a source's share of copies is exact
to within one, and its words are off by no more than its largest document.

Null texts have size 0. Documents without a source form a source of their own.
Repeated rows are rows like any others, and each is taken as often as its own
place in the row says. The same seed gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm.ranking import add_position, number_rows


def word_count(text: Column) -> Column:
    """Words cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds each source's `target` to one row per source (source, source_size).

    The sources, in code point order with null last, take the weights in turn
    and divide `share` of all sizes by weight. No target exceeds `most` times
    the source's size; what it leaves goes to the others by weight. With the
    sources in order of the level at which they fill up, that common level is
    the highest that any of them sees once all before it are full.
    """
    everything = Window.partitionBy()
    ordinal = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                          (ordinal % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("_most", F.col("source_size") * F.lit(float(most)))
    by_level = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    levels = weighted.withColumn("_level", budget / F.sum("_weight").over(rest))
    return levels.withColumn("target", F.least("_most", F.max("_level").over(everything) * F.col("_weight"))).drop(
        "_weight", "_most", "_level")


def plan_mix(df: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, key: str = "doc_id",
             text: str = "text", source: str = "source", seed: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: key, source, size, source_size, target, `copies` (how often the mix takes it),
    `print`, a hash of its text, and the columns to `keep`."""
    sized = df.select(F.col(key), *keep, F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                      F.xxhash64(text).alias("print"))
    sized = sized.withColumn("_shuffle", F.xxhash64(F.col(key), F.lit(seed)))
    # Nulls sort first here, which only has to keep a source's documents together.
    placed = add_position(sized, ["source", "size", "_shuffle", key, "print"])
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents"),
                                           F.min("position").alias("_first"))
    targets = source_targets(sources, weights, share, most).withColumn(
        "_offset", F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20)))
    targets = targets.withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                 .otherwise(0.0)).withColumnRenamed("source", "_source")
    rank = F.col("position") - F.col("_first")
    crossed = (F.floor((rank + 1) * F.col("_rate") + F.col("_offset")) - F.floor(rank * F.col("_rate") + F.col("_offset")))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        key, "source", "size", "source_size", "target", F.least(crossed, F.ceil("_rate")).cast("int").alias("copies"), "print", *keep)


def mix(df: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, key: str = "doc_id",
        text: str = "text", source: str = "source", seed: int = 1) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    rows = number_rows(df.select(F.struct("*").alias("row")), "id")
    documents = rows.select("id", *[F.col("row")[c].alias(name) for c, name in ((key, "key"), (text, "text"), (source, "source"))])
    plan = plan_mix(documents, weights, share, most, "key", seed=seed, keep=["id"]).where(F.col("copies") > 0)
    taken = rows.join(plan.select("id", "copies"), "id")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
