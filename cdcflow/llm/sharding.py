"""Shards that each hold the same mixture of sources.

Documents are shuffled by a seeded hash and ranked within their source. A
rank's fraction of its source spreads every source evenly over one common line;
sorting by that fraction interleaves the sources in proportion, and cutting the
line into equal runs gives shards that match the mixture and differ by at most
one row.

Documents without a source form a source of their own, and null texts are kept
like any others. Repeated rows are rows like any others, as long as their keys
differ; rows that repeat a key too are placed next to each other in some order.
Other columns are kept, but for any named shard or slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm.ranking import add_position


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 1) -> DataFrame:
    """Adds each row's `shard`, from 0, and its `slot` there, from 0 without gaps."""
    # All input columns stand in one struct, so that no name can clash.
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(source).alias("source"),
                     F.xxhash64(F.col(key), F.lit(seed)).alias("shuffle"))
    placed = add_position(rows, ["source", "shuffle", "key"], "in_source")
    sources = placed.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("rows"), F.min("in_source").alias("first"))
    sources = sources.withColumn("total", F.sum("rows").over(Window.partitionBy()))  # one row per source
    spread = placed.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "key", "shuffle", "total", ((F.col("in_source") - F.col("first") + 0.5) / F.col("rows")).alias("fraction"))
    line = add_position(spread, ["fraction", "shuffle", "key"], "line")
    cut = line.withColumn("shard", F.expr(f"line * {shards} div total").cast("int"))
    slot = F.expr(f"line - (shard * total + {shards - 1}) div {shards}").alias("slot")
    return cut.select(*[F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")], "shard", slot)
