"""Searching vectors block by block: every query block meets every block of candidates.

Blocks have a bounded size, so tasks stay small however many vectors there
are. Each pair of blocks yields its best few rows per query, which are then
merged. Vectors that are null or hold null or non-finite components take no
part, and only vectors of equal length are compared. Rows that repeat both key
and vector count as one, as a query and as a candidate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.session import reliable_checkpoint

BLOCK_ROWS = 8192

# (query ids, query vectors, candidate ids, candidate vectors) -> (query ids, candidate ids, scores)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector and all of its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def matrix(table: pa.Table) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in table["vector"].chunks])
    return flat.to_numpy().astype(np.float64).reshape(len(table), -1)


def search_blocks(vectors: DataFrame, is_query: Column, search: Search, k: int, score: str, key: str = "vec_id",
                  vector: str = "embedding") -> DataFrame:
    """The `k` best candidates of each query as (query_id, rank, <key>, score), ties to the smaller key.

    `search` returns at least the best `k` of its candidates for each query,
    the query's own row left out.
    """
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = reliable_checkpoint(rows.groupBy("id", "vector").agg(F.max("asks").alias("asks"))
                               .withColumn("length", F.size("vector")))
    asked, all_rows = rows.agg(F.count_if("asks"), F.count("*")).first()
    query_blocks, blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (asked, all_rows))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").select("id", "vector", "length", block(query_blocks).alias("asking"),
                                        every(blocks).alias("block"))
    candidates = rows.select("id", "vector", "length", block(blocks).alias("block"), every(query_blocks).alias("asking"))
    schema = f"query_id long, {key} long, score {score}"
    kind = {"long": pa.int64(), "double": pa.float64()}[score]

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        ids: tuple = ((), (), ())
        if len(left) and len(right):
            ids = search(left["id"].to_numpy(), matrix(left), right["id"].to_numpy(), matrix(right))
        return pa.table([pa.array(x, t) for x, t in zip(ids, (pa.int64(), pa.int64(), kind))],
                        ["query_id", key, "score"])

    at = ["length", "asking", "block"]
    found = queries.groupBy(*at).cogroup(candidates.groupBy(*at)).applyInArrow(best, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", key, "score")
