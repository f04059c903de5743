"""Ranks documents by the words that they share with each query, without missing any.

Documents get one entry for each query term that they hold, with its impact on
the score. Within a run of documents each term's entries are sorted by impact
and read from the top, all terms side by side. What has been read gives every
document a lower bound of its score; the last impact read of each term still
unmet gives the upper bound. Reading goes on until every document that can
still be among the best has its final score (the no-random-access algorithm).

Runs have a bounded number of entries, so memory is bounded too, and the best
of a run set the bar for the next. Only the best few of each partition are
shuffled. Queries are taken in blocks of bounded size, each over all documents.

Terms are runs of ASCII letters and digits and of any other characters, with
A-Z in lower case. Null texts have none. Each row is a document, also if
another has its key or its text; rows without a key come first among equals.
Queries that repeat a whole row count once. If either table is empty, so is
the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow.llm.ranking import written

# What each byte of a text becomes before it is cut at spaces.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# A block of queries ends after so many of them or of their terms, a run of documents after so many entries.
BLOCK_QUERIES, BLOCK_TERMS, RUN_ENTRIES = 1000, 500_000, 2_000_000
FIRST_READ = 512


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


class ImpactLists:
    """The entries of a run of documents: for each term, documents by falling impact."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, documents: int, terms: int):
        order = np.lexsort((document, -impact, term))
        self.document, self.impact, self.documents = document[order], impact[order], documents
        self.ends = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, wanted: dict[int, int], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents among the best `k` for a query (its terms, each with how often it
        occurs) and their scores, leaving out scores below `bar`. Ties go to the smaller number."""
        lists = [(self.ends[t], self.ends[t + 1], times) for t, times in wanted.items() if self.ends[t] < self.ends[t + 1]]
        low = np.zeros(self.documents, np.int64)
        met = np.zeros((len(lists), self.documents), bool)
        unread = np.array([times * self.impact[start] for start, _, times in lists], np.int64)
        done, depth = 0, FIRST_READ
        while True:
            for i, (start, end, times) in enumerate(lists):
                read = slice(start + done, min(start + depth, end))
                if read.start < read.stop:
                    low[self.document[read]] += times * self.impact[read]
                    met[i, self.document[read]] = True
                    unread[i] = times * self.impact[read.stop - 1] if read.stop < end else 0
            done, depth = depth, depth * 4
            best = np.partition(low, -k)[-k] if k < len(low) else 0
            near = np.flatnonzero(low + unread.sum() >= max(best, bar, 1))
            left = unread @ ~met[:, near] if unread.any() else np.zeros(len(near), np.int64)
            able = low[near] + left >= max(best, bar, 1)
            if not left[able].any():
                near = near[able]
                near = near[np.lexsort((near, -low[near]))][:k]
                return near, low[near]


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries as rows of id and text, a bounded number at a time."""
    block, size = [], 0
    for row in queries.distinct().toLocalIterator():
        block.append(row)
        size += len(terms((row[1] or "").encode()))
        if len(block) >= BLOCK_QUERIES or size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _entries(df: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """For each document with terms: `key`, `length` in terms, and the numbers and counts of the known ones."""
    known = df.sparkSession.sparkContext.broadcast(numbers)

    @F.arrow_udf("length long, terms array<int>, counts array<int>")
    def found(texts: pa.Array) -> pa.Array:
        lengths, ends, numbers, counts = [], [0], [], []
        for value in texts.cast(pa.binary()):
            words = terms(value.as_py())
            of = Counter(map(known.value.get, words))
            of.pop(None, None)
            lengths.append(len(words))
            numbers.extend(of.keys())
            counts.extend(of.values())
            ends.append(len(numbers))
        column = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), column(numbers), column(counts)],
                                          ["length", "terms", "counts"])

    # Behind explode(array(...)), texts are read once for both the filter and the result.
    return written(df.select(F.col(key).alias("key"), F.explode(F.array(found(text))).alias("of")).select("key", "of.*")
                   .where("length > 0"), "entries")


def _rank_block(df: DataFrame, block: list[Row], k: int, key: str, text: str) -> DataFrame:
    """(query number, key, score) of the best `k` or more documents for each query of a block."""
    asked = [Counter(terms((row[1] or "").encode())) for row in block]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    asked = [{numbers[term]: times for term, times in query.items()} for query in asked]
    entries = _entries(df, key, text, numbers)
    count, total = entries.agg(F.count("*"), F.sum("length")).first()
    held = dict(entries.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(numbers))], np.int64)

    def rank_run(batches: list[pa.RecordBatch], best: list[list[tuple]]) -> None:
        """Adds the documents of a run to the best of each query so far."""
        run = pa.Table.from_batches(batches)
        # Documents are numbered in the order of their keys, which decides ties.
        run = run.take(pc.sort_indices(run["key"], null_placement="at_start"))
        term, times = (pa.chunked_array(run[c]).combine_chunks() for c in ("terms", "counts"))
        sizes = pc.list_value_length(term).to_numpy(zero_copy_only=False)
        term, times = term.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        length = 100 - 75 + 75 * run["length"].to_numpy() * count // total
        document = np.repeat(np.arange(len(run)), sizes)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[document]))
        lists = ImpactLists(term, document, impact, len(run), len(numbers))
        for query, found in zip(asked, best):
            at, scores = lists.best(query, k, -found[k - 1][0] if len(found) == k else 1)
            keys = run["key"].take(pa.array(at)).to_pylist()
            found.extend((-int(score), one is not None, one) for score, one in zip(scores, keys))
            found.sort()
            del found[k:]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in asked]
        run, size, schema = [], 0, None
        for batch in batches:
            schema = batch.schema
            run.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= RUN_ENTRIES:
                rank_run(run, best)
                run, size = [], 0
        if run:
            rank_run(run, best)
        if schema is not None:
            rows = [(i, one[2], -one[0]) for i, found in enumerate(best) for one in found]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int32(), schema.field("key").type, pa.int64()))], ["query", "key", "score"])

    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("key", df.schema[key].dataType),
                           T.StructField("score", T.LongType())])
    return entries.mapInArrow(rank, schema)


def rank_documents(df: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The `k` best documents with a score above 0 for each query, as (<query_key>, rank, <key>, score)."""
    spark, of_query = df.sparkSession, queries.schema[query_key]
    names = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("query_id", of_query.dataType)])
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("key"))
    found = []
    for block in _blocks(queries.select(query_key, query_text)):
        best = (_rank_block(df, block, k, key, text).withColumn("rank", F.row_number().over(order))
                .where(F.col("rank") <= k))
        ids = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], names)
        found.append(best.join(F.broadcast(ids), "query").select(F.col("query_id").alias(query_key), "rank",
                                                                 F.col("key").alias(key), "score"))
    if not found:
        return spark.createDataFrame([], T.StructType([of_query, T.StructField("rank", T.IntegerType()),
                                                       df.schema[key], T.StructField("score", T.LongType())]))
    return reduce(DataFrame.union, found)
