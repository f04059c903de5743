"""Near-duplicate groups by SimHash.

A document's fingerprint has a bit set where more than half of its shingles'
hashes do. Documents link when their fingerprints differ in few enough bits,
and groups are what links connect.

Links are found by deletion variants: the fingerprint is cut into just so many
segments that one of them differs in at most one bit between any two linked
fingerprints. Each segment is indexed once for each of its bits with that bit
masked out; linked fingerprints then share an index key, and whoever shares one
is compared in full. Copies collapse to one fingerprint first, and each index
key reports only how its members connect, not every pair.

Null, empty and blank texts have fingerprint zero and link like any others.
Repeated rows fall into one group, and so do copies that share a key or have none.
Null keys come after all others: a group is named by one only if it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.ranking import number_rows
from cdcflow.operators.graph import connected_components
from cdcflow.session import reliable_checkpoint

SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of one text, over lower-case words cut at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle, len(words)):]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[a:b - 1] for a, b in zip(starts, ends)], repeat(SEED)),
                         np.uint64, len(ends))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprint(df: DataFrame, text: str = "text", shingle: int = 4, name: str = "fingerprint") -> DataFrame:
    """Adds each whole text's fingerprint as a long that holds its 64 bits."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return df.withColumn(name, bits(F.col(text)))


def index_keys(fingerprint: Column, max_bits: int) -> Column:
    """An array with one key per bit: the bit, and its segment without it."""
    segments = max_bits // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for start, end in pairwise(cuts):
        segment = ((1 << end) - 1) ^ ((1 << start) - 1)
        for bit in range(start, end):
            kept = segment & ~(1 << bit)
            signed = kept - (1 << 64) if kept >> 63 else kept
            keys.append(F.struct(F.lit(bit).alias("bit"), fingerprint.bitwiseAND(F.lit(signed)).alias("rest")))
    return F.array(*keys)


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `count` nodes, the smallest node that the edges a-b connect it to."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _connect(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the first that it connects to under its own key.

    In one order everywhere, they lead to few fingerprints over and over."""
    a, b, held, at = [], [], 0, np.arange(len(keys))
    for step in range(1, len(keys)):
        at = at[at < len(keys) - step]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        a.append(near)
        b.append(near + step)
        held += len(near)
        if held > 4_000_000:  # keep only how they connect
            root = roots(len(keys), np.concatenate(a), np.concatenate(b))
            a, b = [np.flatnonzero(root != np.arange(len(keys)))], [root[root != np.arange(len(keys))]]
            held = 0
    if not a:
        return prints[:0], prints[:0]
    root = roots(len(keys), np.concatenate(a), np.concatenate(b))
    linked = root != np.arange(len(keys))
    return prints[linked], prints[root[linked]]


def links(fingerprints: DataFrame, max_bits: int = 4, name: str = "fingerprint") -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints that connect all that differ in at most `max_bits`."""
    indexed = fingerprints.select(name, F.explode(index_keys(F.col(name), max_bits)).alias("key"))
    sorted_keys = (indexed.select(F.xxhash64("key").alias("key"), name)
                   .repartition("key").sortWithinPartitions("key", name))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.append(keys, batch.column(0).to_numpy())
                prints = np.append(prints, batch.column(1).to_numpy().view(np.uint64))
                # The last key may go on in the next batch.
                done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            else:
                done = len(keys)
            src, dst = _connect(keys[:done], prints[:done], max_bits)
            keys, prints = keys[done:], prints[done:]
            if len(src):
                yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))],
                                                 ["src", "dst"])

    return sorted_keys.mapInArrow(connect, "src long, dst long").distinct()


def contract(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same: each node's neighbours link to the smallest of them instead."""
    low = links.groupBy("src").agg(F.min("dst").alias("low"))
    ends = links.join(low, "src").select(F.explode(F.array("src", "dst")).alias("node"), "low")
    return (ends.where("node != low").select(F.greatest("node", "low").alias("src"), F.least("node", "low").alias("dst"))
            .distinct())


def _grouped(df: DataFrame, key: str, text: str, shingle: int, max_bits: int, keep: Sequence[str]) -> DataFrame:
    """`near_duplicates` with one more column, `_group`, which no two groups share."""
    prints = reliable_checkpoint(add_fingerprint(df.select(key, *keep, text), text, shingle).drop(text))
    distinct = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    few = contract(contract(reliable_checkpoint(links(distinct, max_bits))))
    groups = connected_components(few).withColumnRenamed("vertex", "fingerprint")
    smallest = (distinct.join(groups, "fingerprint").groupBy("component").agg(F.min("first").alias("group_first")))
    first = (distinct.join(groups.join(smallest, "component"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("group_first", "first").alias("component_id"),
                     F.coalesce("component", "fingerprint").alias("_group")))
    return prints.join(first, "fingerprint").select(key, *keep, "fingerprint", "component_id", "_group")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_bits: int = 4, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its key, the columns to `keep`, its fingerprint and
    `component_id`, the smallest key among the documents that links connect it to."""
    return _grouped(df, key, text, shingle, max_bits, keep).drop("_group")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: exactly one row of each group stays, one with the smallest key."""
    rows = number_rows(df.select(F.struct("*").alias("row")), "id")
    groups = _grouped(rows.select("id", F.col("row")[key].alias("key"), F.col("row")[text].alias("text")),
                      "key", "text", shingle, max_bits, ["id"])
    first = groups.groupBy("_group").agg(F.min(F.struct(F.col("key").isNull(), "key", "id")).alias("first"))
    return rows.join(first.select("first.id"), "id", "left_semi").select("row.*")
