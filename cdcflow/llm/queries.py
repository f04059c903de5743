"""Ready-made jobs over the standard tables (documents, labels, embeddings).

Each takes the session and the folder of the tables, applies one operator to a
whole table, and returns its result in a compact form.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm import (bpe, lexical, licences, lines, mixing, neighbours, pii, quality, secrets, sharding, simhash, spans,
                         topk)
from cdcflow.session import read_table

MIX_WEIGHTS = [3, 1, 2]


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, sf_dir: str):
    documents, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return quality.fit(documents, labels.where(~held_out()))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every document: its number of tokens, and digests of the ids and of the decoded text."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    tokens = bpe.encode(documents, vocabulary_path())
    # Behind explode(array(...)), the ids are made once for both the digest and the decoding.
    tokens = tokens.select("doc_id", F.explode(F.array("token_ids")).alias("token_ids"))
    decoded = bpe.decode(tokens, vocabulary_path())
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is good text, learnt from the labels outside the held-out fifth."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return quality.score(documents, quality_model(spark, sf_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product for every 50th vector."""
    return topk.top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    plan = mixing.plan_mix(read_table(spark, sf_dir, "documents"), MIX_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours found for every 20th vector."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot among 16 shards of equal mixture."""
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(documents, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document, as counts, a digest of what its form gives away, and all spans."""
    found = pii.find_personal_data(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", *[spans.count(F.col("found"), i).alias(f"n_{k}") for i, k in enumerate(pii.KINDS)],
                        F.sha2(spans.joined(F.col("found"), pii.KINDS), 256).alias("base_sha256"),
                        spans.joined(F.concat("found", "added"), pii.KINDS).alias("spans"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document, and how many of them look live or are widely shared."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", *[spans.count(F.col("found"), i).alias(f"n_{k}") for i, k in enumerate(secrets.KINDS)],
                        F.sha2(spans.joined(F.col("found"), secrets.KINDS, by_start=True), 256).alias("base_sha256"),
                        spans.joined(F.concat("found", "added"), secrets.KINDS, by_start=True).alias("spans"),
                        F.col("live").alias("n_live"), F.col("shared").alias("n_shared"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents name, with the notice and its similarity to the licence's usual one."""
    return licences.find_licences(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of lines, how many it lost as repeats, and a digest of what is left."""
    kept = lines.drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 documents that share most with the words of each benchmark item."""
    return lexical.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
