"""From raw documents to token ids: a corpus pipeline in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and its result is written before the next one reads
it. All but the last return rows with the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm import bpe, mixing, pii, quality, simhash
from cdcflow.llm.queries import MIX_WEIGHTS, held_out, vocabulary_path
from cdcflow.session import read_table, work_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    name = max(docs.columns, key=len) + "_score"  # longer than the name of any column it could replace
    return quality.score(docs, model, name=name).where(F.col(name) >= 0.3).drop(name)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as their source's target weight asks."""
    return mixing.mix(docs, MIX_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes each text into token ids."""
    tokens = bpe.encode(docs, vocabulary_path())
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [("quality", keep_good_text), ("near_duplicates", keep_one_of_each), ("personal_data", mask_people),
          ("mix", mix_sources), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
