"""Operators keep the columns of their input, whatever these are called. All texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from cdcflow.llm import mixing, pii, secrets, sharding, simhash

NAMES = ["_text", "_found", "row", "_row_id", "_copies", "_range", "_print", "_shuffle", "text_", "kept", "id", "key", "spans", "first"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = ["write to a@b.co", "password = hunterx9", None, "", "write to a@b.co"]
    df = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    return df.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in NAMES]).cache()


@pytest.mark.parametrize("operator, rows", [
    (pii.find_personal_data, 5), (pii.mask_personal_data, 5), (secrets.find_secrets, 5), (simhash.drop_near_duplicates, 3),
    (lambda d: sharding.assign_shards(d, 2), 5), (lambda d: mixing.mix(d, [1], share=1.0), 5)])
def test_other_columns_stay(documents, operator, rows):
    found = operator(documents)
    assert set(documents.columns) <= set(found.columns) and len(set(found.columns)) == len(found.columns)
    found = found.collect()
    assert len(found) == rows and all(r[n] == f"{n}{r.doc_id}" for r in found for n in NAMES)
    assert not operator(documents.limit(0)).collect()
