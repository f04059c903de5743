"""Inferring a JSON schema from sample messages, as the job does at start-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def infer_schema(spark: SparkSession, samples: DataFrame | str, column: str = "body") -> T.StructType:
    """Spark's JSON inference over sample documents.

    `samples` is a folder of sample message files (one document per file,
    which may span lines) or a DataFrame with one document per row in
    `column` (a handful of samples, handed to the reader as strings).
    """
    if isinstance(samples, str):
        return spark.read.option("multiLine", "true").json(samples).schema
    return spark.read.json(samples.select(column).rdd.map(lambda r: r[0])).schema


def leaf_fields(schema: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """(dot path, simple type name) of every leaf; array elements add no name part."""
    out: list[tuple[str, str]] = []
    if isinstance(schema, T.StructType):
        for f in schema.fields:
            out.extend(leaf_fields(f.dataType, f"{prefix}{f.name}."))
    elif isinstance(schema, T.ArrayType):
        out.extend(leaf_fields(schema.elementType, prefix))
    else:
        out.append((prefix.rstrip("."), schema.simpleString()))
    return out


def schema_fields(spark: SparkSession, samples: DataFrame, column: str = "body") -> DataFrame:
    """The inferred schema as rows (field_path, type)."""
    rows = leaf_fields(infer_schema(spark, samples, column))
    return spark.createDataFrame(rows, "field_path string, type string")
