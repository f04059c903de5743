"""Decoding and validating change messages (the envelope operators).

A message is a Kafka-shaped row whose `value` holds the JSON envelope
`{"schema": ..., "payload": {before, after, source, op, ts_ms, transaction}}`.
The envelope is parsed exactly once per message: `explode(array(parsed))`
stops the optimizer from copying the parse into every filter above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow import schemas
from cdcflow.functions.envelope import image, serving_columns, validation_reason

CORRUPT = "_corrupt_record"

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

MESSAGE_COLUMNS = ["partition", "offset", "timestamp"]


def message_text(df: DataFrame, value: str = "value") -> DataFrame:
    """Keeps the message body as text, with the message's partition and offset."""
    keep = [c for c in MESSAGE_COLUMNS if c in df.columns]
    return df.select(*keep, F.col(value).cast("string").alias("value"))


def parse_envelope(df: DataFrame, schema: T.StructType = schemas.ENVELOPE_SCHEMA,
                   value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parses the JSON body into `env` (a struct) once; bad input gives `malformed`.

    Adds: env (parsed struct), malformed (text present but not valid for the
    declared schema: unparseable, or a field of the wrong JSON type),
    tombstone (null value) and value_bytes (message size in bytes).
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != value]
    parse_schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    text = F.col(value).cast("string")
    parsed = (
        df.select(
            *keep,
            F.col(value).isNull().alias("tombstone"),
            F.coalesce(F.length(F.col(value)), F.lit(0)).cast("bigint").alias("value_bytes"),
            F.explode(F.array(F.from_json(text, parse_schema, JSON_OPTIONS))).alias("env"),
        )
    )
    malformed = ~F.col("tombstone") & (F.col("env").isNull() | F.col(f"env.{CORRUPT}").isNotNull())
    return parsed.withColumn("malformed", malformed)


def decode_changes(messages: DataFrame, keep: list[str] | None = None, with_value: bool = False,
                   row: T.DataType = schemas.WIRE_ROW, key: str = schemas.KEY, texts: bool = False, **rules) -> DataFrame:
    """Decodes messages into envelope fields, images and a validation reason.

    Output columns: the kept message columns (partition, offset, timestamp by
    default), tombstone, value_bytes, malformed, has_payload, op, ts_ms,
    source_ts_ms, snapshot, server_id, source_file, source_pos, source_row,
    before, after (wire images), image (after, or before for deletes),
    record_id (the key of that image), reason ('tombstone', 'ok' or the first
    broken rule) and, if asked, value (text).

    `row` declares the columns of the changed table and `key` its key; `rules`
    are those of `validation_reason`. With `texts`, the names of the columns that
    the message itself declares as text are added.
    """
    keep = [c for c in (keep if keep is not None else MESSAGE_COLUMNS) if c in messages.columns]
    src = messages.select(*keep, "value")
    if with_value:
        src = src.withColumn("value_text", F.col("value").cast("string"))
        keep = keep + ["value_text"]
    envelope = schemas.envelope_of(row)
    p = parse_envelope(src, envelope.add(schemas.DESCRIPTOR) if texts else envelope, keep=keep)
    pay = F.col("env.payload")
    if texts:
        images = F.filter("env.schema.fields", lambda f: f["field"].isin("before", "after"))
        declared = F.filter(F.flatten(images["fields"]), lambda f: f["type"] == "string")
    op = pay["op"]
    decoded = p.select(
        *keep, "tombstone", "value_bytes", "malformed",
        (~F.col("tombstone") & pay.isNotNull()).alias("has_payload"),
        op.alias("op"),
        pay["ts_ms"].alias("ts_ms"),
        pay["source"]["ts_ms"].alias("source_ts_ms"),
        pay["source"]["snapshot"].alias("snapshot"),
        pay["source"]["server_id"].alias("server_id"),
        pay["source"]["file"].alias("source_file"),
        pay["source"]["pos"].alias("source_pos"),
        pay["source"]["row"].alias("source_row"),
        pay["before"].alias("before"),
        pay["after"].alias("after"),
        *([F.array_distinct(declared["field"]).alias("texts")] if texts else []),
    )
    img = image("op")
    reason = F.when(F.col("tombstone"), "tombstone").otherwise(
        validation_reason(F.col("malformed"), F.col("has_payload"), F.col("op"), img, key=key, **rules)
    )
    out = decoded.withColumn("image", img).withColumn("reason", reason)
    out = out.withColumn("record_id", F.col("image")[key])
    if with_value:
        out = out.withColumnRenamed("value_text", "value")
    return out


def distinct_messages(df: DataFrame, partition: str = "partition", offset: str = "offset") -> DataFrame:
    """One row per (partition, offset): a message delivered as whole copies counts once.

    Applied after projection so the shuffle carries narrow rows; map-side
    partial aggregation drops most copies before the exchange.
    """
    return df.dropDuplicates([partition, offset])


def after_image(df: DataFrame, img: str = "after") -> DataFrame:
    """Expands a wire image into the twelve typed serving columns."""
    return df.select(*serving_columns(img))


def conform(df: DataFrame, rename: dict[str, str] | None = None,
            schema: T.StructType = schemas.SERVING_SCHEMA) -> DataFrame:
    """Renames, reorders and casts columns to a declared schema.

    `rename` maps target names to input names; by default names match
    case-insensitively (routeId -> routeid). Whole numbers become timestamps
    as epoch milliseconds, which is how messages carry them.
    """
    lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for f in schema.fields:
        src = (rename or {}).get(f.name) or lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            millis = isinstance(f.dataType, T.TimestampType) and isinstance(df.schema[src].dataType, T.LongType)
            cols.append((F.timestamp_millis(src) if millis else F.col(src).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def validate(decoded: DataFrame, on_invalid: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Splits decoded messages into (good, rejected); tombstones go to neither.

    on_invalid='fail' raises inside the job on the first null key, as the
    source table's NOT NULL key would.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    checked = decoded
    if on_invalid == "fail":
        checked = decoded.withColumn(
            "reason",
            F.when(F.col("reason") == "null_key",
                   F.raise_error(F.lit("change message with a null record_id"))).otherwise(F.col("reason")),
        )
    good = checked.where(F.col("reason") == "ok")
    rejected = checked.where(~F.col("tombstone") & (F.col("reason") != "ok"))
    return good, rejected
