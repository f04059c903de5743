"""Schemas of the worked example: vehicle position reports.

This is the only module that knows about buses. Every operator takes column
names as arguments; the defaults below are the report table's.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "record_id"
PARTITION_COLUMN = "routeid"

# The twelve columns of the source table, in source order, with source names.
SOURCE_COLUMNS = [
    "record_id", "id", "routeId", "directionId", "predictable", "secsSinceReport",
    "kph", "heading", "lat", "lon", "leadingVehicleId", "event_time",
]

# Source columns that the source table declares NOT NULL (besides the key).
REQUIRED_COLUMNS = ["id", "routeId", "secsSinceReport", "kph", "lat", "lon"]

# Longest directionId the source table accepts (VARCHAR(40)).
DIRECTION_MAX_CHARS = 40

# Serving table columns in serving order: lower-case names, kph moved to fifth.
SERVING_COLUMNS = [
    "record_id", "id", "routeid", "directionid", "kph", "predictable",
    "secssincereport", "heading", "lat", "lon", "leadingvehicleid", "event_time",
]

SOURCE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("routeId", T.IntegerType()),
    T.StructField("directionId", T.StringType()),
    T.StructField("predictable", T.ShortType()),
    T.StructField("secsSinceReport", T.IntegerType()),
    T.StructField("kph", T.IntegerType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("leadingVehicleId", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
])

SERVING_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("routeid", T.IntegerType()),
    T.StructField("directionid", T.StringType()),
    T.StructField("kph", T.IntegerType()),
    T.StructField("predictable", T.IntegerType()),
    T.StructField("secssincereport", T.IntegerType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("leadingvehicleid", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
])

# A report image as it travels in a change message: event_time is epoch
# milliseconds and predictable is a number.
WIRE_ROW = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("routeId", T.IntegerType()),
    T.StructField("directionId", T.StringType()),
    T.StructField("predictable", T.IntegerType()),
    T.StructField("secsSinceReport", T.IntegerType()),
    T.StructField("kph", T.IntegerType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("leadingVehicleId", T.IntegerType()),
    T.StructField("event_time", T.LongType()),
])

SOURCE_INFO = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("gtid", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("thread", T.LongType()),
    T.StructField("query", T.StringType()),
])

TRANSACTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("total_order", T.LongType()),
    T.StructField("data_collection_order", T.LongType()),
])

PAYLOAD = T.StructType([
    T.StructField("before", WIRE_ROW),
    T.StructField("after", WIRE_ROW),
    T.StructField("source", SOURCE_INFO),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("transaction", TRANSACTION),
])

# The envelope's type descriptor ("schema") is deliberately not part of the envelope
# schemas: leaving it out keeps the parse narrow. Whoever learns a table's columns adds it.
DESCRIPTOR = T.StructField("schema", T.StructType([T.StructField("fields", T.ArrayType(T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()), T.StructField("type", T.StringType())])))])))]))


def envelope_of(row: T.DataType) -> T.StructType:
    """The envelope schema of changes to a table with these columns, or with images as a map of texts."""
    images = {"before": row, "after": row}
    return T.StructType([T.StructField("payload", T.StructType(
        [T.StructField(f.name, images.get(f.name, f.dataType)) for f in PAYLOAD.fields]))])


ENVELOPE_SCHEMA = envelope_of(WIRE_ROW)

# A message as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

OFFSET_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("committed", T.BooleanType()),
])

# Fields of one vehicle object in a feed response, as typed rows carry them.
FEED_VEHICLE_FIELDS = [
    ("id", T.IntegerType()),
    ("routeId", T.IntegerType()),
    ("directionId", T.StringType()),
    ("predictable", T.ShortType()),
    ("secsSinceReport", T.IntegerType()),
    ("kph", T.IntegerType()),
    ("heading", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("leadingVehicleId", T.IntegerType()),
]

# The vehicle fleet as its dashboards read it.
FLEET_SCHEMA = T.StructType([
    T.StructField("vehicle_no", T.LongType()), T.StructField("plate", T.StringType()),
    T.StructField("depot", T.StringType()), T.StructField("seats", T.LongType()),
    T.StructField("length_m", T.DoubleType()), T.StructField("electric", T.BooleanType()),
    T.StructField("note", T.StringType()), T.StructField("changed_at", T.LongType()),
    T.StructField("ramp", T.StringType()),
])
