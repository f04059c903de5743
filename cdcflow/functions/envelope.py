"""Column expressions over decoded change messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdcflow import schemas

# Operations a change message may carry: snapshot read, insert, update, delete.
CHANGE_OPS = ["c", "r", "u", "d"]
# Operations whose after image is a row of the table.
UPSERT_OPS = ["c", "r", "u"]

# Validation outcomes in the order they are tested; the first that applies wins.
REASONS = ["malformed", "no_payload", "unknown_op", "null_key", "not_null", "too_long"]


def image(op: Column | str = "op", before: str = "before", after: str = "after") -> Column:
    """The image that identifies a change: `before` for deletes, else `after`."""
    op_col = F.col(op) if isinstance(op, str) else op
    return F.when(op_col == "d", F.col(before)).otherwise(F.col(after))


def validation_reason(
    malformed: Column,
    payload_present: Column,
    op: Column,
    img: Column,
    required: list[str] | None = None,
    key: str = schemas.KEY,
    direction: str | None = "directionId",
    max_chars: int = schemas.DIRECTION_MAX_CHARS,
) -> Column:
    """First rule a message breaks, or 'ok'. Tombstones must be excluded first.

    Tables without a text column of limited length pass no `direction`.
    """
    required = schemas.REQUIRED_COLUMNS if required is None else required
    any_null = F.lit(False)
    for name in required:
        any_null = any_null | img[name].isNull()
    return (
        F.when(malformed, "malformed")
        .when(~payload_present, "no_payload")
        .when(op.isNull() | ~op.isin(*CHANGE_OPS), "unknown_op")
        .when(img[key].isNull(), "null_key")
        .when(any_null, "not_null")
        .when(F.char_length(img[direction]) > max_chars if direction else F.lit(False), "too_long")
        .otherwise("ok")
    )


def log_position(file: str = "source_file", pos: str = "source_pos", row: str = "source_row") -> Column:
    """Orderable log position (file, pos, row) of a change within one server."""
    return F.struct(F.col(file).alias("file"), F.col(pos).alias("pos"), F.col(row).alias("row"))


def epoch_millis_to_timestamp(c: Column) -> Column:
    """Epoch milliseconds to a timestamp; null stays null."""
    return F.timestamp_millis(c)


def serving_columns(img: str = "after") -> list[Column]:
    """The twelve serving columns of a wire image: lower-case names, typed."""
    s = F.col(img)
    return [
        s["record_id"].alias("record_id"),
        s["id"].alias("id"),
        s["routeId"].alias("routeid"),
        s["directionId"].alias("directionid"),
        s["kph"].alias("kph"),
        s["predictable"].cast("int").alias("predictable"),
        s["secsSinceReport"].alias("secssincereport"),
        s["heading"].alias("heading"),
        s["lat"].alias("lat"),
        s["lon"].alias("lon"),
        s["leadingVehicleId"].alias("leadingvehicleid"),
        epoch_millis_to_timestamp(s["event_time"]).alias("event_time"),
    ]
