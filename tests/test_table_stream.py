"""A stream of any table: its columns, restarts and faulty messages. All messages are made up for the test."""

import json

from cdcflow import schemas
from cdcflow.sinks.lake_table import LakeTable

TYPES = {"code": "int32", "yard": "string", "weight": "double", "colour": "string"}


def message(pos, op, before, after):
    fields = [{"field": c, "type": TYPES[c]} for c in (after or before)]
    return json.dumps({"schema": {"fields": [{"field": "before", "fields": fields}, {"field": "after", "fields": fields}]},
                       "payload": {"before": before, "after": after, "op": op,
                                   "source": {"server_id": 1, "file": "log.1", "pos": pos, "row": 0}}})


def land(spark, path, start, values):
    rows = [(None, None if v is None else v.encode(), "yard", 0, start + i, None, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_only_own_folders_are_deleted(spark, scratch):
    table = LakeTable(spark, f"{scratch}/lake")
    row = tuple([1, 1, 1, "d", 1, 1, 1, 1, 0.0, 0.0, None, None])
    for version in range(4):
        table.write_version(spark.createDataFrame([row], schemas.SERVING_SCHEMA), version, ["routeid=1"])
    assert LakeTable(spark, table.path).drop_expired() == []
    assert [f.split("/")[-2] for f in table.drop_expired()] == ["version=0", "version=1"]
    assert table.drop_expired() == []
    assert table.snapshot().count() == 1
