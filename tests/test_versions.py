"""Writers that share a table: version numbers, crashes, and settings kept with the table."""

import pytest

from cdcflow.sinks.lake_table import LakeTable
from cdcflow.streaming import dashboards
from test_table_stream import land, message


def test_a_number_is_given_once(spark, scratch):
    one, two = LakeTable(spark, f"{scratch}/lake"), LakeTable(spark, f"{scratch}/lake")
    assert [one.reserve(), two.reserve(), two.reserve(), one.reserve()] == [0, 1, 2, 3]


def crash_at(monkeypatch, method, after):
    """Makes a method of the table fail once, before or after its work."""
    real = getattr(LakeTable, method)

    def fail(self, *args, **kwargs):
        if after:
            real(self, *args, **kwargs)
        monkeypatch.setattr(LakeTable, method, real)
        raise RuntimeError("lost")

    monkeypatch.setattr(LakeTable, method, fail)


def test_a_bounded_read_of_the_topic(spark, scratch):
    from cdcflow.sources.change_log import read_change_log
    land(spark, f"{scratch}/topic", 0, [message(1, "c", None, {"code": 1, "yard": "A"}), None])
    assert [r.offset for r in read_change_log(spark, "parquet", f"{scratch}/topic").orderBy("offset").collect()] == [0, 1]
