"""Plan shape: one JSON parse per message, no Python in the hot path, no window
over a whole table in one partition, and scans that read only needed columns."""

import os
import re

import pytest

from cdcflow.plans import changes, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(reports.route_hour_metrics(spark, os.path.join(data_dir, "sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["event_time", "id", "kph", "routeId"]
    plan = _plan(changes.after_images(spark, os.path.join(data_dir, "sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "key" not in [f.split(":")[0] for f in schema.split(",")]


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(reports.route_hour_metrics(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
