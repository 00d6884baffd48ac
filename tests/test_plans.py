"""Plan checks: the daily availability pipeline stays in the JVM, shuffles by key and prunes."""

from __future__ import annotations

import pytest
from fleetspark.operators import timeline
from fleetspark.plans.context import FleetTables
from tests.conftest import data_dir, rows_of

# Operators that would mean row-at-a-time Python, an all-pairs join, or one task for all rows.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "BatchEvalPython", "SinglePartition")


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_scan_reads_only_needed_columns(spark):
    t = FleetTables(spark, data_dir("sf0.001"))
    plan = _executed(timeline.device_timeline(t.in_city, bucket_seconds=None))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans
    for unused in ("battery_pct", "associated_ticket", "publication_time", "propulsion_type"):
        assert all(unused not in line for line in scans), unused


def test_plain_timeline_uses_one_exchange(spark):
    t = FleetTables(spark, data_dir("sf0.001"))
    plan = _executed(timeline.device_timeline(t.in_city, bucket_seconds=None))
    # Run detection and renumbering share one partitioning by device.
    assert plan.count("Exchange hashpartitioning") == 1


def test_timeline_is_the_same_however_many_tasks_read_the_events(spark):
    narrow, wide = (FleetTables(spark, data_dir("sf0.001")) for _ in range(2))
    wide.status_changes = wide.status_changes.repartition(2 * spark.sparkContext.defaultParallelism)
    columns = ["provider_id", "device_id", "event_time", "event_type", "row_num"]
    assert rows_of(wide.device_timeline, columns) == rows_of(narrow.device_timeline, columns) != []
