"""Shared fixtures: one local Spark session pinned to UTC, and the test-table folders."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = f"{ROOT}:{os.environ.get('PYTHONPATH', '')}"  # for Spark's Python workers


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[4]")
        .appName("fleetspark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetspark-test-ckpt-"))
    yield s
    s.stop()


def norm(value):
    """Comparable form: UTC-naive datetimes, rounded floats, tuples for lists."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 9)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()), key=sort_key)
