"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most keys that a join sends to every task.
COMMON = 1000


def join_counted(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Join a written table with one row a key, whose ``n`` says how many rows of the table have it.

    Keys that hold over 1/``COMMON`` of the rows are fewer than ``COMMON``, whatever the data. They
    are sent to all tasks, so the rows of a common key stay spread; the others meet by key.
    """
    least = rows.count() // COMMON
    common, others = keys.filter(F.col("n") > least), keys.filter(F.col("n") <= least)
    rest = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(others, key)
    return rows.join(F.broadcast(common), key).unionByName(rest)
