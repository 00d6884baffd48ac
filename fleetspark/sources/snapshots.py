"""Tables stored as numbered Parquet snapshots: each load writes a new one, readers take the
newest complete one, and no job writes over the snapshot it reads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` that were written to the end (those with a ``_SUCCESS`` marker)."""
    fs, p, jvm = _fs(spark, parent)
    if not fs.exists(p):
        return []
    inside = [st.getPath() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(path.getName() for path in inside if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def snapshot_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete snapshot numbers of a table folder."""
    return sorted(int(m.group(1)) for name in complete_folders(spark, table_dir) if (m := _NAME.match(name)))


def snapshot_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:010d}"


def write_snapshot(df: DataFrame, table_dir: str, version: int | None = None, replace: bool = False) -> str:
    """Write ``df`` as snapshot ``version`` (default: one after the newest) and return its path.

    ``replace`` lets a replayed step rewrite the snapshot it made before, which keeps replays
    idempotent; it never touches the snapshot the step read.
    """
    spark = df.sparkSession
    if version is None:
        versions = snapshot_versions(spark, table_dir)
        version = (versions[-1] + 1) if versions else 0
    path = snapshot_path(table_dir, version)
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """The newest complete snapshot of a table (or the given one)."""
    if version is None:
        versions = snapshot_versions(spark, table_dir)
        if not versions:
            raise FileNotFoundError(f"no snapshot in {table_dir}")
        version = versions[-1]
    return spark.read.parquet(snapshot_path(table_dir, version))
