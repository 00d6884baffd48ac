"""Session settings the jobs rely on, and where they may write intermediate data."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    In local mode with nothing configured, a fresh temporary folder is set; on a cluster the
    setting is required, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleet jobs")
    path = tempfile.mkdtemp(prefix="fleetspark-checkpoints-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's own written tables, inside the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a plan reads one intermediate result in several branches; the checkpoint keeps
    the result's partitioning, so a following window or join on the same keys adds no shuffle.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_free(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet; what it shuffled leaves the disk at once, not when the driver collects garbage."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    A Parquet file with one row group is read by one task however many cores there are; the
    JSON parsing and zone tests after it are CPU-bound. A wide input is returned unchanged,
    so large tables get no extra exchange; a streaming frame is returned unchanged too.
    Filters are pushed below this exchange, so put CPU-heavy tests in a projection and filter
    after a checkpoint, or behind a generator such as an explode.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
