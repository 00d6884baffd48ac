"""Stored tables that take in streams as a log of changes.

A batch writes only its own rows, into a folder named after it, so a batch that runs again writes the
same folder. Readers merge the stored table with the latest change of every key; ``compact`` does so
once for all later readers. What is latest is told by columns of the rows, not by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.load import max_value, merge
from fleetspark.sources import snapshots


@dataclass(frozen=True)
class ChangeLog:
    """A table under ``path`` with one row per ``key``.

    Of several changes of a key the one largest in ``order`` counts. It gives an existing row the
    columns ``updates``; a new one takes all.
    """

    path: str
    key: Sequence[str]
    order: Sequence[str]
    updates: Sequence[str]

    def create(self, rows: DataFrame) -> None:
        """Store the first rows, unless there are some already."""
        if not snapshots.snapshot_versions(rows.sparkSession, f"{self.path}/rows"):
            kinds = dict(rows.dtypes)
            unset = {c: F.lit(None).cast("long") for c in self.order if c not in kinds}
            snapshots.write_snapshot(rows.withColumns(unset), f"{self.path}/rows")

    def last_id(self, spark: SparkSession) -> int:
        """The largest ``sequence_id`` of the first rows."""
        return max_value(snapshots.read_snapshot(spark, f"{self.path}/rows", 0), "sequence_id")

    def append(self, changes: DataFrame, stream: str, batch: int) -> None:
        """Store the changes of one batch of a stream, in place of an earlier attempt at it."""
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/{stream}-{batch:010d}")

    def _compacted(self, spark: SparkSession) -> set[str]:
        """Names of the batches that the newest stored rows have."""
        done = f"{self.path}/compacted"
        return {r["name"] for r in snapshots.read_snapshot(spark, done).collect()} if snapshots.snapshot_versions(spark, done) else set()

    def _pending(self, spark: SparkSession) -> list[str]:
        known = self._compacted(spark)
        return [n for n in snapshots.complete_folders(spark, f"{self.path}/changes") if n not in known]

    def _merged(self, spark: SparkSession, names: list[str]) -> DataFrame:
        rows = snapshots.read_snapshot(spark, f"{self.path}/rows")
        if not names:
            return rows
        changes = spark.read.schema(rows.schema).parquet(*[f"{self.path}/changes/{n}" for n in names])
        others = [c for c in rows.columns if c not in self.key]
        latest = changes.groupBy(*self.key).agg(F.max_by(F.struct(*others), F.struct(*self.order)).alias("change")).select(*self.key, "change.*")
        place = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in self.order])
        newer = F.col(f"stored.{self.order[0]}").isNull() | (place("excluded") > place("stored"))
        taken: dict[str, Column] = {c: F.when(newer, F.col(f"excluded.{c}")).otherwise(F.col(f"stored.{c}")) for c in [*self.updates, *self.order]}
        return merge(rows, latest, self.key, taken, set())

    def read(self, spark: SparkSession) -> DataFrame:
        """The table with all changes so far."""
        return self._merged(spark, self._pending(spark))

    def compact(self, spark: SparkSession) -> None:
        """Store the table with all changes so far; a change that is merged again changes nothing."""
        names = self._pending(spark)
        snapshots.write_snapshot(self._merged(spark, names), f"{self.path}/rows")
        done = [(n,) for n in sorted({*names, *self._compacted(spark)})]
        snapshots.write_snapshot(spark.createDataFrame(done, "name string"), f"{self.path}/compacted")
