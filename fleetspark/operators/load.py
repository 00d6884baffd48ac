"""Loading batches into stored tables: dedupe, insert-only, upserts, sequence ids.

Parquet has no MERGE, so every load is a plan over the stored table and the batch whose
result is written as a new snapshot; the stored input is never overwritten. Reducing rows to
one per key is an aggregate (``max``), which combines map-side, so a key that arrives very
many times costs no more than a few rows in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.windows import order_results
from fleetspark.schemas import STATUS_CHANGE_KEY, STATUS_CHANGE_UPDATES

# Key of status changes with the device id compared as a UUID (case-insensitive).
KEY_CASE_FOLDED = {"device_id"}


def key_columns(key: Sequence[str], fold: set[str] = KEY_CASE_FOLDED) -> list[Column]:
    """Key expressions: case-folded where the column holds UUID text."""
    return [F.lower(F.col(k)).alias(k) if k in fold else F.col(k) for k in key]


def dedupe_records(
    df: DataFrame,
    key: Sequence[str] = STATUS_CHANGE_KEY,
    order: Sequence[str] = ("sequence_id",),
    fold: set[str] = KEY_CASE_FOLDED,
) -> DataFrame:
    """One row per key: the row largest in ``order``. Folded key columns come out folded.

    Rows equal in ``order`` but different elsewhere are told apart by their remaining values
    (a value beats a null), so the choice never depends on arrival order. Running it again
    gives the same rows.
    """
    others = [*order, *(c for c in df.columns if c not in key and c not in order)]
    return (
        df.groupBy(*key_columns(key, fold))
        .agg(F.max(F.struct(*others)).alias("_row"))
        .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def max_value(df: DataFrame, col: str) -> int:
    """Largest value of a column (0 for an empty table); a single number reaches the driver."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def assign_sequence(batch: DataFrame, start: int, order: Sequence[str] = ("page_id", "position"), name: str = "sequence_id") -> DataFrame:
    """Increasing load-order ids ``start + 1, start + 2, ...`` in ``order``.

    Rows are sorted over all tasks and numbered within each partition, so only one count per
    partition is ordered as a whole.
    """
    numbered = order_results(batch.drop(name), [F.col(c) for c in order], name)
    return numbered.withColumn(name, F.lit(start) + F.col(name))


def insert_new(
    stored: DataFrame, batch: DataFrame, key: Sequence[str] = STATUS_CHANGE_KEY, fold: set[str] = KEY_CASE_FOLDED
) -> DataFrame:
    """Stored rows unchanged (repeats kept) plus batch rows whose key is not stored.

    ``batch`` must already be one row per key and carry the stored table's columns.
    """
    stored_keys = stored.select(*key_columns(key, fold)).distinct()
    new = batch.join(stored_keys, [batch[k].eqNullSafe(stored_keys[k]) if k not in fold else F.lower(batch[k]).eqNullSafe(stored_keys[k]) for k in key], "left_anti")
    return stored.unionByName(new.select(*stored.columns))


def merge(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    on_match: Mapping[str, Column],
    fold: set[str],
) -> DataFrame:
    """Full outer merge on ``key``; ``on_match`` gives matched values over ``stored.*``/``excluded.*``."""
    s = stored.select(*key_columns(key, fold), *[c for c in stored.columns if c not in key]).withColumn("_in_s", F.lit(True)).alias("stored")
    b = batch.select(*key_columns(key, fold), *[c for c in stored.columns if c not in key]).withColumn("_in_b", F.lit(True)).alias("excluded")
    cond = [F.col(f"stored.{k}").eqNullSafe(F.col(f"excluded.{k}")) for k in key]
    j = s.join(b, cond, "full_outer")
    in_s = F.coalesce(F.col("stored._in_s"), F.lit(False))
    in_b = F.coalesce(F.col("excluded._in_b"), F.lit(False))
    out = []
    for c in stored.columns:
        if c in key:
            out.append(F.when(in_s, F.col(f"stored.{c}")).otherwise(F.col(f"excluded.{c}")).alias(c))
            continue
        matched = on_match.get(c, F.col(f"stored.{c}"))
        out.append(
            F.when(in_s & in_b, matched).when(in_b, F.col(f"excluded.{c}")).otherwise(F.col(f"stored.{c}")).alias(c)
        )
    return j.select(*out)


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str] = STATUS_CHANGE_KEY,
    updates: Sequence[str] = STATUS_CHANGE_UPDATES,
    fold: set[str] = KEY_CASE_FOLDED,
    stored_order: Sequence[str] = ("sequence_id",),
) -> DataFrame:
    """Merge a batch (one row per key) into the stored table.

    Stored rows are first reduced to one per key. On a match the ``updates`` columns take the
    batch's values, nulls included; other columns keep the stored value. Unmatched batch rows
    are inserted; unmatched stored rows stay. One row per key.
    """
    reduced = dedupe_records(stored, key, stored_order, fold)
    return merge(reduced, batch, key, {c: F.col(f"excluded.{c}") for c in updates}, fold)


def upsert_custom(
    stored: DataFrame,
    batch: DataFrame,
    actions: Mapping[str, str | Column],
    key: Sequence[str] = STATUS_CHANGE_KEY,
    fold: set[str] = KEY_CASE_FOLDED,
    stored_order: Sequence[str] = ("sequence_id",),
) -> DataFrame:
    """Merge with user update actions: ``column -> expression`` over ``stored.*`` and
    ``excluded.*`` (the incoming row); columns without an action keep the stored value."""
    reduced = dedupe_records(stored, key, stored_order, fold)
    on_match = {c: (F.expr(a) if isinstance(a, str) else a) for c, a in actions.items()}
    return merge(reduced, batch, key, on_match, fold)


def upgrade_legacy(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Older-shape status changes in the current shape, combined with current rows.

    ``associated_trip`` is the first of ``associated_trips`` (null when null or empty); the
    columns the old shape lacks are null.
    """
    up = legacy.withColumn("associated_trip", F.try_element_at("associated_trips", F.lit(1))).drop("associated_trips")
    for f in current.schema.fields:
        if f.name not in up.columns:
            up = up.withColumn(f.name, F.lit(None).cast(f.dataType))
    return up.select(*current.columns).unionByName(current)
