"""Ordered operations per group that stay balanced when one group is huge.

A window ``partitionBy(device).orderBy(time)`` sends each device to one task, so a single
busy or bogus device id can hold a large share of all rows and stall the stage. These helpers
split each group into time buckets: the window runs per (group, bucket), and a small summary
per (group, bucket) carries what crosses a bucket border (row counts before the bucket, the
first row of the next bucket). The summary has at most one row per bucket a group touches,
so its own window per group stays small even for the busiest group.

Buckets cost two extra exchanges, so :func:`bucket_width` measures the busiest group first:
when it fits in one task a plain window is used, otherwise the bucket width is chosen so
that the busiest group's buckets hold about ``rows_per_task`` rows each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
# Rows of one group that one task orders comfortably (a sort that may spill, not a hash map).
DEFAULT_ROWS_PER_TASK = 4_000_000
# Narrowest bucket chosen automatically.
MIN_BUCKET_SECONDS = 60


def bucket_width(
    df: DataFrame, group: Sequence[str], ts: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> int | None:
    """Bucket width in seconds for ordering ``df`` per ``group`` by ``ts``; None: no buckets.

    One aggregate per group (combined map-side) finds the busiest group's row count and time
    span; only that one summary row reaches the driver. Rows are assumed to spread evenly
    over the span, so the width gives about ``rows_per_task`` rows per bucket.
    """
    per_group = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.unix_micros(F.min(F.col(ts).cast("timestamp"))).alias("lo"),
        F.unix_micros(F.max(F.col(ts).cast("timestamp"))).alias("hi"),
    )
    top = per_group.agg(F.max_by(F.struct("n", "lo", "hi"), "n").alias("top")).first()["top"]
    if top is None or top["n"] <= rows_per_task:
        return None
    span_seconds = max(1, (top["hi"] - top["lo"]) // 1_000_000)
    return max(MIN_BUCKET_SECONDS, int(span_seconds * rows_per_task // top["n"]))


def time_bucket(ts: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of an instant: whole ``seconds``-wide steps since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(seconds * 1_000_000))


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row with its bucket's summary; null keys are groups too, as in a window."""
    named = summary.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = [df[k].eqNullSafe(named[f"_key_{k}"]) for k in keys]
    return df.join(named, same, "inner").drop(*(f"_key_{k}" for k in keys))


def number_and_lead(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: str,
    number: str | None = None,
    lead_cols: Sequence[str] = (),
    lead_name: str = "next",
) -> DataFrame:
    """Add a row number and/or the next row's values per group, in ``order``.

    ``number``: name of a 1-based row number per group (ties numbered in any order).
    ``lead_cols``: columns of the next row, as struct column ``lead_name``; null for the last.
    ``bucket``: a column of ``df`` that is non-decreasing along ``order`` within a group, or
    None for one plain window per group (when no group is too large for one task).
    """
    if bucket is None:
        w = Window.partitionBy(*group).orderBy(*order)
        out = df
        if number:
            out = out.withColumn(number, F.row_number().over(w).cast("long"))
        if lead_cols:
            out = out.withColumn(lead_name, F.lead(F.struct(*[F.col(c) for c in lead_cols])).over(w))
        return out
    keys = [*group, bucket]
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df
    aggs: list[Column] = []
    if number:
        out = out.withColumn("_rn_local", F.row_number().over(w))
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    if lead_cols:
        row = F.struct(*[F.col(c) for c in lead_cols])
        out = out.withColumn("_lead_local", F.lead(row).over(w))
        aggs.append(F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("_first"))
    if not aggs:
        return df

    summary = out.groupBy(*keys).agg(*aggs)
    wb = Window.partitionBy(*group).orderBy(bucket)
    cols = [*keys]
    if number:
        before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        cols.append("_offset")
    if lead_cols:
        summary = summary.withColumn("_next_first", F.lead("_first").over(wb))
        cols.append("_next_first")
    out = join_summary(out, summary.select(*cols), keys)
    if number:
        out = out.withColumn(number, F.col("_offset") + F.col("_rn_local")).drop("_offset", "_rn_local")
    if lead_cols:
        out = out.withColumn(lead_name, F.coalesce("_lead_local", "_next_first")).drop("_lead_local", "_next_first")
    return out


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: str,
    value: str,
    name: str,
) -> DataFrame:
    """Cumulative sum of ``value`` per group in ``order`` (rows frame), bucketed as above.

    ``bucket`` None: one plain window per group.
    """
    if bucket is None:
        w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.sum(value).over(w))
    keys = [*group, bucket]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn("_cum_local", F.sum(value).over(w))
    summary = out.groupBy(*keys).agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)))
    out = join_summary(out, summary.select(*keys, "_offset"), keys)
    return out.withColumn(name, F.col("_offset") + F.col("_cum_local")).drop("_offset", "_cum_local")


def latest_so_far(df: DataFrame, group: Sequence[str], ts: str, bucket: str | None, value: str, name: str) -> DataFrame:
    """Largest ``value`` per group among the rows up to and at each row's ``ts``, bucketed as above."""
    keys = [*group, bucket] if bucket else [*group]
    w = Window.partitionBy(*keys).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn(name, F.max(value).over(w))
    if bucket is None:
        return out
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(*keys).agg(F.max(value).alias("_largest")).withColumn("_before", F.max("_largest").over(before))
    out = join_summary(out, summary.select(*keys, "_before"), keys)
    return out.withColumn(name, F.greatest(name, "_before")).drop("_before")
