"""Device timelines and idle windows.

Events outside the city are removed first, so they never close a window. Each device's
in-city events are ordered by ``event_time`` then ``sequence_id``. There are two classes,
``available`` and everything else; within a run of one class only the last row is kept, so
the timeline alternates. An idle window runs from a kept ``available`` row to the next kept
row; when there is none the window is open (null end).

All ordered steps go through :mod:`fleetspark.operators.ordered`, so one device holding a
large share of all events is split over many tasks instead of one. By default the busiest
device is measured first and time buckets are used only when it is too large for one task;
pass ``bucket_seconds`` to fix the width, or None to always use a plain window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.ordered import bucket_width, number_and_lead, time_bucket

DEVICE = ["provider_id", "vehicle_type", "device_id"]
ORDER = ["event_time", "sequence_id"]
_CARRY = ["provider_name", "event_location"]
# Default for ``bucket_seconds``: measure the busiest device and decide.
AUTO = "auto"

BucketSeconds = int | str | None


def _width(events: DataFrame, bucket_seconds: BucketSeconds) -> int | None:
    return bucket_width(events, DEVICE, "event_time") if bucket_seconds == AUTO else bucket_seconds


def _bucketed(df: DataFrame, width: int | None) -> tuple[DataFrame, str | None]:
    if width is None:
        return df, None
    return df.withColumn("_bucket", time_bucket("event_time", width)), "_bucket"


def _prepared(events: DataFrame) -> DataFrame:
    cols = [*DEVICE, *[c for c in _CARRY if c in events.columns], "sequence_id", "event_time", "event_type", "event_type_reason"]
    return events.select(*cols)


def _unbucketed(df: DataFrame) -> DataFrame:
    return df.drop("_bucket") if "_bucket" in df.columns else df


def sequence_events(in_city_events: DataFrame, bucket_seconds: BucketSeconds = AUTO) -> DataFrame:
    """Number each device's in-city events from 1 in time order."""
    df = _prepared(in_city_events)
    df, bucket = _bucketed(df, _width(df, bucket_seconds))
    return _unbucketed(number_and_lead(df, DEVICE, ORDER, bucket, number="row_num"))


def device_timeline(
    in_city_events: DataFrame,
    bucket_seconds: BucketSeconds = AUTO,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Keep the last event of each same-class run and renumber the survivors.

    Output: the device columns, ``provider_name``, ``event_location``, ``sequence_id``,
    ``event_time``, ``event_type``, ``event_type_reason`` and ``row_num`` from 1.
    ``materialize`` (for example a checkpoint) is applied to the kept rows before bucketed
    renumbering, so that pass reads them instead of recomputing the first.
    """
    df = _prepared(in_city_events)
    df, bucket = _bucketed(df, _width(df, bucket_seconds))
    df = df.withColumn("_avail", F.col("event_type") == "available")
    df = number_and_lead(df, DEVICE, ORDER, bucket, lead_cols=["_avail"], lead_name="_next")
    kept = df.filter(F.col("_next").isNull() | (F.col("_next._avail") != F.col("_avail"))).drop("_next", "_avail")
    if materialize is not None and bucket is not None:
        # Bucketed steps read their input twice (rows and bucket summary); a plain window
        # renumbers in the same exchange and sort as the first pass, so it needs no copy.
        kept = materialize(kept)
    return _unbucketed(number_and_lead(kept, DEVICE, ORDER, bucket, number="row_num"))


def idle_windows(timeline: DataFrame, bucket_seconds: BucketSeconds = AUTO) -> DataFrame:
    """Pair every kept ``available`` row with the next kept row of its device.

    The next row gives ``end_time``, ``end_event_type`` and ``end_reason``; all three are
    null for the last row (an open window). The timeline must alternate, as produced by
    :func:`device_timeline`.
    """
    df, bucket = _bucketed(timeline, _width(timeline, bucket_seconds))
    df = number_and_lead(
        df,
        DEVICE,
        ["row_num"],
        bucket,
        lead_cols=["event_time", "event_type", "event_type_reason"],
        lead_name="_next",
    )
    return df.filter(F.col("event_type") == "available").select(
        "provider_id",
        "provider_name",
        "vehicle_type",
        "device_id",
        F.col("event_time").alias("start_time"),
        F.col("event_type").alias("start_event_type"),
        F.col("event_type_reason").alias("start_reason"),
        "event_location",
        F.col("_next.event_time").alias("end_time"),
        F.col("_next.event_type").alias("end_event_type"),
        F.col("_next.event_type_reason").alias("end_reason"),
    )
