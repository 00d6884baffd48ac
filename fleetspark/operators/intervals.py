"""Range predicates over windows and trips, fleet filters, and windows cut into days.

A closed window [s, e] meets a range [S, E] when
``(s <= S and e > S) or (s < E and e >= E) or (s >= S and e <= E)``: touching an end is not
enough unless the window lies inside. Without a cutoff an open window (null end) meets the
range when ``s < E``. With a cutoff of ``c > 0`` days an open window must start within
``[S - c days, E]``, and a closed window longer than ``c`` whole days is dropped whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.ranges import DAY_SECONDS, bound, from_micros, micros_of, to_micros, whole_seconds

_DAY_US = DAY_SECONDS * 1_000_000


def meets_range(s: Column, e: Column, start: Column, end: Column) -> Column:
    """The closed-window overlap rule; null ends give null."""
    return ((s <= start) & (e > start)) | ((s < end) & (e >= end)) | ((s >= start) & (e <= end))


def window_passes(
    s: Column, e: Column, start: Column, end: Column, cutoff: int | Column = -1, start_minus_cutoff: Column | None = None
) -> Column:
    """Overlap rule with the cutoff rules for windows whose end may be null."""
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    days = F.floor(F.timestamp_diff("MICROSECOND", s, e) / F.lit(_DAY_US))
    lower = start_minus_cutoff if start_minus_cutoff is not None else F.timestamp_add("MICROSECOND", -c * F.lit(_DAY_US), start)
    closed = meets_range(s, e, start, end) & ((c <= 0) | (days <= c))
    open_ = F.when(c <= 0, s < end).otherwise((s >= lower) & (s <= end))
    return s.isNotNull() & F.when(e.isNull(), open_).otherwise(closed)


def _cols(local: bool) -> tuple[str, str]:
    return ("start_time_local", "end_time_local") if local else ("start_time", "end_time")


def overlapping(
    windows: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    cutoff: int = -1,
    local: bool = False,
) -> DataFrame:
    """Windows meeting [start, end], open ones included; with ``cutoff`` > 0, the cutoff rules."""
    sc, ec = _cols(local)
    S, E = bound(to_micros(start), local), bound(to_micros(end), local)
    # The first is a plain conjunct that the scan can use as a pushed-down filter.
    return windows.filter((F.col(sc) <= E) & window_passes(F.col(sc), F.col(ec), S, E, cutoff))


def filter_fleet(
    df: DataFrame,
    provider_name: str | None = None,
    vehicle_types: Sequence[str] | None = None,
    predicates: Sequence[Column | str] = (),
) -> DataFrame:
    """Provider name compared ignoring case, vehicle types exactly, extra predicates ANDed."""
    out = df
    if provider_name is not None:
        out = out.filter(F.lower(F.col("provider_name")) == F.lit(provider_name.lower()))
    if vehicle_types is not None:
        out = out.filter(F.col("vehicle_type").isin(list(vehicle_types)))
    for p in predicates:
        out = out.filter(F.expr(p) if isinstance(p, str) else p)
    return out


def query_availability(
    windows: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    provider_name: str | None = None,
    vehicle_types: Sequence[str] | None = None,
    start_types: Sequence[str] | None = None,
    end_types: Sequence[str] | None = None,
    cutoff: int = -1,
    local: bool = False,
    predicates: Sequence[Column | str] = (),
) -> DataFrame:
    """Windows meeting a range for one operator, vehicle types and event types.

    An ``end_types`` list keeps only windows whose end type is listed, which excludes open
    windows.
    """
    out = filter_fleet(overlapping(windows, start, end, cutoff, local), provider_name, vehicle_types, predicates)
    if start_types is not None:
        out = out.filter(F.col("start_event_type").isin(list(start_types)))
    if end_types is not None:
        out = out.filter(F.col("end_event_type").isin(list(end_types)))
    return out


def query_trips(
    trips: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    provider_name: str | None = None,
    vehicle_types: Sequence[str] | None = None,
    cutoff: int = -1,
    predicates: Sequence[Column | str] = (),
) -> DataFrame:
    """Trips whose [start_time, end_time] meets the range, with the cutoff length rule."""
    S, E = bound(to_micros(start)), bound(to_micros(end))
    s, e = F.col("start_time"), F.col("end_time")
    keep = (s <= E) & meets_range(s, e, S, E)
    if cutoff > 0:
        keep = keep & (F.floor(F.timestamp_diff("MICROSECOND", s, e) / F.lit(_DAY_US)) <= cutoff)
    return filter_fleet(trips.filter(keep), provider_name, vehicle_types, predicates)


def day_count(start_us: int, end_us: int) -> int:
    """Number of 24-hour steps from ``start`` while the step's start is before ``end``."""
    return max(0, -(-(end_us - start_us) // _DAY_US))


def windows_by_day(
    windows: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    cutoff: int = -1,
    local: bool = False,
    keep: Sequence[str] = ("provider_name", "vehicle_type", "device_id"),
) -> DataFrame:
    """Each window cut into the 24-hour days it meets, clipped to each day.

    One row per (window, day) passing that day's rule, with clip times cut to whole seconds
    and the clipped length in seconds. Only the days a window can meet are generated, so a
    window costs rows in proportion to its length, never to the whole range.
    """
    sc, ec = _cols(local)
    s0, e0 = to_micros(start), to_micros(end)
    n = day_count(s0, e0)
    s_us = micros_of(F.col(sc), local)
    e_us = micros_of(F.col(ec), local)
    first = F.greatest(F.floor((s_us - F.lit(s0)) / F.lit(_DAY_US)) - 1, F.lit(0))
    last_closed = F.floor((e_us - F.lit(s0)) / F.lit(_DAY_US))
    last_open = F.lit(n - 1) if cutoff <= 0 else F.floor((s_us + F.lit(cutoff * _DAY_US) - F.lit(s0)) / F.lit(_DAY_US))
    last = F.least(F.coalesce(last_closed, last_open), F.lit(n - 1))
    df = windows.filter(F.col(sc).isNotNull() & (s_us <= F.lit(s0 + n * _DAY_US))).withColumn(
        "_day", F.explode(F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>")))
    )
    day_start_us = F.lit(s0) + F.col("_day") * F.lit(_DAY_US)
    day_end_us = day_start_us + F.lit(_DAY_US)
    S, E = from_micros(day_start_us, local), from_micros(day_end_us, local)
    df = df.filter(window_passes(F.col(sc), F.col(ec), S, E, cutoff))
    a = F.greatest(whole_seconds(s_us), day_start_us)
    b = F.least(F.coalesce(whole_seconds(e_us), day_end_us), day_end_us)
    return df.select(
        *keep,
        S.alias("day_start"),
        from_micros(a, local).alias("clip_start"),
        from_micros(b, local).alias("clip_end"),
        F.greatest((b - a) / F.lit(1_000_000), F.lit(0)).cast("long").alias("seconds"),
    )
