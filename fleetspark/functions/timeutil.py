"""Wall-clock conversion and time-range completion.

Instants are ``timestamp`` (UTC internally); wall clock is ``timestamp_ntz``. Both
conversions go through the session time zone consistently, so they hold for any session
zone; jobs still pin the session to UTC so that casts and printed values agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.geojson import epoch_timestamp
from fleetspark.schemas import CITY_TZ, EPOCH_MILLIS_THRESHOLD


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_time(col: Column | str, tz: str = CITY_TZ) -> Column:
    """Instant to the wall clock of ``tz`` as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), _c(col).cast("timestamp").cast("timestamp_ntz"))


def from_local_time(col: Column | str, tz: str = CITY_TZ) -> Column:
    """Wall clock of ``tz`` back to an instant (the inverse of :func:`local_time`).

    In the repeated autumn hour the earlier instant is taken; a wall-clock time skipped in
    spring moves forward by the length of the gap.
    """
    return F.convert_timezone(F.lit(tz), F.current_timezone(), _c(col).cast("timestamp_ntz")).cast("timestamp")


def parse_instant(col: Column | str, threshold: int = EPOCH_MILLIS_THRESHOLD) -> Column:
    """Instant from a timestamp, an epoch number (seconds or milliseconds) or ISO-8601 text."""
    c = _c(col)
    text = c.cast("string")
    is_number = text.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    return F.when(is_number, epoch_timestamp(F.floor(text.cast("double")), threshold)).otherwise(
        F.try_to_timestamp(text)
    )


def time_range(
    start: Column | str | None = None,
    end: Column | str | None = None,
    duration_seconds: Column | str | None = None,
) -> Column:
    """Complete a range from two of start, end and duration.

    Returns ``struct<range_start, range_end, seconds>``. Given start and duration the end is
    start + duration; given end and duration the start is end - duration; given start and end
    they are put in order. Reversed ends are swapped, so ``seconds`` is never negative.
    """
    s = parse_instant(start) if start is not None else F.lit(None).cast("timestamp")
    e = parse_instant(end) if end is not None else F.lit(None).cast("timestamp")
    d = _c(duration_seconds).cast("long") if duration_seconds is not None else F.lit(None).cast("long")
    s_from = F.coalesce(s, F.timestamp_add("SECOND", -d, e))
    e_from = F.coalesce(e, F.timestamp_add("SECOND", d, s))
    lo = F.least(s_from, e_from)
    hi = F.greatest(s_from, e_from)
    secs = F.timestamp_diff("SECOND", lo, hi)
    return F.struct(lo.alias("range_start"), hi.alias("range_end"), secs.alias("seconds"))
