"""Range bounds as instants or wall-clock values, and micro-second arithmetic on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(value: dt.datetime | dt.date | str | int) -> int:
    """Epoch microseconds of a bound; naive values and ISO text without offset are UTC."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def bound(micros: int, local: bool = False) -> Column:
    """Literal instant (or wall-clock ``timestamp_ntz`` when ``local``) at epoch micros."""
    if local:
        return _ntz(micros)
    return F.timestamp_micros(F.lit(micros))


def _ntz(micros: int) -> Column:
    text = (_EPOCH + dt.timedelta(microseconds=micros)).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def micros_of(col: Column, local: bool = False) -> Column:
    """Epoch micros of an instant, or of a wall-clock value read as if it were UTC."""
    if local:
        return F.timestamp_diff("MICROSECOND", _ntz(0), col.cast("timestamp_ntz"))
    return F.unix_micros(col.cast("timestamp"))


def from_micros(col: Column, local: bool = False) -> Column:
    """Inverse of :func:`micros_of`."""
    if local:
        return F.timestamp_add("MICROSECOND", col, _ntz(0))
    return F.timestamp_micros(col)


def whole_seconds(micros: Column) -> Column:
    """Cut epoch micros down to whole seconds (still in micros)."""
    return F.floor(micros / F.lit(1_000_000)) * F.lit(1_000_000)
