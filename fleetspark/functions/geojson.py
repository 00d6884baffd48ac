"""GeoJSON Point Features stored as JSON text, and epoch timestamps inside them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.schemas import EPOCH_MILLIS_THRESHOLD, POINT_FEATURE


def epoch_timestamp(col: Column | str, threshold: int = EPOCH_MILLIS_THRESHOLD) -> Column:
    """Epoch integer to an instant: milliseconds at or above ``threshold``, else seconds.

    A fixed threshold, rather than one read from the current clock, keeps results
    reproducible (1e11 seconds lies in the year 5138, 1e11 milliseconds in 1973).
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("long")
    return F.when(c.isNull(), F.lit(None).cast("timestamp")).when(
        c >= F.lit(threshold), F.timestamp_millis(c)
    ).otherwise(F.timestamp_seconds(c))


def parse_feature(col: Column | str) -> Column:
    """Parse Feature JSON text into ``struct<type, properties<timestamp>, geometry>``.

    Key order and white space do not matter; a mistyped field becomes null on its own.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, POINT_FEATURE)


def point_of(feature: Column) -> Column:
    """``array<double>`` [lon, lat] of a parsed Feature; null unless a Point with two coordinates."""
    geom = feature["geometry"]
    coords = geom["coordinates"]
    ok = (
        (geom["type"] == F.lit("Point"))
        & (F.size(coords) >= 2)
        & F.try_element_at(coords, F.lit(1)).isNotNull()
        & F.try_element_at(coords, F.lit(2)).isNotNull()
    )
    return F.when(ok, F.slice(coords, 1, 2))


def bind(value: Column, fn) -> Column:
    """Evaluate ``fn`` on ``value`` bound to a lambda variable.

    Expressions built from higher-order functions are interpreted, and an interpreted
    expression that mentions one sub-expression several times evaluates it each time.
    Binding the sub-expression once (a one-element ``transform``) keeps it to one evaluation.
    """
    return F.get(F.transform(F.array(value), fn), F.lit(0))


def feature_point(col: Column | str) -> Column:
    """Feature JSON text to a [lon, lat] array; null when unreadable."""
    return bind(parse_feature(col), point_of)


def feature_time(col: Column | str, threshold: int = EPOCH_MILLIS_THRESHOLD) -> Column:
    """Instant of a Feature's ``properties.timestamp``, seconds or milliseconds."""
    return epoch_timestamp(parse_feature(col)["properties"]["timestamp"], threshold)
