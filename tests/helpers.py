"""Builders of small hand-made inputs for the operator tests."""

from __future__ import annotations

import datetime as dt
import json

from fleetspark.functions.zones import Polygon, Zone
from fleetspark.schemas import STATUS_CHANGES, TRIPS

T0 = dt.datetime(2025, 3, 1)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def square(size: float = 4.0, name: str = "city") -> Zone:
    ring = [[0.0, 0.0], [size, 0.0], [size, size], [0.0, size], [0.0, 0.0]]
    return Zone(name, (Polygon.from_rings([ring]),))


def feature(lon, lat, ts=None) -> str:
    props = {} if ts is None else {"timestamp": ts}
    return json.dumps({"type": "Feature", "properties": props, "geometry": {"type": "Point", "coordinates": [lon, lat]}})


def status_rows(spark, events):
    """events: (device, seconds, event_type, reason, lon, lat[, seq]) tuples."""
    rows = []
    for i, e in enumerate(events):
        device, secs, etype, reason, lon, lat = e[:6]
        seq = e[6] if len(e) > 6 else i + 1
        rows.append(
            (
                "11111111-1111-4111-8111-111111111111", "Op", device, "V1", "scooter", ["electric"], etype, reason,
                at(secs), None, feature(lon, lat), 0.5, None, None, seq,
            )
        )
    return spark.createDataFrame(rows, STATUS_CHANGES)


def trip_rows(spark, trips):
    """trips: (trip_id, [features as dicts or JSON text], sequence_id) tuples."""
    rows = []
    for trip_id, feats, seq in trips:
        route = json.dumps({"type": "FeatureCollection", "features": [json.loads(f) if isinstance(f, str) else f for f in feats]})
        rows.append(
            (
                "11111111-1111-4111-8111-111111111111", "Op", "22222222-2222-4222-8222-222222222222", "V1", "scooter",
                ["electric"], trip_id, 60, 100, route, 5, at(0), at(60), None, None, None, None, None, seq,
            )
        )
    return spark.createDataFrame(rows, TRIPS)


def windows_df(spark, spans, pair=("Op", "scooter")):
    """Availability-window rows from (start seconds, end seconds or None) spans."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("provider_name", T.StringType()),
            T.StructField("vehicle_type", T.StringType()),
            T.StructField("device_id", T.StringType()),
            T.StructField("start_reason", T.StringType()),
            T.StructField("start_time", T.TimestampType()),
            T.StructField("end_time", T.TimestampType()),
        ]
    )
    rows = [(pair[0], pair[1], f"d{i}", "service_start", at(s), None if e is None else at(e)) for i, (s, e) in enumerate(spans)]
    return spark.createDataFrame(rows, schema)
