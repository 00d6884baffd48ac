"""Many zones by a grid, parking across midnight, route lengths and the live fleet list, on small rows."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetspark.functions.zones import load_zones
from fleetspark.operators import parking, rides, zone_index
from fleetspark.schemas import STATUS_CHANGES
from fleetspark.streaming.ingest import stream_current_fleet


def star(x: float, y: float, size: float, tips: int) -> str:
    ring = [[x + size * (1 + k % 2) * math.cos(math.pi * k / tips), y + size * (1 + k % 2) * math.sin(math.pi * k / tips)] for k in range(2 * tips)]
    return json.dumps({"type": "Polygon", "coordinates": [[*ring, ring[0]]]})


def test_grid_finds_the_zones_that_exact_tests_find(spark):
    rng = random.Random(1)
    zones = [(k, f"zone {k % 30}", star(rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2), rng.choice((0.001, 0.02, 0.08)), rng.randint(2, 9))) for k in range(40)]
    square = {"type": "Polygon", "coordinates": [[[0, 0], [0.1, 0], [0.1, 0.1], [0, 0.1], [0, 0]], [[0.02, 0.02], [0.05, 0.02], [0.05, 0.05], [0.02, 0.02]]]}
    zones.append((99, "square with a hole", json.dumps(square)))
    zones = spark.createDataFrame(zones, "zone_id long, zone_name string, geometry string")
    points = [(rng.uniform(-0.3, 0.3), rng.uniform(-0.3, 0.3)) for _ in range(1500)] + [(0.0, 0.05), (0.05, 0.0), (0.1, 0.1), (0.01, 0.01), (0.04, 0.03), (0.03, 0.04), (None, 0.01)]
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "id long, lon double, lat double")
    found = {(r["id"], r["zone_name"]) for r in zone_index.in_zones(rows, zones).collect()}
    assert len(found) == zone_index.in_zones(rows, zones).count()
    tests = [F.when(z.contains(F.col("lon"), F.col("lat")), F.lit(name)) for name, z in load_zones(zones).items()]
    plain = rows.select("id", F.explode(F.array_compact(F.array(*tests))).alias("zone_name"))
    assert found == {tuple(r) for r in plain.collect()} and len(found) > 500


def test_parking_is_cut_at_local_midnight(spark):
    spot = '{"type": "Feature", "geometry": {"type": "Point", "coordinates": [0.05, 0.05]}}'
    zones = [(k, name, '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}') for k, name in enumerate(("a", "a", "b"))]
    windows = [("P", "scooter", "2025-03-02 06:00:00", "2025-03-02 11:00:00"), ("P", "moped", "2025-03-09 08:00:00", None), ("P", "bicycle", "2025-03-09 07:00:00", "2025-03-09 08:00:00")]
    df = spark.createDataFrame(windows, "provider_name string, vehicle_type string, s string, e string")
    df = df.select("provider_name", "vehicle_type", F.to_timestamp("s").alias("start_time"), F.to_timestamp("e").alias("end_time"), F.lit(spot).alias("event_location"))
    out = parking.daily_zone_parking(df, spark.createDataFrame(zones, "zone_id long, zone_name string, geometry string"), "2025-02-01", "2025-03-10")
    found = {(r["vehicle_type"], r["day"].day): (r["arrivals"], round(r["vehicle_hours"], 9)) for r in out.filter("zone_name = 'a'").collect()}
    # Clocks go forward on 9 March, so that day has 23 hours.
    assert found == {("scooter", 1): (1, 2.0), ("scooter", 2): (0, 3.0), ("moped", 9): (1, 23.0), ("moped", 10): (0, 24.0), ("bicycle", 8): (1, 1.0)}
    assert out.count() == 10


def test_route_length_follows_time(spark):
    at = lambda x, t: {"type": "Feature", "properties": {"timestamp": t}, "geometry": {"type": "Point", "coordinates": [x, 0]}}
    route = lambda *points: json.dumps({"type": "FeatureCollection", "features": [at(*p) for p in points]})
    rows = [("p", "t", 1, 1000, route((0, 1), (0.02, 3), (0.01, 2), (0.01, 2))), ("p", "one", 1, 5, route((0, 1))), ("p", "still", 1, 5, route((0, 1), (0, 2))), ("p", "none", 1, 5, route())]
    df = spark.createDataFrame(rows, "provider_id string, trip_id string, sequence_id long, trip_distance int, route string")
    found = {r["trip_id"]: (r["timed_points"], r["route_distance"] and round(r["route_distance"], 1), r["ratio"] and round(r["ratio"], 3)) for r in rides.audit_distances(df).collect()}
    assert found == {"t": (3, 2223.9, 0.45), "one": (1, None, None), "still": (2, 0.0, None), "none": (0, None, None)}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 3, 0, 2)])
def test_live_fleet_keeps_the_latest_event_in_any_order(spark, tmp_path, order):
    events = [("A", "available", 10), ("a", "removed", 30), ("A", "reserved", 20), ("b", "available", 5)]
    base = {f.name: F.lit(None).cast(f.dataType) for f in STATUS_CHANGES.fields}
    for n, k in enumerate(order):
        device, kind, time = events[k]
        row = {**base, "provider_id": F.lit("P"), "device_id": F.lit(device), "event_type": F.lit(kind), "event_time": F.timestamp_seconds(F.lit(time)), "sequence_id": F.lit(k).cast("long")}
        spark.range(1).select(*[c.alias(name) for name, c in row.items()]).write.parquet(str(tmp_path / "in" / str(n)))
    run = lambda: {(r["provider_id"], r["device_id"], r["event_type"]) for r in stream_current_fleet(spark, f"{tmp_path}/in/*", f"{tmp_path}/fleet", f"{tmp_path}/checkpoint").collect()}
    assert run() == {("p", "b", "available")}
    late = {**row, "device_id": F.lit("A"), "event_type": F.lit("available"), "event_time": F.timestamp_seconds(F.lit(40))}
    spark.range(1).select(*[c.alias(name) for name, c in late.items()]).write.parquet(str(tmp_path / "in" / "late"))
    assert run() == {("p", "b", "available"), ("p", "a", "available")}
