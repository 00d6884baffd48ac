"""Hand-worked rides, vehicle states and vehicle loads. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetspark.operators import rides
from fleetspark.plans.ingest import merged_vehicles
from fleetspark.schemas import FEED_PAGES, VEHICLES
from tests.helpers import at, status_rows

OP, DEVICE = "11111111-1111-4111-8111-111111111111", "aaaaaaaa-2222-4222-8222-222222222222"


def test_a_trip_counts_on_the_local_day_it_starts(spark):
    trips = spark.createDataFrame(
        [("Op", "scooter", dt.datetime(2025, 3, 2, 7, 30), 5, 60), ("Op", "scooter", dt.datetime(2025, 3, 1, 8), 7, 30)],
        "provider_name string, vehicle_type string, start_time timestamp, trip_distance int, trip_duration int",
    )
    daily = rides.daily_trips(trips)
    assert [tuple(r) for r in daily.collect()] == [("Op", "scooter", dt.datetime(2025, 3, 1), 2, 12, 90)]
    days = spark.createDataFrame([("Op", "scooter", d, a) for d, a in ((1, 0.5), (2, 0.0))], "provider_name string, vehicle_type string, d int, avg_availability double")
    days = days.withColumn("start_time", F.make_date(F.lit(2025), F.lit(3), "d").cast("timestamp_ntz"))
    found = rides.trips_per_vehicle(days, daily).orderBy("day").collect()
    assert [(r["trips"], r["trips_per_vehicle"]) for r in found] == [(2, 4.0), (0, None)]


def test_rides_that_lack_a_part_are_listed(spark):
    events = [("d", 0, "reserved", "user_pick_up", "A"), ("d", 1, "reserved", "user_pick_up", "a"), ("d", 2, "available", "user_drop_off", "b"), ("d", 2, "available", "user_drop_off", "b"), ("d", 3, "removed", "maintenance", "c"), ("d", 4, "reserved", "user_pick_up", "e"), ("d", 5, "available", "user_drop_off", "E")]
    rows = status_rows(spark, [(*e[:4], 1, 1) for e in events])
    named = F.element_at(F.array(*[F.lit(e[4]) for e in events]), F.col("sequence_id").cast("int"))
    trips = spark.createDataFrame([(OP, "a"), (OP, "A"), (OP, "e")], "provider_id string, trip_id string")
    found = rides.incomplete_rides(trips, rows.withColumn("associated_trip", named)).orderBy("trip_id").collect()
    assert [tuple(r)[1:] for r in found] == [("a", True, 2, 0), ("b", False, 0, 1)]


def snapshot(seconds, last, sequence_id, device=DEVICE, reason="service_start"):
    return (OP, "Op", device, "V1", "scooter", ["electric"], at(last), "available", reason, "{}", None, 0.5, at(seconds), 60, sequence_id)


def test_vehicle_states_agree_with_the_latest_event_by_then(spark):
    events = status_rows(spark, [(DEVICE.upper(), s, "available", "service_start", 1, 1) for s in (10, 200, 200)])
    shots = [snapshot(5, 5, 1), snapshot(10, 10, 2), snapshot(199, 10, 3), snapshot(200, 10, 4), snapshot(500, 200, 5), snapshot(500, 200, 6, reason="low_battery"), snapshot(500, 200, 7, device="x")]
    expected = [(1, None, "no_event"), (2, at(10), "agrees"), (3, at(10), "agrees"), (4, at(200), "differs"), (5, at(200), "agrees"), (6, at(200), "differs"), (7, None, "no_event")]
    for rows_per_task in (1000, 1):  # one window a device, and time buckets
        found = rides.audit_vehicle_states(spark.createDataFrame(shots, VEHICLES), events, rows_per_task).orderBy("sequence_id").collect()
        assert [(r["sequence_id"], r["logged_event_time"], r["outcome"]) for r in found] == expected


def test_vehicle_snapshots_are_merged(spark):
    record = {"provider_id": OP, "provider_name": "New", "device_id": DEVICE.upper(), "vehicle_id": "V2", "vehicle_type": "scooter", "propulsion_type": ["electric"], "last_event_time": int(at(3).replace(tzinfo=dt.timezone.utc).timestamp()), "last_event_type": "removed", "last_event_type_reason": "maintenance_pick_up", "last_event_location": {}, "more": 1}
    updated = int(at(9).replace(tzinfo=dt.timezone.utc).timestamp())

    def page(page_id, version="0.4.1", last_updated=updated, ttl=30, records=(record,)):
        return (page_id, OP, "vehicles", "u", at(0), json.dumps({"version": version, "last_updated": last_updated, "ttl": ttl, "data": {"vehicles": records}}))

    stored = spark.createDataFrame([snapshot(9, 1, 4), snapshot(9, 2, 5), snapshot(8, 1, 6)], VEHICLES)
    fresh = {**record, "device_id": DEVICE.replace("a", "b")}
    pages = [page(1, ttl=20), page(2), page(3, "0.4.0"), page(4, last_updated="x"), page(5, ttl=None), page(6, "0.10.0", records=[fresh, {**record, "last_event_type": "lost"}])]
    found = merged_vehicles(stored, spark.createDataFrame(pages, FEED_PAGES)).orderBy("device_id", "last_updated").collect()
    columns = ["device_id", "vehicle_id", "provider_name", "last_event_type", "battery_pct", "ttl", "sequence_id"]
    assert [tuple(r[c] for c in columns) for r in found] == [
        (DEVICE, "V1", "Op", "available", 0.5, 60, 6),
        (DEVICE, "V1", "Op", "removed", None, 30, 7),
        (fresh["device_id"], "V2", "New", "removed", None, 30, 8),
    ]
