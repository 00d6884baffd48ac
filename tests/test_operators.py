"""Hand-worked cases for the operators, with small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetspark.functions.geojson import epoch_timestamp
from fleetspark.functions.timeutil import from_local_time, local_time
from fleetspark.operators import deployments as dep
from fleetspark.operators import geofence, intervals, load, routes, timeline
from fleetspark.sources import feeds
from tests.helpers import at, feature, square, status_rows, trip_rows, windows_df

DEV = "33333333-3333-4333-8333-333333333333"


def test_point_in_square_is_strict(spark):
    zone = square()
    df = spark.createDataFrame([(2.0, 2.0), (0.0, 2.0), (4.0, 4.0), (5.0, 2.0), (None, 1.0)], "x double, y double")
    got = {(r.x, r.y): r.inside for r in df.select("x", "y", zone.contains(F.col("x"), F.col("y")).alias("inside")).collect()}
    assert got[(2.0, 2.0)] is True
    assert got[(0.0, 2.0)] is False and got[(4.0, 4.0)] is False and got[(5.0, 2.0)] is False
    assert got[(None, 1.0)] is None


def test_concave_polygon_and_hole(spark):
    from fleetspark.functions.zones import Polygon, Zone

    outer = [[0, 0], [10, 0], [10, 10], [5, 4], [0, 10], [0, 0]]
    hole = [[4, 1], [6, 1], [6, 2], [4, 2], [4, 1]]
    zone = Zone("z", (Polygon.from_rings([outer, hole]),))
    pts = [(1.0, 1.0, True), (5.0, 8.0, False), (5.0, 1.5, False), (5.0, 3.0, True), (9.5, 9.0, True), (9.0, 9.0, False), (5.0, 4.0, False)]
    df = spark.createDataFrame([(x, y) for x, y, _ in pts], "x double, y double")
    got = [r.i for r in df.select(zone.contains(F.col("x"), F.col("y")).alias("i")).collect()]
    assert got == [e for _, _, e in pts]


def test_timeline_keeps_last_of_each_run(spark):
    ev = status_rows(spark, [
        (DEV, 10, "available", "service_start", 1, 1),
        (DEV, 20, "available", "user_drop_off", 1, 1),
        (DEV, 30, "reserved", "user_pick_up", 1, 1),
        (DEV, 40, "removed", "service_end", 1, 1),
        (DEV, 50, "available", "service_start", 1, 1),
    ])
    inside = geofence.in_city(ev, square())
    for bucket in (15, 3600, None, timeline.AUTO):
        tl = timeline.device_timeline(inside, bucket_seconds=bucket)
        rows = sorted((r.event_time, r.row_num) for r in tl.collect())
        assert rows == [(at(20), 1), (at(40), 2), (at(50), 3)]
        w = sorted((r.start_time, r.end_time) for r in timeline.idle_windows(tl, bucket_seconds=bucket).collect())
        assert w == [(at(20), at(40)), (at(50), None)]


def test_outside_event_never_closes_a_window(spark):
    ev = status_rows(spark, [(DEV, 10, "available", "service_start", 1, 1), (DEV, 20, "removed", "service_end", 9, 9)])
    tl = timeline.device_timeline(geofence.in_city(ev, square()))
    w = [(r.start_time, r.end_time) for r in timeline.idle_windows(tl).collect()]
    assert w == [(at(10), None)]


def test_bucketed_ordering_equals_plain_window(spark):
    from pyspark.sql import Window

    from fleetspark.operators.ordered import number_and_lead, time_bucket

    rows = [(f"d{i % 3}", at(i * 37 % 500), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t timestamp, s long")
    w = Window.partitionBy("g").orderBy("t", "s")
    plain = df.withColumn("rn", F.row_number().over(w)).withColumn("nx", F.lead("s").over(w))
    for bucket in (7, 60, 10_000):
        got = number_and_lead(df.withColumn("b", time_bucket("t", bucket)), ["g"], ["t", "s"], "b", number="rn", lead_cols=["s"], lead_name="nx")
        a = sorted((r.g, r.s, r.rn, r.nx) for r in plain.collect())
        b = sorted((r.g, r.s, r.rn, r.nx.s if r.nx else None) for r in got.collect())
        assert a == b


def test_overlap_rule_touching_ends(spark):
    w = windows_df(spark, [(-5, 0), (100, 105), (0, 0), (100, None)])
    got = intervals.overlapping(w, at(0), at(100)).collect()
    assert [(r.start_time, r.end_time) for r in got] == [(at(0), at(0))]


def test_cutoff_drops_long_closed_windows(spark):
    h = 3600
    w = windows_df(spark, [(0, 71 * h), (0, 72 * h)])
    got = intervals.overlapping(w, at(0), at(86400), cutoff=2).collect()
    assert [r.end_time for r in got] == [at(71 * h)]


def test_route_summary_spans_excursions(spark):
    zone = square(10.0)
    district = square(1.0, "downtown")
    feats = [feature(20, 20, 1000), feature(5, 5, 2000), feature(5, 5, 2000), feature(30, 30, 3000), feature(6, 6, 4000), feature(7, 7)]
    trips = trip_rows(spark, [("t1", feats, 1), ("t2", [], 2)])
    s = {r.trip_id: r for r in routes.route_summary(trips, zone, district).collect()}
    t1 = s["t1"]
    assert (t1.num_points, t1.num_city_points) == (5, 3)
    assert t1.first_city_time == dt.datetime(1970, 1, 1, 0, 33, 20) and t1.last_city_time == dt.datetime(1970, 1, 1, 1, 6, 40)
    assert t1.first_city_point == [5.0, 5.0] and t1.last_city_point == [6.0, 6.0]
    t2 = s["t2"]
    assert (t2.num_points, t2.num_city_points, t2.first_city_time, t2.first_city_point) == (0, 0, None, None)
    ct = routes.city_trips(trips, zone, district).collect()
    assert [r.trip_id for r in ct] == ["t1"]


def test_route_line_is_time_ordered_wkt(spark):
    feats = [feature(1.5, 2.25, 3000), feature(-120.593414, 36.13154, 1000), feature(9, 9)]
    out = routes.route_lines(trip_rows(spark, [("t", feats, 1), ("e", [], 2)])).collect()
    by = {r.trip_id: r for r in out}
    assert by["t"].line == "LINESTRING(-120.593414 36.13154, 1.5 2.25)"
    assert by["e"].line is None and by["e"].points == []


def test_deployment_ratios_round_half_up(spark):
    rows = [("Op", "scooter", "a", dt.datetime(2025, 3, 1, 8, 5), True), ("Op", "scooter", "a", dt.datetime(2025, 3, 1, 8, 30), False),
            ("Op", "scooter", "b", dt.datetime(2025, 3, 1, 9, 0), False)]
    df = spark.createDataFrame(rows, "provider_name string, vehicle_type string, device_id string, event_time_local timestamp_ntz, downtown boolean")
    r = dep.deployments_daily(df).first()
    assert (r.deploys_per_device, r.deploys_per_hour, r.devices_per_hour) == (1.5, 1.5, 1.0)
    assert (r.downtown_pct, r.non_downtown_pct) == (0.33, 0.67)


def test_epoch_and_local_time(spark):
    df = spark.createDataFrame([(1546300800,), (1546300800000,)], "v long")
    assert {r.t for r in df.select(epoch_timestamp("v").alias("t")).collect()} == {dt.datetime(2019, 1, 1)}
    ts = spark.createDataFrame([(dt.datetime(2019, 11, 3, 8, 30),), (dt.datetime(2019, 11, 3, 9, 30),)], "t timestamp")
    out = ts.select(local_time("t").alias("l")).select("l", from_local_time("l").alias("b")).collect()
    assert {r.l for r in out} == {dt.datetime(2019, 11, 3, 1, 30)}
    assert {r.b for r in out} == {dt.datetime(2019, 11, 3, 8, 30)}


def test_backfill_ranges_follow_the_loop(spark):
    first, step, count = feeds.backfill_windows("2018-12-31T00:00:00", "2019-01-01T00:00:00", 21600)
    assert count == 10
    provs = spark.createDataFrame([("p",)], "provider_id string")
    r = feeds.backfill_ranges(provs, "2018-12-31T00:00:00", "2019-01-01T00:00:00", 21600).orderBy("ordinal").collect()
    assert r[0].range_end == dt.datetime(2019, 1, 1, 3) and r[-1].range_end == dt.datetime(2018, 12, 31)
    assert all(x.range_end - x.range_start == dt.timedelta(hours=6) for x in r)


def test_insert_keeps_stored_and_upsert_overwrites_nulls(spark):
    stored = status_rows(spark, [(DEV, 10, "available", "service_start", 1, 1, 1)])
    batch = stored.withColumn("battery_pct", F.lit(None).cast("double")).withColumn("vehicle_id", F.lit("V2")).withColumn("sequence_id", F.lit(2).cast("long"))
    ins = load.insert_new(stored, batch).collect()
    assert [(r.battery_pct, r.vehicle_id) for r in ins] == [(0.5, "V1")]
    up = load.upsert(stored, batch).collect()
    assert [(r.battery_pct, r.vehicle_id, r.sequence_id) for r in up] == [(None, "V1", 2)]
    custom = load.upsert_custom(stored, batch, {"battery_pct": "greatest(stored.battery_pct, excluded.battery_pct)"}).collect()
    assert [(r.battery_pct, r.sequence_id) for r in custom] == [(0.5, 1)]


def test_upgrade_takes_first_trip(spark):
    from fleetspark.schemas import LEGACY_STATUS_CHANGES

    base = status_rows(spark, [(DEV, 10, "available", "service_start", 1, 1)])
    rows = []
    for trips in (["a", "b"], [], None):
        r = base.first()
        rows.append((*[r[c] for c in LEGACY_STATUS_CHANGES.fieldNames()[:-2]], trips, 7))
    legacy = spark.createDataFrame(rows, LEGACY_STATUS_CHANGES)
    out = load.upgrade_legacy(legacy, base.limit(0)).collect()
    assert sorted([r.associated_trip for r in out], key=lambda v: (v is None, v or "")) == ["a", None, None]


def test_bucket_width_splits_only_a_group_too_large_for_one_task(spark):
    from fleetspark.operators.ordered import bucket_width

    busy = [(DEV, 10 * i, "available" if i % 3 else "reserved", "service_start", 1, 1) for i in range(100)]
    quiet = [("44444444-4444-4444-8444-444444444444", 5 * i, "available", "service_start", 1, 1) for i in range(4)]
    ev = status_rows(spark, busy + quiet)
    assert bucket_width(ev, timeline.DEVICE, "event_time") is None
    # The busy device spans 990 seconds; 25 rows per task give a quarter of that, but never under a minute.
    assert bucket_width(ev, timeline.DEVICE, "event_time", rows_per_task=25) == 247
    assert bucket_width(ev, timeline.DEVICE, "event_time", rows_per_task=2) == 60


def test_bucketed_and_plain_timelines_agree(spark):
    events = [(DEV, 7 * i + (i % 5), ("available", "reserved", "available", "available", "removed")[i % 5], "service_start", 1, 1) for i in range(60)]
    inside = geofence.in_city(status_rows(spark, events), square())
    plain = timeline.idle_windows(timeline.device_timeline(inside, bucket_seconds=None), bucket_seconds=None)
    split = timeline.idle_windows(timeline.device_timeline(inside, bucket_seconds=20), bucket_seconds=20)
    assert sorted(plain.collect()) == sorted(split.collect())
    seq = timeline.sequence_events(inside, bucket_seconds=20)
    assert sorted(r.row_num for r in seq.collect()) == list(range(1, 61))
