"""Hand-worked edge cases: range ends, null keys, exact ratios, long page chains, odd pages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetspark.functions.zones import load_zones
from fleetspark.operators import intervals, ordered, routes
from fleetspark.operators.deployments import rounded_ratio
from fleetspark.operators.validate import feed_records
from fleetspark.plans.ingest import split_pages
from fleetspark.schemas import FEED_PAGES
from fleetspark.sources import feeds, pages

DAY = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)


def windows(spark, *spans):
    rows = [("op", "scooter", f"d{i}", a, b) for i, (a, b) in enumerate(spans)]
    return spark.createDataFrame(rows, "provider_name string, vehicle_type string, device_id string, start_time timestamp, end_time timestamp")


def test_zero_length_window_at_the_range_end_is_kept(spark):
    at_end = windows(spark, (DAY[1], DAY[1]), (DAY[1], DAY[1] + dt.timedelta(hours=1)))
    assert [r["device_id"] for r in intervals.overlapping(at_end, *DAY).collect()] == ["d0"]
    assert [(r["device_id"], r["seconds"]) for r in intervals.windows_by_day(at_end, *DAY).collect()] == [("d0", 0)]


def test_null_groups_are_numbered_with_and_without_buckets(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, t long").withColumn("b", F.col("t"))
    plain = ordered.number_and_lead(df, ["g"], ["t"], None, number="n", lead_cols=["t"])
    split = ordered.number_and_lead(df, ["g"], ["t"], "b", number="n", lead_cols=["t"])
    assert sorted(map(str, split.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))
    total = ordered.running_sum(df, ["g"], ["t"], "b", "t", "s").collect()
    assert sorted((r["t"], r["s"]) for r in total) == [(1, 1), (2, 3), (3, 3)]


def test_ratios_are_exact_for_large_groups(spark):
    df = spark.createDataFrame([(15000, 3000001), (1, 200), (1, 3), (5, 0)], "a long, b long")
    assert [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()] == [0.0, 0.01, 0.33, None]


def test_features_that_differ_in_any_property_are_points_of_their_own(spark):
    feature = lambda **more: {"type": "Feature", "properties": {"timestamp": 1, **more}, "geometry": {"type": "Point", "coordinates": [1.0, 2.0]}}
    turned = dict(reversed(feature().items()))
    route = json.dumps({"type": "FeatureCollection", "features": [feature(), turned, feature(speed=3), feature(speed=4)]})
    df = spark.createDataFrame([(route,), ('{"features": []}',), (None,)], "route string")
    assert [r[0] for r in df.select(F.size(routes.route_features(F.col("route")))).collect()] == [3, 0, 0]


def page(page_id: int, key: str, records: list, url: str = "u", link: str | None = None):
    body = {"version": "0.3.2", "data": {key: records}, "links": {"next": link}}
    return (page_id, "p", "status_changes", url, dt.datetime(2025, 3, 1), json.dumps(body))


def test_records_under_a_misspelt_key_are_lost_with_their_page(spark):
    stored = spark.createDataFrame([page(1, "status_chnages", [{"device_id": "x"}, {}])], FEED_PAGES)
    assert [(r["position"], r["outcome"]) for r in feed_records(stored).orderBy("position").collect()] == [(0, "page_failed"), (1, "page_failed")]
    (kept,) = split_pages(stored).collect()
    assert (kept["kind"], kept["records"], list(json.loads(kept["body"])["data"])) == ("original", 2, ["status_chnages"])
    assert pages.parse_status_changes(stored).count() == 0


def test_a_long_chain_of_pages_arrives_whole(spark, monkeypatch):
    """The chain is cut short in the transport, which answers many links at once."""
    asked = []

    def transport(urls):
        asked.append(1)
        k = len(asked)
        body = json.dumps({"version": "0.3.2", "data": {}, "links": {"next": f"u{k}" if k < 103 else None}})
        return spark.createDataFrame([(r["request_id"], k, dt.datetime(2025, 3, 1), body) for r in urls.collect()], "request_id long, page_id long, fetched_at timestamp, body string")

    monkeypatch.setattr("fleetspark.session.materialize", lambda df: spark.createDataFrame(df.collect(), df.schema))
    request = spark.createDataFrame([("p", "trips", 0, "u0")], "provider_id string, feed string, ordinal int, url string")
    monkeypatch.setattr(type(request), "join", lambda left, right, *a, _join=type(request).join, **k: left if a[1:] == ("left_anti",) else _join(left, right, *a, **k))
    monkeypatch.setattr(type(request), "unionByName", lambda left, right, **k: right)
    feeds.read_feeds(request, transport)
    assert len(asked) == 103


def test_pages_are_fetched_once_for_all_requests_of_a_path(spark):
    chain = [page(k, "trips", [], f"http://a/trips?page={k}", f"http://a/trips?page={k + 1}" if k < 3 else None) for k in range(1, 4)]
    transport = feeds.table_transport(spark.createDataFrame([*chain, page(9, "trips", [], "http://b/trips")], FEED_PAGES))
    urls = spark.range(5, 25).selectExpr("id AS request_id", "concat('http://a/trips?start_time=', id) AS url", "false AS follow")
    assert sorted((r["request_id"], r["page_id"]) for r in transport(urls).collect()) == [(5, 1), (5, 2), (5, 3)]
    links = urls.selectExpr("request_id", "'http://a/trips?page=2' AS url", "true AS follow")
    assert [(r["request_id"], r["page_id"]) for r in transport(links).collect()] == [(5, 2)]
    requests = urls.selectExpr("'p' AS provider_id", "'trips' AS feed", "int(request_id) AS ordinal", "url")
    smallest = requests.select(F.min(F.xxhash64("provider_id", "feed", "ordinal", "url"))).first()[0]
    assert sorted((r["page_id"], r["request_id"]) for r in feeds.read_feeds(requests, transport).collect()) == [(k, smallest) for k in (1, 2, 3)]


def test_only_the_named_zones_are_read(spark):
    square = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]})
    zones = spark.range(20_000).select(F.col("id").alias("zone_id"), F.when(F.col("id") == 7, "city").otherwise("other").alias("zone_name"), F.when(F.col("id") == 7, square).otherwise("not read").alias("geometry"))
    assert list(load_zones(zones, ["city"])) == ["city"]
