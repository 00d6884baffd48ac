"""Streaming jobs: stopped and restarted on one checkpoint, they end at the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetspark.operators import routes
from fleetspark.plans.context import FleetTables
from fleetspark.plans.ingest import merged_status_changes, status_change_batch
from fleetspark.streaming.ingest import stream_ingest_status_changes, stream_route_summaries
from tests.conftest import data_dir, rows_of

KEY = ["provider_id", "device_id", "event_type", "event_type_reason", "event_time"]


def test_status_change_stream_resumes_and_equals_batch(spark, tmp_path):
    t = FleetTables(spark, data_dir("odd"))
    pages = t.table("feed_pages")
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    lo, hi = pages.agg(F.min("page_id"), F.max("page_id")).first()
    mid = lo + (hi - lo) // 2
    pages.filter(F.col("page_id") <= mid).coalesce(1).write.parquet(f"{landing}/part=0")
    stream_ingest_status_changes(spark, f"{landing}/*", t.status_changes, table, ckpt)

    # Restart on the same checkpoint after more pages arrive, then once more with nothing new.
    pages.filter(F.col("page_id") > mid).coalesce(1).write.parquet(f"{landing}/part=1")
    resumed = stream_ingest_status_changes(spark, f"{landing}/*", t.status_changes, table, ckpt)
    replayed = stream_ingest_status_changes(spark, f"{landing}/*", t.status_changes, table, ckpt)

    cols = [*KEY, "battery_pct", "associated_trip", "event_location"]
    batch = merged_status_changes(t.status_changes, status_change_batch(pages))
    assert rows_of(resumed, cols) == rows_of(batch, cols)
    assert rows_of(replayed, [*cols, "sequence_id"]) == rows_of(resumed, [*cols, "sequence_id"])
    assert resumed.groupBy(*KEY).count().filter(F.col("count") > 1).count() == 0


def test_route_stream_keeps_the_latest_delivery(spark, tmp_path):
    t = FleetTables(spark, data_dir("odd"))
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "routes"), str(tmp_path / "ckpt")
    # Later deliveries (larger sequence_id) are written, and so read, first: the stream must
    # still keep each trip's latest delivery when the earlier one arrives after it.
    lo, hi = t.trips.agg(F.min("sequence_id"), F.max("sequence_id")).first()
    mid = lo + (hi - lo) // 2
    t.trips.filter(F.col("sequence_id") > mid).coalesce(1).write.parquet(f"{landing}/part=0")
    t.trips.filter(F.col("sequence_id") <= mid).coalesce(1).write.parquet(f"{landing}/part=1")
    out = stream_route_summaries(spark, f"{landing}/*", table, ckpt, t.city, t.district)
    cols = ["provider_id", "trip_id", "num_points", "num_city_points", "first_city_time", "last_city_time"]
    assert rows_of(out, cols) == rows_of(routes.route_summary(t.trips, t.city, t.district), cols)
