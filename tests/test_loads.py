"""Loads that rewrite only what they touch, page files, and the city's routine run."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from fleetspark.schemas import FEED_PAGES, STATUS_CHANGES
from fleetspark.sources import pages

PROVIDER, DEVICE = "aaaaaaaa-0000-4000-8000-000000000001", "bbbbbbbb-0000-4000-8000-00000000000"
SPOT = '{"type": "Feature", "geometry": {"type": "Point", "coordinates": [%s, 1.5]}}'


def event(device: int, time: int, **more) -> dict:
    """A record of the events feed, made up for the test."""
    fixed = {"provider_id": PROVIDER, "provider_name": "P", "device_id": f"{DEVICE}{device}", "vehicle_id": "v", "vehicle_type": "scooter"}
    return {**fixed, "propulsion_type": ["electric"], "event_type": "available", "event_type_reason": "service_start", "event_time": time, "event_location": json.loads(SPOT % device), **more}


def event_pages(spark, bodies: list[tuple[str, list[dict]]]):
    rows = [(k, PROVIDER, "events", "u", None, json.dumps({"version": v, "data": {"events": r}})) for k, (v, r) in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_PAGES)


def test_page_files_keep_every_body(spark, tmp_path):
    bodies = [
        '{"version": "0.4.0",\r\n "data": {"trips": [1,\n\n2]}, "last_updated": 1738368000}', '{"version": "0.4.1", "data": {"tri', "", "\n", "not json\n{}",
        '{"version": "0.4.1", "data": {"other": [1]}, "last_updated": 1738368000000}', '{"version": "漢字   \x85", "data": {"trips": []}}', '{"a": "\x1e"',
    ]
    df = spark.createDataFrame([(k, "trips" if k else "vehicles", b) for k, b in enumerate(bodies)], "page_id long, feed string, body string")
    pages.write_page_files(df.coalesce(1), str(tmp_path / "files"))
    assert len(list(Path(tmp_path / "files").rglob("*.txt"))) == 2
    back = pages.read_page_files(spark, str(tmp_path / "files"))
    assert {r["page_id"]: r["body"] for r in back.collect()} == {k: b.replace("\x1e", "\\u001e") for k, b in enumerate(bodies)}
    told = {r["page_id"]: (r["version"], r["records"], r["last_updated"] and r["last_updated"].timestamp()) for r in pages.page_summary(back).collect()}
    assert told == {0: ("0.4.0", 0, 1738368000), 1: (None, 0, None), 2: (None, 0, None), 3: (None, 0, None), 4: (None, 0, None), 5: ("0.4.1", 0, 1738368000), 6: ("漢字   \x85", 0, None), 7: (None, 0, None)}
