"""Operator feed requests and a parallel paged-feed source.

Requests are built per registered operator, feed and time range according to the operator's
API version. Fetching is a distributed loop: the request table is joined to a transport that
answers URLs with pages, and each round follows the pages' ``next`` links, so pages of all
operators are fetched in parallel and no page passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.ranges import to_micros

FEEDS = ["status_changes", "trips", "events", "vehicles"]
# Largest registry broadcast to every task; a larger one is joined by shuffle instead.
MAX_BROADCAST_PROVIDERS = 100_000


def version_key(v: Column) -> Column:
    """Version text as ``array<int>`` so that 0.10.0 sorts after 0.9.0."""
    return F.transform(F.split(v, r"\."), lambda p: p.try_cast("int"))


def version_at_least(v: Column, minimum: str) -> Column:
    return version_key(v) >= F.array(*[F.lit(int(p)) for p in minimum.split(".")])


def backfill_windows(start: dt.datetime | str, end: dt.datetime | str, duration_seconds: int) -> tuple[int, int, int]:
    """(first range end, step, count) of half-overlapping ranges, newest first.

    Range ends start at ``end + duration / 2`` and step back by ``duration / 2`` while they are
    at or after ``start``; each range is ``[range_end - duration, range_end]``.
    """
    s, e = to_micros(start), to_micros(end)
    half = duration_seconds * 1_000_000 // 2
    first = e + half
    count = 0 if first < s else (first - s) // half + 1
    return first, half, count


def backfill_ranges(providers: DataFrame, start: dt.datetime | str, end: dt.datetime | str, duration_seconds: int) -> DataFrame:
    """One row per operator and backfill range: ``ordinal`` from 0, ``range_start``, ``range_end``."""
    first, step, count = backfill_windows(start, end, duration_seconds)
    dur = duration_seconds * 1_000_000
    out = providers.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(count - 1, -1)))).alias("ordinal")) if count else providers.limit(0).withColumn("ordinal", F.lit(0))
    end_us = F.lit(first) - F.col("ordinal").cast("long") * F.lit(step)
    return out.withColumn("range_end", F.timestamp_micros(end_us)).withColumn(
        "range_start", F.timestamp_micros(end_us - F.lit(dur))
    ).withColumn("ordinal", F.col("ordinal").cast("int"))


def _ms_text(ts: Column) -> Column:
    return F.unix_millis(ts).cast("string")


def feed_requests(
    providers: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    duration_seconds: int,
    device_id: str | None = None,
    vehicle_id: str | None = None,
) -> DataFrame:
    """Request parameters per operator, feed and range, by API version.

    Before 0.4.0: backfill ranges; status changes take ``start_time``/``end_time``, trips
    ``min_end_time``/``max_end_time`` (plus ``device_id``/``vehicle_id`` when given); events and
    vehicles are not offered. From 0.4.0 one request covers the whole period: events take
    ``start_time``/``end_time``, status changes ``event_time`` and trips ``end_time`` (the range
    end truncated to the hour), vehicles nothing; events need 0.4.0 and vehicles 0.4.1. Times are
    epoch milliseconds as text.
    """
    old = providers.filter(~version_at_least(F.col("api_version"), "0.4.0"))
    new = providers.filter(version_at_least(F.col("api_version"), "0.4.0"))
    ranged = backfill_ranges(old, start, end, duration_seconds)
    s_ms, e_ms = _ms_text(F.col("range_start")), _ms_text(F.col("range_end"))
    trip_extra = []
    if device_id is not None:
        trip_extra += [F.lit("device_id"), F.lit(device_id)]
    if vehicle_id is not None:
        trip_extra += [F.lit("vehicle_id"), F.lit(vehicle_id)]
    old_rows = ranged.select(
        "provider_id",
        "ordinal",
        F.explode(
            F.array(
                F.struct(F.lit("status_changes").alias("feed"), F.create_map(F.lit("start_time"), s_ms, F.lit("end_time"), e_ms).alias("params")),
                F.struct(
                    F.lit("trips").alias("feed"),
                    F.create_map(F.lit("min_end_time"), s_ms, F.lit("max_end_time"), e_ms, *trip_extra).alias("params"),
                ),
            )
        ).alias("r"),
    )
    p_start = F.timestamp_micros(F.lit(to_micros(start)))
    p_end = F.timestamp_micros(F.lit(to_micros(end)))
    hour_end = _ms_text(F.date_trunc("hour", p_end))
    empty = F.create_map().cast("map<string,string>")
    new_rows = new.select(
        "provider_id",
        F.lit(0).alias("ordinal"),
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit("status_changes").alias("feed"), F.create_map(F.lit("event_time"), hour_end).alias("params"), F.lit(True).alias("ok")),
                    F.struct(F.lit("trips").alias("feed"), F.create_map(F.lit("end_time"), hour_end).alias("params"), F.lit(True).alias("ok")),
                    F.struct(
                        F.lit("events").alias("feed"),
                        F.create_map(F.lit("start_time"), _ms_text(p_start), F.lit("end_time"), _ms_text(p_end)).alias("params"),
                        F.lit(True).alias("ok"),
                    ),
                    F.struct(F.lit("vehicles").alias("feed"), empty.alias("params"), version_at_least(F.col("api_version"), "0.4.1").alias("ok")),
                ),
                lambda r: r["ok"],
            )
        ).alias("r"),
    )
    cols = ["provider_id", F.col("r.feed").alias("feed"), F.col("ordinal").cast("int").alias("ordinal"), F.col("r.params").alias("params")]
    return old_rows.select(*cols).unionByName(new_rows.select(*cols))


def request_urls(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Adds ``url``: the operator's API root, the feed path and the sorted query parameters."""
    roots = providers.select("provider_id", "api_url")
    if providers.count() <= MAX_BROADCAST_PROVIDERS:
        roots = F.broadcast(roots)
    j = requests.join(roots, "provider_id")
    query = F.array_join(
        F.transform(F.array_sort(F.map_entries("params")), lambda e: F.concat(e["key"], F.lit("="), e["value"])), "&"
    )
    base = F.concat(F.regexp_replace("api_url", "/+$", ""), F.lit("/"), F.col("feed"))
    return j.withColumn("url", F.when(F.size("params") > 0, F.concat(base, F.lit("?"), query)).otherwise(base))


Transport = Callable[[DataFrame], DataFrame]


def table_transport(pages: DataFrame) -> Transport:
    """A transport answered from stored pages, for replays and tests.

    A request URL is answered by every stored page of the same feed path (query ignored); a
    ``next`` link is answered by the page with exactly that URL. Requests that get the same pages
    are answered once, under their smallest id, so no page's body is repeated for each of them.
    """
    stored = pages.withColumn("_path", F.regexp_replace("url", r"\?.*$", ""))

    def fetch(urls: DataFrame) -> DataFrame:
        u = urls.withColumn("_path", F.regexp_replace("url", r"\?.*$", ""))
        asked = F.min("request_id").alias("request_id")
        first = u.filter(~F.col("follow")).groupBy("_path").agg(asked).join(stored.drop("url", "provider_id", "feed"), "_path")
        nxt = u.filter(F.col("follow")).groupBy("url").agg(asked).join(stored.drop("_path", "provider_id", "feed"), "url")
        cols = ["request_id", "page_id", "fetched_at", "body"]
        return first.select(*cols).unionByName(nxt.select(*cols))

    return fetch


def read_feeds(requests: DataFrame, transport: Transport) -> DataFrame:
    """Fetch every request's pages and follow ``next`` links until none is left.

    Each round is one distributed join of the open URLs with the transport; pages already
    seen are not followed twice. Returns feed-page rows plus ``request_id``.
    """
    from fleetspark.session import materialize
    from fleetspark.sources.pages import PAGE_SCHEMA

    reqs = requests.withColumn("request_id", F.xxhash64("provider_id", "feed", "ordinal", "url"))
    meta = reqs.select("request_id", "provider_id", "feed")
    frontier = reqs.select("request_id", "url", F.lit(False).alias("follow"))
    got: DataFrame | None = None
    while True:
        fetched = transport(frontier)
        if got is not None:
            fetched = fetched.join(got.select("request_id", "page_id"), ["request_id", "page_id"], "left_anti")
        fetched = materialize(fetched)
        if fetched.isEmpty():
            break
        got = fetched if got is None else got.unionByName(fetched)
        frontier = fetched.select(
            "request_id", F.from_json("body", PAGE_SCHEMA)["links"]["next"].alias("url"), F.lit(True).alias("follow")
        ).filter(F.col("url").isNotNull())
        if frontier.isEmpty():
            break
    if got is None:
        return meta.limit(0).select("request_id", "provider_id", "feed", F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("string").alias("body"))
    out = got.join(meta, "request_id").select("page_id", "provider_id", "feed", "fetched_at", "body", "request_id")
    # A page answering several requests is one page. Dealing pages out first keeps each task's sort small.
    return out.repartition("page_id").groupBy("page_id").agg(F.min_by(F.struct("provider_id", "feed", "fetched_at", "body", "request_id"), "request_id").alias("p")).select("page_id", "p.*")


def resolve_providers(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach registry name and version by provider id (lower-case compare).

    The registry is broadcast when its size is within bounds, else joined by shuffle.
    """
    reg = registry.select(
        F.lower("provider_id").alias("_pid"), F.col("provider_name").alias("registry_name"), "api_version"
    )
    if registry.count() <= MAX_BROADCAST_PROVIDERS:
        reg = F.broadcast(reg)
    j = df.join(reg, F.lower(df["provider_id"]) == reg["_pid"], "left").drop("_pid")
    differs = F.lower(F.trim("provider_name")) != F.lower(F.trim("registry_name"))
    return j.withColumn("name_differs", differs)
