"""SQL surface: zone tests and GeoJSON/time helpers as SQL functions, tables as views.

The functions are SQL-bodied temporary functions, so they run inside the JVM like any
built-in expression.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.zones import Polygon, Zone
from fleetspark.plans.context import FleetTables
from fleetspark.schemas import CITY_TZ, EPOCH_MILLIS_THRESHOLD


def _polygon_sql(poly: Polygon, x: str, y: str) -> str:
    n, height, bands = poly.banding()
    text = json.dumps([[{"a": a, "b": b, "c": c, "d": d} for a, b, c, d in band] for band in bands]).replace("'", "''")
    edges = (
        f"get(from_json('{text}', 'array<array<struct<a:double,b:double,c:double,d:double>>>'), "
        f"cast(least(greatest(floor(({y} - {poly.min_y!r}) / {height!r}), 0), {n - 1}) as int))"
    )
    cross = f"(({x} - e.a) * (e.d - e.b) - ({y} - e.b) * (e.c - e.a))"
    on_edge = (
        f"exists({edges}, e -> {cross} = 0 and {x} between least(e.a, e.c) and greatest(e.a, e.c) "
        f"and {y} between least(e.b, e.d) and greatest(e.b, e.d))"
    )
    crossings = (
        f"aggregate({edges}, 0, (acc, e) -> acc + if(((e.b > {y}) != (e.d > {y})) and (({cross} < 0) = (e.d > e.b)), 1, 0))"
    )
    box = f"{x} > {poly.min_x!r} and {x} < {poly.max_x!r} and {y} > {poly.min_y!r} and {y} < {poly.max_y!r}"
    return f"(({box}) and not {on_edge} and {crossings} % 2 = 1)"


def zone_sql(zone: Zone, x: str = "lon", y: str = "lat") -> str:
    """SQL text of the strict point-in-zone test on columns ``x`` and ``y``."""
    tests = " or ".join(_polygon_sql(p, "p.x", "p.y") for p in zone.polygons)
    return f"get(transform(array(named_struct('x', cast({x} as double), 'y', cast({y} as double))), p -> case when p.x is null or p.y is null then null else ({tests}) end), 0)"


def register_sql_functions(spark: SparkSession, zones: dict[str, Zone], tz: str = CITY_TZ) -> list[str]:
    """Create temporary SQL functions; returns their names.

    ``feature_lon(text)``, ``feature_lat(text)``, ``epoch_to_timestamp(bigint)``,
    ``to_local(timestamp)``, ``from_local(timestamp_ntz)`` and ``in_<zone>(lon, lat)`` for each zone.
    """
    point = (
        "get(transform(array(from_json(f, 'struct<geometry:struct<type:string,coordinates:array<double>>>')), "
        "g -> case when g.geometry.type = 'Point' and size(g.geometry.coordinates) >= 2 then g.geometry.coordinates end), 0)"
    )
    stmts = {
        "feature_lon": f"CREATE OR REPLACE TEMPORARY FUNCTION feature_lon(f STRING) RETURNS DOUBLE RETURN try_element_at({point}, 1)",
        "feature_lat": f"CREATE OR REPLACE TEMPORARY FUNCTION feature_lat(f STRING) RETURNS DOUBLE RETURN try_element_at({point}, 2)",
        "epoch_to_timestamp": (
            "CREATE OR REPLACE TEMPORARY FUNCTION epoch_to_timestamp(v BIGINT) RETURNS TIMESTAMP RETURN "
            f"case when v >= {EPOCH_MILLIS_THRESHOLD} then timestamp_millis(v) else timestamp_seconds(v) end"
        ),
        "to_local": (
            "CREATE OR REPLACE TEMPORARY FUNCTION to_local(t TIMESTAMP) RETURNS TIMESTAMP_NTZ RETURN "
            f"convert_timezone(current_timezone(), '{tz}', cast(t as timestamp_ntz))"
        ),
        "from_local": (
            "CREATE OR REPLACE TEMPORARY FUNCTION from_local(t TIMESTAMP_NTZ) RETURNS TIMESTAMP RETURN "
            f"cast(convert_timezone('{tz}', current_timezone(), t) as timestamp)"
        ),
    }
    for name, zone in zones.items():
        fname = "in_" + "".join(ch if ch.isalnum() else "_" for ch in name)
        stmts[fname] = f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}(lon DOUBLE, lat DOUBLE) RETURNS BOOLEAN RETURN {zone_sql(zone)}"
    for sql in stmts.values():
        spark.sql(sql)
    return list(stmts)


def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes located, timed and zone-tested through the SQL functions."""
    t = FleetTables(spark, folder)
    register_sql_functions(spark, t.all_zones, t.tz)
    t.status_changes.createOrReplaceTempView("status_changes")
    return spark.sql(
        """
        SELECT sequence_id,
               feature_lon(event_location) AS lon,
               feature_lat(event_location) AS lat,
               epoch_to_timestamp(get_json_object(event_location, '$.properties.timestamp')) AS feature_time,
               to_local(event_time) AS event_time_local,
               from_local(to_local(event_time)) AS event_time_back,
               in_city(feature_lon(event_location), feature_lat(event_location)) AS in_city,
               in_downtown(feature_lon(event_location), feature_lat(event_location)) AS downtown
        FROM status_changes
        """
    )


def register_views(t: FleetTables) -> list[str]:
    """Base and derived tables as temporary views for ad-hoc SQL."""
    from fleetspark.operators import deployments as dep
    from fleetspark.operators import geofence

    views = {
        "status_changes": t.status_changes,
        "trips": t.trips,
        "vehicles": t.table("vehicles"),
        "zones": t.table("zones"),
        "city_status_changes": t.city_events,
        "deployments": geofence.deployments(t.city_events),
        "deployments_daily": dep.deployments_daily(geofence.deployments(t.city_events)),
        "city_trips": t.city_trips,
        "device_timeline": t.device_timeline,
        "idle_windows": t.idle_windows,
        "trip_windows": t.trip_windows,
        "availability_windows": t.availability_windows,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def adhoc_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views and answer an ad-hoc question with SQL: rows per view and operator."""
    t = FleetTables(spark, folder)
    names = register_views(t)
    parts = [
        f"SELECT '{n}' AS view, provider_name, count(*) AS rows FROM {n} GROUP BY provider_name"
        for n in names
        if n not in ("zones",)
    ]
    return spark.sql(" UNION ALL ".join(parts))
