"""Trip routes: points, per-trip summaries, lines, city trips and trip windows.

Routes are GeoJSON FeatureCollections of timed Point Features. Everything per trip is done
with array functions on the trip's own row, so a summary needs no shuffle; only reducing
repeated deliveries of a trip to its latest row (largest ``sequence_id``) aggregates by key,
and that aggregate combines map-side, so a trip delivered very many times stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.formatting import shortest_decimal
from fleetspark.functions.geojson import bind, epoch_timestamp
from fleetspark.functions.zones import Zone
from fleetspark.schemas import EPOCH_MILLIS_THRESHOLD, POINT_FEATURE, TRIP_KEY

_ROUTE_SCHEMA = T.StructType([T.StructField("features", T.ArrayType(POINT_FEATURE))])
_RAW_ROUTE = T.StructType([T.StructField("features", T.ArrayType(T.StringType()))])


def latest_trips(trips: DataFrame) -> DataFrame:
    """One row per (provider_id, trip_id): the row with the largest ``sequence_id``."""
    others = [c for c in trips.columns if c not in TRIP_KEY]
    row = F.struct(*[F.col(c) for c in others])
    return trips.groupBy(*TRIP_KEY).agg(F.max_by(row, F.col("sequence_id")).alias("_row")).select(*TRIP_KEY, "_row.*")


def route_features(route: Column) -> Column:
    """Distinct parsed features of a route; identity ignores key order and white space.

    Features that differ in any property are kept apart: each is written in one canonical form
    (a variant has its keys in order) before repeats are dropped.
    """
    written = F.transform(F.from_json(route, _RAW_ROUTE)["features"], lambda f: F.to_json(F.try_parse_json(f)))
    distinct = F.concat(F.lit("["), F.array_join(F.array_distinct(written), ","), F.lit("]"))
    feats = F.from_json(distinct, T.ArrayType(POINT_FEATURE))
    return F.coalesce(feats, F.array().cast(T.ArrayType(POINT_FEATURE)))


def _point(f: Column, city: Zone | None, district: Zone | None, threshold: int) -> Column:
    geom = f["geometry"]
    coords = geom["coordinates"]
    ok = (geom["type"] == "Point") & (F.size(coords) >= 2)
    lon = F.when(ok, F.try_element_at(coords, F.lit(1)))
    lat = F.when(ok, F.try_element_at(coords, F.lit(2)))
    fields = [
        lon.alias("lon"),
        lat.alias("lat"),
        epoch_timestamp(f["properties"]["timestamp"], threshold).alias("ts"),
        f["properties"]["timestamp"].alias("raw"),
    ]
    if city is not None:
        fields.append(F.coalesce(city.contains(lon, lat), F.lit(False)).alias("in_city"))
    if district is not None:
        fields.append(F.coalesce(district.contains(lon, lat), F.lit(False)).alias("downtown"))
    return F.struct(*fields)


def route_point_array(
    route: Column, city: Zone | None = None, district: Zone | None = None, threshold: int = EPOCH_MILLIS_THRESHOLD
) -> Column:
    """``array<struct<lon, lat, ts, raw, in_city?, downtown?>>`` of a route's distinct points."""
    return F.transform(route_features(route), lambda f: _point(f, city, district, threshold))


def route_points(trips: DataFrame, city: Zone, district: Zone) -> DataFrame:
    """One row per distinct feature of each trip row, with time and zone flags."""
    pts = trips.select("provider_id", "trip_id", "sequence_id", F.explode(route_point_array(F.col("route"), city, district)).alias("p"))
    return pts.select(
        "provider_id", "trip_id", "sequence_id", "p.lon", "p.lat", "p.ts", "p.in_city", "p.downtown"
    )


def epoch_points(trips: DataFrame, threshold: int = EPOCH_MILLIS_THRESHOLD) -> DataFrame:
    """Every route feature in stored order with its raw epoch and converted instant."""
    feats = F.from_json(F.col("route"), _ROUTE_SCHEMA)["features"]
    out = trips.select("sequence_id", F.posexplode(feats).alias("position", "f"))
    raw = F.col("f.properties.timestamp")
    return out.select("sequence_id", F.col("position").cast("int"), raw.alias("raw"), epoch_timestamp(raw, threshold).alias("ts"))


def summary_struct(route: Column, city: Zone, district: Zone) -> Column:
    """Route summary of one route value as a struct.

    The point array (with its zone tests) is bound once, so every field reads the same
    evaluated array instead of recomputing it.
    """

    def summarize(pts: Column) -> Column:
        timed = F.filter(pts, lambda p: p["in_city"] & p["ts"].isNotNull())
        first = F.array_min(F.transform(timed, lambda p: F.struct(p["ts"].alias("t"), p["lon"].alias("x"), p["lat"].alias("y"))))
        last = F.array_min(
            F.transform(timed, lambda p: F.struct((-F.unix_micros(p["ts"])).alias("t"), p["lon"].alias("x"), p["lat"].alias("y")))
        )
        has = F.size(timed) > 0
        return F.struct(
            F.size(pts).cast("int").alias("num_points"),
            F.size(F.filter(pts, lambda p: p["in_city"])).cast("int").alias("num_city_points"),
            F.size(F.filter(pts, lambda p: p["downtown"])).cast("int").alias("num_downtown_points"),
            F.when(has, first["t"]).alias("first_city_time"),
            F.when(has, F.timestamp_micros(-last["t"])).alias("last_city_time"),
            F.when(has, F.array(first["x"], first["y"])).alias("first_city_point"),
            F.when(has, F.array(last["x"], last["y"])).alias("last_city_point"),
        )

    return bind(route_point_array(route, city, district), summarize)


SUMMARY_FIELDS = [
    "num_points",
    "num_city_points",
    "num_downtown_points",
    "first_city_time",
    "last_city_time",
    "first_city_point",
    "last_city_point",
]


def with_summary(df: DataFrame, city: Zone, district: Zone, route: str = "route") -> DataFrame:
    """Adds the route summary columns; the summary is computed once per row."""
    out = df.withColumn("_summary", summary_struct(F.col(route), city, district))
    return out.select(*df.columns, *[F.col(f"_summary.{c}").alias(c) for c in SUMMARY_FIELDS])


def route_summary(trips: DataFrame, city: Zone, district: Zone, deduplicate: bool = True) -> DataFrame:
    """Per trip: point counts and the first and last in-city point and time.

    Points without a time are counted but are never first or last. Ties in time pick the
    smallest longitude, then latitude. An empty route gives zero counts and nulls.
    """
    base = latest_trips(trips.select(*TRIP_KEY, "sequence_id", "route")) if deduplicate else trips
    return with_summary(base.select(*TRIP_KEY, "route"), city, district).drop("route")


def route_lines(trips: DataFrame) -> DataFrame:
    """Per trip: timed points sorted by time, then lon, then lat; their times; WKT line."""
    base = latest_trips(trips.select(*TRIP_KEY, "sequence_id", "route"))
    pts = F.filter(route_point_array(F.col("route")), lambda p: p["ts"].isNotNull())
    ordered = F.array_sort(F.transform(pts, lambda p: F.struct(p["ts"].alias("ts"), p["lon"].alias("lon"), p["lat"].alias("lat"))))

    def render(ps: Column) -> Column:
        wkt = F.concat(
            F.lit("LINESTRING("),
            F.array_join(F.transform(ps, lambda p: F.concat_ws(" ", shortest_decimal(p["lon"]), shortest_decimal(p["lat"]))), ", "),
            F.lit(")"),
        )
        return F.struct(
            F.transform(ps, lambda p: F.array(p["lon"], p["lat"])).alias("points"),
            F.transform(ps, lambda p: p["ts"]).alias("times"),
            F.when(F.size(ps) >= 2, wkt).alias("line"),
        )

    out = base.select(*TRIP_KEY, bind(ordered, render).alias("_l"))
    return out.select(*TRIP_KEY, "_l.points", "_l.times", "_l.line")


CITY_TRIP_COLUMNS = [
    "provider_id",
    "provider_name",
    "device_id",
    "vehicle_type",
    "trip_id",
    "start_time",
    "end_time",
    "trip_duration",
    "trip_distance",
]


def city_trips(trips: DataFrame, city: Zone, district: Zone, routes: DataFrame | None = None) -> DataFrame:
    """Latest row of each trip with at least one in-city route point, with its summary.

    With ``routes`` (a stored route summary) the trips are joined to it on the trip key;
    without, the summary is computed on the same latest row, which gives the same result
    without a join.
    """
    latest = latest_trips(trips)
    if routes is None:
        joined = with_summary(latest.select(*CITY_TRIP_COLUMNS, "route"), city, district).drop("route")
    else:
        joined = latest.select(*CITY_TRIP_COLUMNS).join(routes, TRIP_KEY, "inner")
    return joined.filter(F.col("num_city_points") > 0).select(
        *CITY_TRIP_COLUMNS, "first_city_time", "last_city_time", "first_city_point", "last_city_point"
    )


def trip_windows(city_trips_df: DataFrame) -> DataFrame:
    """In-city riding window of each city trip, labelled pick-up to drop-off."""
    return city_trips_df.select(
        "provider_id",
        "provider_name",
        "device_id",
        "vehicle_type",
        F.col("first_city_time").alias("start_time"),
        F.col("last_city_time").alias("end_time"),
        F.lit("reserved").alias("start_event_type"),
        F.lit("user_pick_up").alias("start_reason"),
        F.lit("available").alias("end_event_type"),
        F.lit("user_drop_off").alias("end_reason"),
        F.col("first_city_point").alias("event_location"),
    )
