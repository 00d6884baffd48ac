"""Event, timeline, route and deployment views over one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.geojson import feature_point, feature_time
from fleetspark.functions.timeutil import from_local_time, local_time, time_range
from fleetspark.operators import deployments as dep
from fleetspark.operators import geofence, routes, timeline
from fleetspark.plans.context import FleetTables
from fleetspark.session import work_dir
from fleetspark.sources.zones import zone_summary

CITY_EVENT_COLUMNS = [
    "sequence_id", "provider_name", "vehicle_type", "device_id", "lon", "lat", "event_time_local",
    "publication_time_local", "is_deployment", "is_user_drop_off", "downtown",
]


def in_city_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes strictly inside the city zone: their id, device, time and type."""
    return FleetTables(spark, folder).in_city.select("sequence_id", "device_id", "event_time", "event_type")


def city_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """In-city status changes with lon/lat, wall-clock times and report flags."""
    return FleetTables(spark, folder).city_events.select(*CITY_EVENT_COLUMNS)


def deployments(spark: SparkSession, folder: str) -> DataFrame:
    """In-city available events that are not rider drop-offs."""
    out = geofence.deployments(FleetTables(spark, folder).city_events)
    return out.select(*CITY_EVENT_COLUMNS)


def deployments_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Deployments, devices, deployments per device and downtown share per operator, type and local day."""
    out = dep.deployments_daily(geofence.deployments(FleetTables(spark, folder).city_events))
    return out.select(
        "provider_name", "vehicle_type", "event_day", "deployments", "distinct_devices", "deploys_per_device", "downtown_pct"
    )


def sequence_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's in-city status changes numbered in time order."""
    out = timeline.sequence_events(FleetTables(spark, folder).in_city)
    return out.select(*timeline.DEVICE, "sequence_id", "event_time", "event_type", "event_type_reason", "row_num")


def device_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """In-city events reduced to alternating available / not available, last of each run kept;
    written as a table and read back."""
    rows = FleetTables(spark, folder).device_timeline.select(
        *timeline.DEVICE, "sequence_id", "event_time", "event_type", "event_type_reason", "row_num"
    )
    path = work_dir(spark, "device-timeline")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def idle_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows a vehicle stood available in the city."""
    return FleetTables(spark, folder).idle_windows.select(
        "provider_id", "provider_name", "vehicle_type", "device_id", "start_time", "start_event_type", "start_reason",
        "event_location", "end_time", "end_event_type", "end_reason",
    )


def route_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct route features of every trip row with time and zone flags."""
    t = FleetTables(spark, folder)
    return routes.route_points(t.trips, t.city, t.district)


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip: point counts and first and last in-city point and time."""
    t = FleetTables(spark, folder)
    return routes.route_summary(t.trips, t.city, t.district)


def route_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip: time-ordered points, their times and a WKT line."""
    return routes.route_lines(FleetTables(spark, folder).trips)


def city_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with an in-city route point, with their route summary."""
    return FleetTables(spark, folder).city_trips.drop("last_city_point")


def trip_windows(spark: SparkSession, folder: str) -> DataFrame:
    """In-city riding windows of city trips, labelled pick-up to drop-off."""
    return FleetTables(spark, folder).trip_windows.drop("event_location")


def feature_points(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude, latitude and time of each status change's location Feature."""
    sc = FleetTables(spark, folder).status_changes
    pt = feature_point("event_location")
    return sc.select(
        "sequence_id",
        F.try_element_at(pt, F.lit(1)).alias("lon"),
        F.try_element_at(pt, F.lit(2)).alias("lat"),
        feature_time("event_location").alias("feature_time"),
    )


def epoch_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every route feature's raw epoch and the instant it means (seconds or milliseconds)."""
    return routes.epoch_points(FleetTables(spark, folder).trips)


def local_event_times(spark: SparkSession, folder: str, tz: str = "America/Los_Angeles") -> DataFrame:
    """Status-change instants as city wall clock, and that wall clock read back as an instant."""
    sc = FleetTables(spark, folder).status_changes
    local = local_time("event_time", tz)
    return sc.select("sequence_id", "event_time", local.alias("local")).withColumn("back", from_local_time("local", tz))


def time_range_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's range completed from its start time and duration."""
    trips = FleetTables(spark, folder).trips
    r = time_range(start="start_time", duration_seconds="trip_duration")
    return trips.select("sequence_id", r.alias("r")).select("sequence_id", "r.range_start", "r.range_end", "r.seconds")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zone name: polygon count, vertex count and bounding box."""
    return zone_summary(FleetTables(spark, folder).table("zones"))
