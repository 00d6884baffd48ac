"""Jobs on rides and vehicle states of one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import parking, rides
from fleetspark.plans.availability import daily_availability_local
from fleetspark.plans.context import FleetTables
from fleetspark.session import work_dir


def daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """City trips per operator, vehicle type and local day, with distance and duration totals."""
    return rides.daily_trips(FleetTables(spark, folder).city_trips)


def daily_trips_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """City trips per available vehicle, for each day of the local daily availability."""
    return rides.trips_per_vehicle(daily_availability_local(spark, folder), daily_trips(spark, folder))


def reconcile_trips_with_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rides on which an operator's trips feed and event log disagree."""
    t = FleetTables(spark, folder)
    return rides.incomplete_rides(t.trips, t.status_changes)


def audit_vehicle_states(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each vehicle snapshot's last event is the latest one logged by then."""
    t = FleetTables(spark, folder)
    return rides.audit_vehicle_states(t.table("vehicles"), t.status_changes)


def audit_trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Reported distance and length of the recorded route of every trip, and their ratio."""
    return rides.audit_distances(FleetTables(spark, folder).trips)


def publish_trip_flows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """From where to where people ride, on a grid coarse enough that no flow has fewer than five trips; written."""
    path = target or work_dir(spark, "trip-flows")
    rides.trip_flows(FleetTables(spark, folder).city_trips).write.parquet(path)
    return spark.read.parquet(path)


def daily_zone_parking(spark: SparkSession, folder: str, first_day: str = "2025-02-01", last_day: str = "2025-03-31") -> DataFrame:
    """How many vehicles were left in each named zone and for how long, per operator, type and local day."""
    t = FleetTables(spark, folder)
    return parking.daily_zone_parking(t.idle_windows, t.table("zones"), first_day, last_day)
