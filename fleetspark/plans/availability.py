"""Availability jobs over one warehouse folder: windows, range queries and daily averages.

Each job takes ``(spark, folder)`` plus the parameters of its report (defaulting to the
reporting period the stored tables cover) and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import availability as av
from fleetspark.operators import intervals
from fleetspark.operators.windows import report_order, order_results
from fleetspark.plans.context import FleetTables

PERIOD_START = "2025-02-01T00:00:00"
PERIOD_END = "2025-04-01T00:00:00"
SWEEP_CUTOFFS = (-1, 2, 3, 5, 7, 10, 14, 21, 30, 60, 90)


def availability_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct union of idle and trip windows with wall-clock start and end."""
    t = FleetTables(spark, folder)
    return t.planned_windows.select(
        "provider_id", "provider_name", "device_id", "vehicle_type", "start_event_type", "start_reason",
        "end_event_type", "end_reason", "start_time", "end_time", "start_time_local", "end_time_local",
    )


def overlapping_windows(
    spark: SparkSession, folder: str, start: str = "2025-03-01T00:00:00", end: str = "2025-03-02T00:00:00"
) -> DataFrame:
    """Availability windows meeting a range, open windows included."""
    t = FleetTables(spark, folder)
    return intervals.overlapping(t.planned_windows, start, end).select(
        "device_id", "start_time", "end_time", "start_reason"
    )


def overlapping_windows_cutoff(
    spark: SparkSession,
    folder: str,
    start: str = "2025-03-01T00:00:00",
    end: str = "2025-03-02T00:00:00",
    cutoff: int = 2,
) -> DataFrame:
    """Overlapping windows without over-long closed or stale open ones."""
    t = FleetTables(spark, folder)
    return intervals.overlapping(t.planned_windows, start, end, cutoff).select("device_id", "start_time", "end_time")


def query_availability(
    spark: SparkSession,
    folder: str,
    start: str = "2025-03-10T00:00:00",
    end: str = "2025-03-11T00:00:00",
    provider_name: str = "kestrel ride",
    vehicle_types: Sequence[str] = ("scooter",),
    start_types: Sequence[str] = ("available",),
    end_types: Sequence[str] = ("reserved", "removed"),
    cutoff: int = 2,
) -> DataFrame:
    """Windows of one operator and vehicle types meeting a range, by start and end event type."""
    t = FleetTables(spark, folder)
    out = intervals.query_availability(
        t.planned_windows, start, end, provider_name, vehicle_types, start_types, end_types, cutoff
    )
    return out.select("device_id", "start_time", "end_time", "end_event_type")


def filter_fleet(
    spark: SparkSession, folder: str, provider_name: str = "brisa move", vehicle_types: Sequence[str] = ("scooter", "bicycle")
) -> DataFrame:
    """Windows of one operator name in any case and a list of vehicle types."""
    t = FleetTables(spark, folder)
    return intervals.filter_fleet(t.planned_windows, provider_name, vehicle_types).select(
        "provider_name", "vehicle_type", "device_id", "start_time", "end_time"
    )


def windows_by_day(spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Each availability window cut into the 24-hour days it meets."""
    t = FleetTables(spark, folder)
    return intervals.windows_by_day(t.availability_windows, start, end)


def average_availability(spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Time-weighted mean of available vehicles per operator and type over one range."""
    t = FleetTables(spark, folder)
    return av.average_availability(t.availability_windows, start, end)


def count_where_availability(
    spark: SparkSession,
    folder: str,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    predicate: str = "start_reason in ('rebalance_drop_off', 'service_start')",
) -> DataFrame:
    """Average availability counting only windows a predicate selects."""
    t = FleetTables(spark, folder)
    return av.average_availability(t.availability_windows, start, end, predicate=predicate)


def daily_availability(
    spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END, cutoff: int = -1
) -> DataFrame:
    """Average available vehicles per operator name, vehicle type and day; empty days give 0."""
    t = FleetTables(spark, folder)
    return av.daily_availability(t.availability_windows, start, end, cutoffs=[cutoff])


def daily_availability_local(
    spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END, cutoff: int = -1
) -> DataFrame:
    """Daily availability on city wall-clock time: wall-clock windows and wall-clock days."""
    t = FleetTables(spark, folder)
    return av.daily_availability(t.availability_windows, start, end, cutoffs=[cutoff], local=True)


def cutoff_sweep(
    spark: SparkSession,
    folder: str,
    provider_name: str = "Kestrel Ride",
    vehicle_type: str = "scooter",
    cutoffs: Sequence[int] = SWEEP_CUTOFFS,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Daily availability of one operator (any case) and vehicle type for each cutoff."""
    t = FleetTables(spark, folder)
    w = intervals.filter_fleet(t.availability_windows, provider_name, [vehicle_type])
    one = t.spark.range(1).select(F.lit(1).alias("_all"))
    out = av.daily_availability(w.withColumn("_all", F.lit(1)), start, end, cutoffs=cutoffs, by=["_all"], groups=one)
    return out.select("cutoff", "start_time", "end_time", "avg_availability")


def concurrency_partition(
    spark: SparkSession, folder: str, start: str = "2025-03-01T00:00:00", end: str = "2025-03-02T00:00:00"
) -> DataFrame:
    """Step function of concurrent available vehicles per operator and type over a range."""
    t = FleetTables(spark, folder)
    return av.concurrency_partition(t.availability_windows, start, end)


def partition_stats(
    spark: SparkSession, folder: str, start: str = "2025-03-01T00:00:00", end: str = "2025-03-02T00:00:00"
) -> DataFrame:
    """Widest slice, slice count and mean of each concurrency step function."""
    t = FleetTables(spark, folder)
    return av.partition_stats(av.concurrency_partition(t.availability_windows, start, end), start, end)


def order_availability_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Availability windows numbered in report order."""
    t = FleetTables(spark, folder)
    ranked = order_results(t.availability_windows, report_order())
    return ranked.select("position", "provider_name", "vehicle_type", "start_time", "end_time", "device_id")


def query_trips(
    spark: SparkSession,
    folder: str,
    start: str = "2025-03-01T00:00:00",
    end: str = "2025-03-08T00:00:00",
    provider_name: str = "Kestrel Ride",
    vehicle_types: Sequence[str] = ("scooter",),
    cutoff: int = 2,
) -> DataFrame:
    """Latest trips overlapping a range for one operator and vehicle types, with cutoff."""
    from fleetspark.operators.routes import latest_trips

    t = FleetTables(spark, folder)
    trips = latest_trips(t.trips.select("provider_id", "trip_id", "provider_name", "vehicle_type", "start_time", "end_time", "sequence_id"))
    out = intervals.query_trips(trips, start, end, provider_name, vehicle_types, cutoff)
    return out.select("provider_id", "trip_id", "provider_name", "vehicle_type", "start_time", "end_time")
