"""Shared inputs of the jobs: tables of one folder, zones and the derived frames.

Derived frames are built once per context and reused, so a job that needs both idle and trip
windows plans the timeline once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.zones import Zone, load_zones
from fleetspark.operators import geofence, routes, timeline, windows
from fleetspark.schemas import CITY_TZ
from fleetspark.session import materialize, spread
from fleetspark.sources.tables import read_table

CITY = "city"
DISTRICT = "downtown"


class FleetTables:
    """Tables of one warehouse folder plus the derived availability inputs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tz: str = CITY_TZ,
        city: str = CITY,
        district: str = DISTRICT,
        instead: Mapping[str, DataFrame] | None = None,
    ):
        """``instead`` gives tables that take the place of the folder's ones with these names."""
        self.spark = spark
        self.folder = folder
        self.tz = tz
        self.city_name = city
        self.district_name = district
        self.instead = instead or {}

    def table(self, name: str) -> DataFrame:
        return self.instead[name] if name in self.instead else read_table(self.spark, self.folder, name)

    @cached_property
    def zones(self) -> dict[str, Zone]:
        return load_zones(self.table("zones"), [self.city_name, self.district_name])

    @cached_property
    def all_zones(self) -> dict[str, Zone]:
        return load_zones(self.table("zones"))

    @property
    def city(self) -> Zone:
        return self.zones[self.city_name]

    @property
    def district(self) -> Zone:
        return self.zones[self.district_name]

    @cached_property
    def status_changes(self) -> DataFrame:
        return self.table("status_changes")

    @cached_property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @cached_property
    def in_city(self) -> DataFrame:
        return geofence.in_city(self.status_changes, self.city)

    @cached_property
    def _timeline_input(self) -> DataFrame:
        """In-city events with the columns the timeline needs, computed once and checkpointed.

        Only events in the city are stored. Of a table that has to be spread first, all are: the
        zone test is then a projected flag, since a filter would be pushed below the spreading
        exchange into a possibly single-task scan.
        """
        cols = [*timeline.DEVICE, "provider_name", "event_location", "sequence_id", "event_time", "event_type", "event_type_reason"]
        events = self.status_changes.select(*cols)
        dealt = spread(events)
        flagged = dealt.withColumn("_in_city", geofence.in_zone_flag(F.col("event_location"), self.city))
        if dealt is events:
            return materialize(flagged.filter(F.col("_in_city")).drop("_in_city"))
        return materialize(flagged).filter(F.col("_in_city")).drop("_in_city")

    @cached_property
    def city_events(self) -> DataFrame:
        return geofence.city_events(self.status_changes, self.city, self.district, self.tz)

    @cached_property
    def device_timeline(self) -> DataFrame:
        return materialize(timeline.device_timeline(self._timeline_input, materialize=materialize))

    @cached_property
    def idle_windows(self) -> DataFrame:
        return timeline.idle_windows(self.device_timeline)

    @cached_property
    def city_trips(self) -> DataFrame:
        return routes.city_trips(self.trips, self.city, self.district)

    @cached_property
    def trip_windows(self) -> DataFrame:
        return routes.trip_windows(self.city_trips)

    @cached_property
    def planned_windows(self) -> DataFrame:
        """The availability windows as a plan, for jobs that read them once."""
        return windows.availability_windows(self.idle_windows, self.trip_windows, self.tz)

    @cached_property
    def availability_windows(self) -> DataFrame:
        """The availability windows computed once, for jobs that read them several times."""
        return materialize(self.planned_windows)
