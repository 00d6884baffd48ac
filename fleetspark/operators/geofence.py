"""Geofencing of status changes and the event-level deployment view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geojson import bind, feature_point
from fleetspark.functions.timeutil import local_time
from fleetspark.functions.zones import Zone
from fleetspark.schemas import CITY_TZ


def point_columns(location: Column | str) -> tuple[Column, Column]:
    """Longitude and latitude columns of a Feature text column."""
    pt = feature_point(location)
    return F.try_element_at(pt, F.lit(1)), F.try_element_at(pt, F.lit(2))


def in_zone_flag(location: Column, zone: Zone) -> Column:
    """True when the Feature point of ``location`` is strictly inside ``zone``; false when unreadable."""
    return F.coalesce(zone.contains_point(feature_point(location)), F.lit(False))


def within_zone(df: DataFrame, zone: Zone, location: str = "event_location") -> DataFrame:
    """Rows whose Feature point lies strictly inside ``zone``; unreadable points are dropped.

    The columns of ``df`` are returned unchanged and repeated rows stay repeated.
    """
    return df.filter(zone.contains_point(feature_point(location)))


def in_city(status_changes: DataFrame, city: Zone) -> DataFrame:
    """Status changes strictly inside the city zone."""
    return within_zone(status_changes, city, "event_location")


def city_events(status_changes: DataFrame, city: Zone, district: Zone, tz: str = CITY_TZ) -> DataFrame:
    """In-city status changes with lon/lat, wall-clock times and report flags.

    ``is_deployment``: an ``available`` event that is not a rider drop-off.
    ``is_user_drop_off``: the reason alone is ``user_drop_off``.
    ``downtown``: the point is strictly inside ``district``.
    """
    tagged = status_changes.withColumn(
        "_geo",
        bind(
            feature_point("event_location"),
            lambda p: F.struct(
                F.try_element_at(p, F.lit(1)).alias("lon"),
                F.try_element_at(p, F.lit(2)).alias("lat"),
                city.contains_point(p).alias("in_city"),
                district.contains_point(p).alias("downtown"),
            ),
        ),
    )
    # Materialising the tag once per row keeps the parse and both zone tests to one pass.
    out = tagged.filter(F.col("_geo.in_city"))
    return (
        out.withColumn("lon", F.col("_geo.lon"))
        .withColumn("lat", F.col("_geo.lat"))
        .withColumn("event_time_local", local_time("event_time", tz))
        .withColumn("publication_time_local", local_time("publication_time", tz))
        .withColumn(
            "is_deployment",
            (F.col("event_type") == "available") & ~F.col("event_type_reason").eqNullSafe("user_drop_off"),
        )
        .withColumn("is_user_drop_off", F.col("event_type_reason").eqNullSafe("user_drop_off"))
        .withColumn("downtown", F.coalesce(F.col("_geo.downtown"), F.lit(False)))
        .drop("_geo")
    )


def deployments(city_events_df: DataFrame) -> DataFrame:
    """Deployments: in-city ``available`` events that are not rider drop-offs."""
    return city_events_df.filter(F.col("is_deployment"))
