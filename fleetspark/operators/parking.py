"""Vehicles left in named zones, per local day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geojson import feature_point
from fleetspark.functions.timeutil import from_local_time, local_time
from fleetspark.operators.zone_index import in_zones
from fleetspark.schemas import CITY_TZ


def daily_zone_parking(windows: DataFrame, zones: DataFrame, first_day: str, last_day: str, tz: str = CITY_TZ) -> DataFrame:
    """Arrivals and vehicle hours per zone, operator, vehicle type and local day.

    ``windows`` have a start and end (null: still there, so until ``last_day`` is over) and the
    ``event_location`` where the vehicle stood. Hours are those that really passed, so a day on which
    clocks change has 23 or 25. A day that a window only touches with its end doesn't count.
    """
    point = feature_point("event_location")
    placed = windows.select(
        "provider_name", "vehicle_type", "start_time", "end_time", F.try_element_at(point, F.lit(1)).alias("lon"), F.try_element_at(point, F.lit(2)).alias("lat")
    )
    midnight = lambda day: from_local_time(day.cast("timestamp_ntz"), tz)
    over = midnight(F.date_add(F.lit(last_day).cast("date"), 1))
    stays = in_zones(placed, zones).withColumn("end_time", F.least(F.coalesce("end_time", over), over))
    days = F.sequence(
        F.greatest(local_time("start_time", tz).cast("date"), F.lit(first_day).cast("date")), F.least(local_time("end_time", tz).cast("date"), F.lit(last_day).cast("date")), F.expr("interval 1 day")
    )
    stays = stays.filter((F.col("start_time") < over) & (F.col("end_time") >= midnight(F.lit(first_day).cast("date")))).withColumn("day", F.explode(days))
    began = F.col("start_time") >= midnight(F.col("day"))
    start, end = F.greatest("start_time", midnight(F.col("day"))), F.least("end_time", midnight(F.date_add("day", 1)))
    stays = stays.select("*", began.alias("began"), (F.unix_micros(end) - F.unix_micros(start)).alias("micros")).filter("began or micros > 0")
    return stays.groupBy("zone_name", "provider_name", "vehicle_type", F.col("day").cast("timestamp_ntz").alias("day")).agg(
        F.count_if("began").alias("arrivals"), (F.sum("micros") / 3_600_000_000).alias("vehicle_hours")
    )
