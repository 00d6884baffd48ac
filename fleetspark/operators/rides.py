"""How much fleets are ridden, and whether trips, events and vehicle snapshots tell the same story."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geojson import bind
from fleetspark.functions.timeutil import local_time
from fleetspark.operators.load import dedupe_records
from fleetspark.operators.ordered import DEFAULT_ROWS_PER_TASK, bucket_width, latest_so_far, time_bucket
from fleetspark.operators.routes import latest_trips, route_point_array
from fleetspark.schemas import CITY_TZ, STATUS_CHANGE_KEY, TRIP_KEY
from fleetspark.session import materialize


def daily_trips(city_trips: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Trips, metres and seconds per operator, vehicle type and the local day a trip starts on."""
    day = local_time("start_time", tz).cast("date").cast("timestamp_ntz")
    return city_trips.groupBy("provider_name", "vehicle_type", day.alias("trip_day")).agg(
        F.count("*").alias("trips"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("trip_duration").alias("total_duration"),
    )


def trips_per_vehicle(availability: DataFrame, trips: DataFrame) -> DataFrame:
    """Each row of daily availability with that day's trips, in total and per available vehicle.

    The ratio is null on a day without available vehicles.
    """
    days = availability.select("provider_name", "vehicle_type", F.col("start_time").cast("timestamp_ntz").alias("day"), "avg_availability")
    counts = trips.select("provider_name", "vehicle_type", F.col("trip_day").alias("day"), "trips")
    joined = days.join(counts, ["provider_name", "vehicle_type", "day"], "left").fillna(0, subset=["trips"])
    ratio = F.try_divide(F.col("trips"), F.col("avg_availability"))
    return joined.select("provider_name", "vehicle_type", "day", "trips", "avg_availability", ratio.alias("trips_per_vehicle"))


def incomplete_rides(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Rides that lack their trip record, a pick-up or a drop-off.

    A ride is named by a trip or by a rider's pick-up or drop-off event; ids match in any case.
    Repeated events count once and events without a trip id name no ride. Both tables meet in
    one aggregate, so a ride named very often costs a few rows in the shuffle.
    """
    ridden = events.filter(F.col("event_type_reason").isin("user_pick_up", "user_drop_off"))
    ridden = dedupe_records(ridden.select(*STATUS_CHANGE_KEY, "sequence_id", "associated_trip"))
    named = ridden.select("provider_id", F.col("associated_trip").alias("trip_id"), F.col("event_type_reason").alias("seen"))
    both = trips.select("provider_id", "trip_id", F.lit("trip").alias("seen")).unionByName(named).filter("trip_id is not null")
    counted = both.groupBy(F.lower("provider_id").alias("provider_id"), F.lower("trip_id").alias("trip_id")).agg(
        (F.count_if(F.col("seen") == "trip") > 0).alias("has_trip"),
        F.count_if(F.col("seen") == "user_pick_up").alias("pick_ups"),
        F.count_if(F.col("seen") == "user_drop_off").alias("drop_offs"),
    )
    return counted.filter(~F.col("has_trip") | (F.col("pick_ups") == 0) | (F.col("drop_offs") == 0))


def audit_vehicle_states(vehicles: DataFrame, events: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Each vehicle snapshot against the latest event logged for that vehicle by then.

    ``outcome`` is 'no_event' without such an event, 'agrees' when it is of the time, type and
    reason that the snapshot gives as its last event, else 'differs'. Of several events at one
    instant any may agree.
    """
    device = [F.lower("provider_id").alias("_provider"), F.lower("device_id").alias("_device")]
    last = ["last_event_time", "last_event_type", "last_event_type_reason"]
    own = ["sequence_id", "provider_id", "device_id", "last_updated", *last]
    logged = events.select(*device, F.col("event_time").alias("_at"), F.col("event_time").alias("_event")).distinct()
    shots = vehicles.select(*device, F.col("last_updated").alias("_at"), *own, F.lit(True).alias("_shot"))
    rows = logged.unionByName(shots, allowMissingColumns=True)

    group, bucket = ["_provider", "_device"], None
    if width := bucket_width(rows, group, "_at", rows_per_task):
        rows, bucket = rows.withColumn("_bucket", time_bucket("_at", width)), "_bucket"
    found = latest_so_far(rows, group, "_at", bucket, "_event", "logged_event_time").filter("_shot")

    known = events.select(*device, *(F.col(c.removeprefix("last_")).alias(c) for c in last)).distinct().withColumn("_known", F.lit(True))
    found = found.join(known, [*group, *last], "left")
    agrees = F.col("_known") & (F.col("logged_event_time") == F.col("last_event_time"))
    outcome = F.when(F.col("logged_event_time").isNull(), "no_event").when(agrees, "agrees").otherwise("differs")
    return found.select(*own[:5], "logged_event_time", outcome.alias("outcome"))


def trip_flows(city_trips: DataFrame, sizes: Sequence[int] = (1, 2, 4, 8), least: int = 5) -> DataFrame:
    """Trips between cells of a map grid, each flow with ``least`` trips or more.

    Cells have sides of ``cell_size`` hundredths of a degree. Flows with fewer trips go on to the next
    of ``sizes``; trips left at the end, and those without a first or last city point, are counted in
    a row of size 0 without cells. Larger cells are summed up from smaller ones, so trips are read once.
    """
    places = ["start_x", "start_y", "end_x", "end_y"]
    ends = [("first_city_point", 1), ("first_city_point", 2), ("last_city_point", 1), ("last_city_point", 2)]
    # As decimals, so that a coordinate as written is on the side of an edge that it seems to be on.
    cells = [F.floor(F.try_element_at(point, F.lit(k)).cast("decimal(20,12)") * 100).cast("int").alias(c) for c, (point, k) in zip(places, ends, strict=True)]
    left = materialize(city_trips.select(*cells).groupBy(*places).agg(F.count("*").alias("trips")))
    known, out = reduce(Column.__and__, [F.col(c).isNotNull() for c in places]), []
    lost, left = left.filter(~known), left.filter(known)
    for size in sizes:
        larger = [(F.floor(F.col(c) / size) * size).cast("int").alias(c) for c in places]
        left = left.select(*larger, "trips").groupBy(*places).agg(F.sum("trips").alias("trips"))
        out.append(left.filter(F.col("trips") >= least).select(F.lit(size).alias("cell_size"), *places, "trips"))
        left = left.filter(F.col("trips") < least)
    rest = left.unionByName(lost).agg(F.sum("trips").alias("trips")).filter("trips > 0")
    out.append(rest.select(F.lit(0).alias("cell_size"), *[F.lit(None).cast("int").alias(c) for c in places], "trips"))
    return reduce(DataFrame.unionByName, out)


def audit_distances(trips: DataFrame, radius: float = 6_371_000.0) -> DataFrame:
    """Each trip's reported distance against the length of its recorded route, in metres.

    The route is the path through its timed points in order of time, then longitude and latitude,
    on a sphere. With fewer than two such points it has no length.
    """
    latest = latest_trips(trips.select(*TRIP_KEY, "sequence_id", "trip_distance", "route"))
    timed = F.filter(route_point_array(F.col("route")), lambda p: p["ts"].isNotNull())
    path = F.array_sort(F.transform(timed, lambda p: F.struct(p["ts"].alias("ts"), F.radians(p["lon"]).alias("x"), F.radians(p["lat"]).alias("y"))))

    def metres(a: Column, b: Column) -> Column:
        half = lambda c: F.pow(F.sin((b[c] - a[c]) / 2), 2)
        return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(half("y") + F.cos(a["y"]) * F.cos(b["y"]) * half("x"))))

    def length(points: Column) -> Column:
        steps = F.zip_with(F.slice(points, F.lit(1), F.greatest(F.size(points) - 1, F.lit(0))), F.slice(points, F.lit(2), F.size(points)), metres)
        total = F.aggregate(steps, F.lit(0.0), lambda sum_, step: sum_ + F.coalesce(step, F.lit(0.0)))
        return F.struct(F.size(points).alias("timed_points"), F.when(F.size(points) > 1, total).alias("route_distance"))

    found = latest.select(*TRIP_KEY, "trip_distance", bind(path, length).alias("path")).select(*TRIP_KEY, "trip_distance", "path.*")
    return found.withColumn("ratio", F.try_divide(F.col("trip_distance"), F.col("route_distance")))
