"""Combined availability windows and report ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.geojson import feature_point
from fleetspark.functions.timeutil import local_time
from fleetspark.schemas import CITY_TZ, VEHICLE_TYPES
from fleetspark.session import materialize

WINDOW_COLUMNS = [
    "provider_id",
    "provider_name",
    "device_id",
    "vehicle_type",
    "start_event_type",
    "start_reason",
    "end_event_type",
    "end_reason",
    "start_time",
    "end_time",
]


def _as_point(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return feature_point(col)
    return col.cast(T.ArrayType(T.DoubleType()))


def availability_windows(idle: DataFrame, trips: DataFrame, tz: str = CITY_TZ) -> DataFrame:
    """Distinct union of idle and trip windows, with wall-clock start and end.

    Only identical rows (on the ten window columns and the start location) merge; overlapping
    windows of one device all stay. The distinct is an aggregate that combines map-side, so
    many copies of one window cost no more than one.
    """
    def norm(df: DataFrame) -> DataFrame:
        loc = _as_point(F.col("event_location"), df.schema["event_location"].dataType)
        return df.select(*WINDOW_COLUMNS, loc.alias("event_location"))

    both = norm(idle).unionByName(norm(trips)).distinct()
    return both.withColumn("start_time_local", local_time("start_time", tz)).withColumn(
        "end_time_local", local_time("end_time", tz)
    )


def enum_rank(col: Column | str, values: Sequence[str]) -> Column:
    """Position of a value in an enumeration (1-based); unknown values sort after all."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(values) + 1))


def report_order(extra: Sequence[str] = ("device_id", "start_reason")) -> list[Column]:
    """Report order: provider, vehicle type in declaration order, start, end (nulls last)."""
    return [
        F.col("provider_name").asc_nulls_last(),
        enum_rank("vehicle_type", VEHICLE_TYPES).asc(),
        F.col("start_time").asc_nulls_last(),
        F.col("end_time").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in extra],
    ]


def order_results(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort globally and number rows 1..n in that order without a single-task window.

    The sort is a range-partitioned exchange; rows are then numbered inside each partition and
    shifted by the row counts of the partitions before it. The tagged rows are checkpointed
    so that counting and numbering see the same partitions.
    """
    tagged = materialize(
        df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_n").over(_all_before()) - F.col("_n")).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1))
    return out.drop("_pid", "_mid", "_first", "_offset")


def _all_before():
    from pyspark.sql import Window

    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
