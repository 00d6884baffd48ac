"""Daily deployment measures per operator name, vehicle type and local day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column) -> Column:
    """``round(num / den, 2)`` half up for non-negative integers, in exact integer arithmetic."""
    hundredths = F.call_function("div", F.lit(200) * num + den, F.lit(2) * den)
    return F.when(den > 0, hundredths.cast("double") / F.lit(100.0))


def deployments_daily(deployments: DataFrame) -> DataFrame:
    """Ten measures per (provider_name as written, vehicle_type, local calendar day).

    With ``n`` rows, ``d`` distinct devices, ``h`` distinct local hours and ``k`` downtown
    rows: d, n, n/d, h, n/h, d/h, k, n-k, k/n, (n-k)/n, ratios rounded half up to two places.
    Repeated input rows count each time.
    """
    day = F.date_trunc("day", F.col("event_time_local")).cast("timestamp_ntz")
    hour = F.date_trunc("hour", F.col("event_time_local")).cast("timestamp_ntz")
    agg = deployments.groupBy("provider_name", "vehicle_type", day.alias("event_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("device_id").alias("d"),
        F.count_distinct(hour).alias("h"),
        F.count_if(F.col("downtown")).alias("k"),
    )
    n, d, h, k = (F.col(c) for c in "ndhk")
    return agg.select(
        "provider_name",
        "vehicle_type",
        "event_day",
        d.cast("long").alias("distinct_devices"),
        n.cast("long").alias("deployments"),
        rounded_ratio(n, d).alias("deploys_per_device"),
        h.cast("long").alias("hours_active"),
        rounded_ratio(n, h).alias("deploys_per_hour"),
        rounded_ratio(d, h).alias("devices_per_hour"),
        k.cast("long").alias("downtown_deployments"),
        (n - k).cast("long").alias("non_downtown_deployments"),
        rounded_ratio(k, n).alias("downtown_pct"),
        rounded_ratio(n - k, n).alias("non_downtown_pct"),
    )
