"""Zone tables: named GeoJSON polygons, summarised and exploded to edges in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.schemas import POLYGON


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Zones from a GeoJSON FeatureCollection file whose features carry a ``name`` property."""
    raw = spark.read.option("multiLine", True).json(path)
    feats = raw.select(F.posexplode("features").alias("zone_id", "f"))
    return feats.select(
        F.col("zone_id").cast("long"),
        F.col("f.properties.name").cast("string").alias("zone_name"),
        F.to_json(F.col("f.geometry")).alias("geometry"),
    )


def zone_rings(zones: DataFrame) -> DataFrame:
    """One row per ring: zone name, zone id, ring position and its coordinates."""
    parsed = zones.select("zone_id", "zone_name", F.from_json("geometry", POLYGON).alias("g"))
    return parsed.select("zone_id", "zone_name", F.posexplode("g.coordinates").alias("ring_pos", "ring"))


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per polygon edge: zone name, zone id, ring, edge position and both ends."""
    rings = zone_rings(zones)
    pts = rings.select("zone_id", "zone_name", "ring_pos", F.posexplode("ring").alias("pos", "p"))
    n = F.size(F.col("ring"))
    nxt = rings.select(
        "zone_id", "zone_name", "ring_pos",
        F.posexplode(F.concat(F.slice("ring", 2, n - 1), F.slice("ring", 1, 1))).alias("pos", "q"),
    )
    edges = pts.join(nxt, ["zone_id", "zone_name", "ring_pos", "pos"])
    return edges.select(
        "zone_name", "zone_id", "ring_pos", "pos",
        F.col("p")[0].alias("x1"), F.col("p")[1].alias("y1"), F.col("q")[0].alias("x2"), F.col("q")[1].alias("y2"),
    ).filter((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def zone_summary(zones: DataFrame) -> DataFrame:
    """Per zone name: polygons, vertices (without each ring's closing repeat) and bounding box."""
    rings = zone_rings(zones)
    closed = (F.size("ring") >= 2) & (F.get(F.col("ring"), 0) == F.get(F.col("ring"), F.size("ring") - 1))
    verts = F.size("ring") - F.when(closed, 1).otherwise(0)
    xs = F.transform("ring", lambda p: p[0])
    ys = F.transform("ring", lambda p: p[1])
    per_ring = rings.select(
        "zone_id", "zone_name", verts.alias("v"),
        F.array_min(xs).alias("x0"), F.array_min(ys).alias("y0"), F.array_max(xs).alias("x1"), F.array_max(ys).alias("y1"),
    )
    return per_ring.groupBy("zone_name").agg(
        F.count_distinct("zone_id").cast("int").alias("polygons"),
        F.sum("v").cast("int").alias("vertices"),
        F.min("x0").alias("min_lon"),
        F.min("y0").alias("min_lat"),
        F.max("x1").alias("max_lon"),
        F.max("y1").alias("max_lat"),
    )
