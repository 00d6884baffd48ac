"""Named zones and a strict point-in-polygon test as a JVM-side column expression.

A zone is every polygon stored under one name; a point is inside the zone when it is inside
any of them. Inside means strictly inside, planar in degrees: a point on an edge or a vertex
is outside, and rings after the first are holes (even-odd rule).

Each polygon's edges are grouped into latitude bands and folded into one literal, so a point
reads only the edges of its own band: no shuffle, no Python, and the cost per point does not
grow with the number of vertices of a well-shaped polygon.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geojson import bind

_BANDS_SCHEMA = "array<array<struct<a:double,b:double,c:double,d:double>>>"


@dataclass(frozen=True)
class Polygon:
    """One polygon: its rings' edges as (x1, y1, x2, y2) and its bounding box."""

    edges: tuple[tuple[float, float, float, float], ...]
    min_x: float
    min_y: float
    max_x: float
    max_y: float

    @staticmethod
    def from_rings(rings: list[list[list[float]]]) -> Polygon:
        edges = []
        xs, ys = [], []
        for ring in rings:
            pts = [(float(p[0]), float(p[1])) for p in ring if p is not None and len(p) >= 2]
            if len(pts) >= 2 and pts[0] == pts[-1]:
                pts = pts[:-1]
            for i, (x1, y1) in enumerate(pts):
                x2, y2 = pts[(i + 1) % len(pts)]
                if (x1, y1) != (x2, y2):
                    edges.append((x1, y1, x2, y2))
                xs.append(x1)
                ys.append(y1)
        if not edges:
            raise ValueError("a polygon needs at least one edge")
        return Polygon(tuple(edges), min(xs), min(ys), max(xs), max(ys))

    def banding(self) -> tuple[int, float, list[list[tuple[float, float, float, float]]]]:
        """Band count, band height and the edges whose latitude span meets each band.

        A point and an edge are put in bands by the same floor((y - min_y) / h) formula, which
        is monotone in y, so every edge a point's latitude crosses is in the point's band.
        """
        n = max(1, min(1024, len(self.edges) // 4))
        height = (self.max_y - self.min_y) / n or 1.0
        bands: list[list[tuple[float, float, float, float]]] = [[] for _ in range(n)]
        for e in self.edges:
            lo = _band(min(e[1], e[3]), self.min_y, height, n)
            hi = _band(max(e[1], e[3]), self.min_y, height, n)
            for i in range(lo, hi + 1):
                bands[i].append(e)
        return n, height, bands

    def contains(self, x: Column, y: Column) -> Column:
        """Strictly inside this polygon; null when either coordinate is null."""
        n, height, bands = self.banding()
        text = json.dumps([[{"a": a, "b": b, "c": c, "d": d} for a, b, c, d in band] for band in bands])
        band_edges = F.from_json(F.lit(text), _BANDS_SCHEMA)
        idx = F.least(F.greatest(F.floor((y - F.lit(self.min_y)) / F.lit(height)), F.lit(0)), F.lit(n - 1))
        edges = F.get(band_edges, idx.cast("int"))

        def cross(e: Column) -> Column:
            return (x - e["a"]) * (e["d"] - e["b"]) - (y - e["b"]) * (e["c"] - e["a"])

        def on_edge(e: Column) -> Column:
            return (
                (cross(e) == 0)
                & (x >= F.least(e["a"], e["c"]))
                & (x <= F.greatest(e["a"], e["c"]))
                & (y >= F.least(e["b"], e["d"]))
                & (y <= F.greatest(e["b"], e["d"]))
            )

        def crosses(e: Column) -> Column:
            straddles = (e["b"] > y) != (e["d"] > y)
            return straddles & ((cross(e) < 0) == (e["d"] > e["b"]))

        crossings = F.aggregate(
            edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), F.lit(1)).otherwise(F.lit(0))
        )
        in_box = (x > F.lit(self.min_x)) & (x < F.lit(self.max_x)) & (y > F.lit(self.min_y)) & (y < F.lit(self.max_y))
        return F.when(x.isNull() | y.isNull(), F.lit(None).cast("boolean")).otherwise(
            in_box & ~F.exists(edges, on_edge) & (crossings % 2 == 1)
        )


def _band(y: float, min_y: float, height: float, n: int) -> int:
    return max(0, min(n - 1, math.floor((y - min_y) / height)))


@dataclass(frozen=True)
class Zone:
    """All polygons stored under one zone name; they act as their union."""

    name: str
    polygons: tuple[Polygon, ...]

    def contains(self, x: Column, y: Column) -> Column:
        """Strictly inside any polygon of the zone; null when a coordinate is null.

        The point is bound once as a lambda variable, so an expensive coordinate expression
        (such as a JSON parse) is evaluated once per row, not once per edge.
        """
        def test(p: Column) -> Column:
            tests = [poly.contains(p["x"], p["y"]) for poly in self.polygons]
            out = tests[0]
            for t in tests[1:]:
                out = out | t
            return out

        return bind(F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")), test)

    def contains_point(self, point: Column) -> Column:
        """Same test on a [lon, lat] array column, evaluating ``point`` once."""
        return bind(point, lambda p: self.contains(F.try_element_at(p, F.lit(1)), F.try_element_at(p, F.lit(2))))


def polygons_of(geometry: dict) -> list[Polygon]:
    """Polygons of a GeoJSON Polygon or MultiPolygon object."""
    kind = geometry.get("type")
    coords = geometry.get("coordinates") or []
    if kind == "Polygon":
        return [Polygon.from_rings(coords)]
    if kind == "MultiPolygon":
        return [Polygon.from_rings(rings) for rings in coords]
    raise ValueError(f"unsupported zone geometry type {kind!r}")


def load_zones(zones: DataFrame, names: Sequence[str] | None = None) -> dict[str, Zone]:
    """The named zones (default: all) of a ``zone_id, zone_name, geometry`` table of polygons.

    Only these zones' polygons are read, however many others the table holds.
    """
    if names is not None:
        zones = zones.filter(F.col("zone_name").isin(*names))
    out: dict[str, list[Polygon]] = {}
    for row in zones.select("zone_name", "geometry").orderBy("zone_id").collect():
        out.setdefault(row["zone_name"], []).extend(polygons_of(json.loads(row["geometry"])))
    return {name: Zone(name, tuple(polys)) for name, polys in out.items()}


def within(x: Column, y: Column, zone: Zone) -> Column:
    """Column test: is the point (x, y) = (lon, lat) strictly inside ``zone``."""
    return zone.contains(x, y)


def point_within(point: Column, zone: Zone) -> Column:
    """Same test on a [lon, lat] array column."""
    return zone.contains_point(point)
