"""Points in any number of named zones, by a grid of cells that both are joined on.

Each zone is cut into the cells of a grid. A cell that no edge touches lies in the zone as a whole;
one on its border keeps the edges that are level with it, which is all that the exact test of a point
in it needs. So zones are prepared and matched in tasks, and most points need no test.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.zones import Polygon, polygons_of

#: Cells a degree; a cell is then about a kilometre high.
CELLS = 100

EDGES = "array<struct<a:double,b:double,c:double,d:double>>"
_EDGES = pa.list_(pa.struct([(k, pa.float64()) for k in "abcd"]))


def cell(value: Column) -> Column:
    """The grid row or column of a latitude or longitude."""
    return F.floor(value * CELLS)


def crossings(edges: list[tuple[float, float, float, float]], x: float, y: float) -> int:
    """How many edges lie to the right of a point that is on none of them."""
    return sum((b > y) != (d > y) and x < a + (y - b) * (c - a) / (d - b) for a, b, c, d in edges)


def cover(polygon: Polygon) -> Iterator[tuple[int, int, list[tuple[float, float, float, float]]]]:
    """Column, row and edges of each cell that a polygon has a part in; no edges: all of the cell."""
    rows: dict[int, list[tuple[float, float, float, float]]] = {}
    for e in polygon.edges:
        for row in range(math.floor(min(e[1], e[3]) * CELLS), math.floor(max(e[1], e[3]) * CELLS) + 1):
            rows.setdefault(row, []).append(e)
    for row, edges in rows.items():
        border = set()
        for a, b, c, d in edges:  # the part of each edge that is level with this row
            low, high = max(min(b, d), row / CELLS), min(max(b, d), (row + 1) / CELLS)
            xs = [a, c] if b == d else [a + (min(max(y, min(b, d)), max(b, d)) - b) * (c - a) / (d - b) for y in (low, high)]
            border.update(range(math.floor(min(xs) * CELLS - 1e-6), math.floor(max(xs) * CELLS + 1e-6) + 1))
        for column in range(min(border), max(border) + 1):
            if column in border:
                yield column, row, edges
            elif crossings(edges, (column + 0.5) / CELLS, (row + 0.5) / CELLS) % 2:
                yield column, row, []


def zone_cells(zones: DataFrame) -> DataFrame:
    """``zone_name``, ``column``, ``row`` and the ``parts`` of the zone there, a list of edges for each polygon."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, geometry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = [x for polygon in polygons_of(json.loads(geometry)) for x in cover(polygon)]
                columns, rows, edges = zip(*found, strict=True) if found else ([], [], [])
                part = pa.array([[dict(zip("abcd", e, strict=True)) for e in own] for own in edges], _EDGES)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(columns, pa.int64()), pa.array(rows, pa.int64()), part], ["zone_name", "column", "row", "part"])

    cells = zones.select("zone_name", "geometry").filter("geometry is not null").mapInArrow(cut, f"zone_name string, column long, row long, part {EDGES}")
    return cells.groupBy("zone_name", "column", "row").agg(F.collect_list("part").alias("parts"))


def inside(edges: Column, x: Column, y: Column) -> Column:
    """Strictly inside, given all edges level with the point; without edges, always."""
    cross = lambda e: (x - e["a"]) * (e["d"] - e["b"]) - (y - e["b"]) * (e["c"] - e["a"])
    between = lambda v, p, q: (v >= F.least(p, q)) & (v <= F.greatest(p, q))
    on_edge = F.exists(edges, lambda e: (cross(e) == 0) & between(x, e["a"], e["c"]) & between(y, e["b"], e["d"]))
    passed = F.filter(edges, lambda e: ((e["b"] > y) != (e["d"] > y)) & ((cross(e) < 0) == (e["d"] > e["b"])))
    return (F.size(edges) == 0) | (~on_edge & (F.size(passed) % 2 == 1))


def in_zones(rows: DataFrame, zones: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    """Each row once for every zone name that its point lies strictly inside of, with ``zone_name``.

    Polygons of one name act as their union. Rows without a point are in no zone.
    """
    placed = rows.withColumns({"_column": cell(F.col(x)), "_row": cell(F.col(y))})
    cells = zone_cells(zones).withColumnsRenamed({"column": "_column", "row": "_row"})
    found = placed.join(cells, ["_column", "_row"]).filter(F.exists("parts", lambda edges: inside(edges, F.col(x), F.col(y))))
    return found.drop("_column", "_row", "parts")
