"""A Merkle manifest of a dataset: digests of all rows under one root, and proofs for single rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import work_dir

#: Children of a node, and levels of a tree that one task builds or descends at once.
FANOUT, LEVELS = 3, 7
SPAN = FANOUT**LEVELS

PATH = "array<struct<digit:int,siblings:array<string>>>"
_PATH = pa.list_(pa.struct([("digit", pa.int32()), ("siblings", pa.list_(pa.string()))]))


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as text behind its length in bytes, a null as ``-``."""
    written = [c.cast("string") for c in columns]
    return digest(*[F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c)) for c in written])


def ranked(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """A written copy of the rows with their ``rank`` (from 0) in each ``tree``.

    Rows are sorted over all tasks, so a tree of any size is spread; each task's part of a tree
    then takes the number of rows before it.
    """
    spark = rows.sparkSession
    path = work_dir(spark, "sorted-rows")
    placed = rows.repartitionByRange(tree, *order[:1]).sortWithinPartitions(tree, *order)
    placed.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("task", F.shiftright("at", 33))
    tasks = placed.groupBy(tree, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(tree).orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select(tree, "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(tasks, [tree, "task"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "task", "shift")


@dataclass
class Forest:
    """Trees over ranked leaves.

    Each of the ``layers`` is a written table of the inner nodes of up to ``LEVELS`` levels, from
    the leaves up: ``tree``, ``block`` (which ``SPAN`` nodes below it covers), ``digest`` and the
    digests of its ``children``. ``tops`` has the ``digest`` of each whole ``tree``.
    """

    layers: list[DataFrame]
    tops: DataFrame


def grow(leaves: DataFrame) -> Forest:
    """Build a tree over the leaves of each ``tree``, given their ``rank`` and ``digest``."""
    spark = leaves.sparkSession

    def fold(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        left, nodes, rows = table["n"][0].as_py(), table["digest"].to_pylist(), []
        for _ in range(LEVELS):
            if left == 1:
                break
            runs = [nodes[k : k + FANOUT] for k in range(0, len(nodes), FANOUT)]
            nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
            rows += zip(nodes, runs, [False] * len(runs), strict=True)
            left = -(-left // FANOUT)
        rows.append((nodes[0], None, True))
        names, children, top = zip(*rows, strict=True)
        same = [table[c][:1].combine_chunks().take(pa.array([0] * len(rows))) for c in ("tree", "block")]
        return pa.table([*same, pa.array(names), pa.array(children, pa.list_(pa.string())), pa.array(top)], ["tree", "block", "digest", "children", "top"])

    layers: list[DataFrame] = []
    nodes, largest = leaves.select("tree", "rank", "digest"), None
    while largest is None or largest > 1:
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("n"))
        path = work_dir(spark, "tree-nodes")
        block = F.floor(F.col("rank") / SPAN).alias("block")
        dealt = nodes.join(sizes, "tree").select("tree", block, "rank", "digest", "n").repartition("tree", "block")  # the join may have put a tree in one task
        dealt.groupBy("tree", "block").applyInArrow(fold, "tree string, block long, digest string, children array<string>, top boolean").write.parquet(path)
        layer = spark.read.parquet(path)
        layers.append(layer.filter("not top").drop("top"))
        nodes = layer.filter("top").select("tree", F.col("block").alias("rank"), "digest")
        largest = nodes.agg(F.max("rank")).first()[0] or 0
        largest += 1
    return Forest(layers, nodes.select("tree", "digest"))


def descend(forest: Forest, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Go down from the top of each tree to the requested leaves, by the digits of their ranks.

    ``starts`` has each ``tree``'s top ``digest`` and the ``path`` that led there, ``requests`` the
    ``tree`` and ``rank`` of leaves, each with an ``id`` and a ``claim``. Returns the requests with
    the ``digest`` found and the ``path``: for each level the digit and the children not taken.
    """

    def walk(asked: pa.Table, known: pa.Table) -> pa.Table:
        children = {d: c for d, c in zip(known["digest"].to_pylist(), known["children"].to_pylist(), strict=True) if c is not None}
        start = next((r for r in known.filter(known["path"].is_valid()).select(["digest", "path"]).to_pylist()), None)
        out = []
        if start is not None:
            depth, node = 0, start["digest"]
            while node in children:
                depth, node = depth + 1, children[node][0]
            for rank in asked["rank"].to_pylist():
                node, path = start["digest"], list(start["path"])
                for level in reversed(range(depth)):
                    digit, below = rank // FANOUT**level % FANOUT, children[node]
                    path.append({"digit": digit, "siblings": below[:digit] + below[digit + 1 :]})
                    node = below[digit]
                out.append((node, path))
        else:
            asked = asked[:0]
        columns = [asked[c] for c in ("tree", "rank", "id", "claim")]
        return pa.table([*columns, pa.array([d for d, _ in out], pa.string()), pa.array([p for _, p in out], _PATH)], ["tree", "rank", "id", "claim", "digest", "path"])

    reached = starts.select("tree", F.lit(0).cast("long").alias("block"), "digest", "path")
    for k in reversed(range(len(forest.layers))):
        rank = F.floor(F.col("rank") / SPAN**k)
        asked = requests.select("tree", "rank", "id", "claim") if k == 0 else requests.select("tree", rank.alias("rank")).distinct().selectExpr("tree", "rank", "null as id", "null as claim")
        asked = asked.select("tree", F.floor(F.col("rank") / SPAN).alias("block"), "rank", F.col("id").cast("long"), F.col("claim").cast("string"))
        known = forest.layers[k].unionByName(reached, allowMissingColumns=True)
        found = asked.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(walk, f"tree string, rank long, id long, claim string, digest string, path {PATH}")
        reached = found.select("tree", F.col("rank").alias("block"), "digest", "path")
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the siblings on its path, from the leaf up."""
    return F.aggregate(F.reverse(path), leaf, lambda node, step: F.sha2(F.array_join(F.array_insert(step["siblings"], step["digit"] + 1, node), "").cast("binary"), 256))


def verify(rows: DataFrame) -> DataFrame:
    """Build the manifest of a dataset and check what each row is claimed to be against its root.

    ``rows`` has the ``id`` and ``part`` of each row (text, such as its source), its ``digest``, and
    as ``claim`` the digest of the copy to check. The rows of a part are the leaves of a tree, by
    id; the tops of these, by part (null first), are the leaves of the root's. Returns ``id``,
    ``leaf``, ``subroot``, ``root``, ``siblings`` (all digests of the proof, from the leaf up),
    ``folded_root`` (what the claim and the proof give) and ``verified``.

    Repeated rows are leaves of their own, null ids come first, and no rows give no rows. Other
    columns are left out.
    """
    named = F.when(F.col("part").isNull(), "-").otherwise(F.concat(F.lit("="), "part"))  # sorts like the parts
    leaves = ranked(rows.select(named.alias("tree"), F.col("id").cast("long").alias("id"), "digest", "claim"), "tree", ["id", "digest"])
    parts = grow(leaves)
    subroots = ranked(parts.tops.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest"), "tree", ["part"])
    whole = grow(subroots)
    start = whole.tops.select("tree", "digest", F.array().cast(PATH).alias("path"))
    found = descend(whole, start, subroots.select("tree", "rank", F.lit(None).alias("id"), F.col("part").alias("claim")))
    path = work_dir(rows.sparkSession, "subroots")
    found.select(F.col("claim").alias("tree"), "digest", "path").write.parquet(path)
    found = descend(parts, rows.sparkSession.read.parquet(path), leaves)

    top = whole.tops.first()
    siblings = F.flatten(F.transform(F.reverse("path"), lambda step: step["siblings"]))
    proved = found.join(parts.tops.select("tree", F.col("digest").alias("subroot")), "tree")
    proved = proved.select("id", F.col("digest").alias("leaf"), "subroot", F.lit(top and top["digest"]).cast("string").alias("root"), siblings.alias("siblings"), folded(F.col("claim"), F.col("path")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
