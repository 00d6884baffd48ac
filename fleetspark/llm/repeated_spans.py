"""Remove long runs of words that an earlier document has too, by paths of a de Bruijn graph."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.joins import join_counted
from fleetspark.llm.membership import maybe_members, share_members
from fleetspark.llm.text import Words, chunks, mix
from fleetspark.session import work_dir

_ODD = np.uint64(0xD6E8FEB86659FD93)


def exact_words() -> Words:
    """Words as whatever ASCII white space parts, with their case."""
    kept = np.ones(256, bool)
    kept[9:14] = kept[32] = False
    return Words(kept, fold_case=False)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each one on, also where they span two texts."""
    n = max(len(words) - size + 1, 0)
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _ODD + words[k : n + k]
    return mix(out)


class Edges:
    """The windows of ``size`` words in a chunk of texts: edges of the graph, in text order.

    ``place`` is the word each begins at, ``text`` the text it lies in, ``name`` its hash. The
    ``anchor`` of a window is the least hash of the shorter runs inside it, so equal windows have
    equal anchors, and neighbours mostly share one.
    """

    def __init__(self, finder: Words, data: np.ndarray, offsets: np.ndarray, size: int):
        self.data, self.size = data, size
        self.starts, self.ends, self.before = finder.spans(data, offsets)
        self.words = finder.hashes(data, self.starts, self.ends)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(self.before))
        n = max(len(self.words) - size + 1, 0)
        self.place = np.flatnonzero(owner[:n] == owner[size - 1 :])
        self.text = owner[self.place]
        short = runs(self.words, size // 2 + 1)
        least = short[:n].copy()
        for k in range(1, size - size // 2):
            np.minimum(least, short[k : n + k], out=least)
        self.anchor = least[self.place]

    def keep(self, mask: np.ndarray) -> None:
        self.place, self.text, self.anchor = self.place[mask], self.text[mask], self.anchor[mask]

    def follows(self) -> np.ndarray:
        """Whether each edge begins a word after the one before it, in the same text."""
        return np.concatenate([[False], (np.diff(self.place) == 1) & (np.diff(self.text) == 0)])[: len(self.place)]

    def names(self) -> np.ndarray:
        return runs(self.words, self.size)[self.place]

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """The word before and after each edge, 0 at the ends of a text."""
        before = np.where(self.place > self.before[self.text], self.words[self.place - 1], np.uint64(0))
        last = self.place + self.size
        after = np.where(last < self.before[self.text + 1], self.words[np.minimum(last, len(self.words) - 1)], np.uint64(0))
        return before, after


def repeated_spans(docs: DataFrame, size: int = 13) -> DataFrame:
    """Spans of words that also stand in a row in a document with a smaller id.

    ``docs`` has ``doc_id``, ``version`` and ``text``. Returns ``doc_id``, ``version`` and
    ``spans`` of ``place`` and ``words``; each consists of windows of ``size`` words.

    Windows are the edges of a graph. Those that can't repeat, as no shorter run inside them
    does, are left out first. Where all texts come to an edge from the same one and leave that
    one to the same, the two lie on one path; so every text that has a path has all of it, and a
    row a path is enough to find its first source. A path's digest is taken over its words at its
    coordinates in each text, so only equal spans are matched, whatever the hashes before.
    """
    spark = docs.sparkSession

    def edges(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, int, Edges]]:
        finder = exact_words()
        for batch in batches:
            row = 0
            for data, offsets in chunks(batch.column(column)):
                yield batch, row, Edges(finder, data, offsets, size)
                row += len(offsets) - 1

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, own in edges(batches, 0):
            new = np.concatenate([[True], (own.anchor[1:] != own.anchor[:-1]) | (own.text[1:] != own.text[:-1])])
            yield pa.RecordBatch.from_arrays([pa.array(own.anchor[new[: len(own.anchor)]].view(np.int64))], ["anchor"])

    path = work_dir(spark, "anchors")
    anchors = docs.select("text").mapInArrow(find_anchors, "anchor long").groupBy("anchor").count()
    anchors.filter("count > 1").select("anchor").write.parquet(path)
    repeated = share_members(spark.read.parquet(path))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, own in edges(batches, 0):
            own.keep(maybe_members(repeated.value, own.anchor))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (own.names(), *own.neighbours())], ["edge", "before", "after"])

    # An edge that texts come to or leave in several ways, or that begins or ends one, ends a path.
    path = work_dir(spark, "branches")
    ways = docs.select("text").mapInArrow(find_edges, "edge long, before long, after long")
    ways = ways.groupBy("edge").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("before", "after") for f in (F.min, F.max)])
    branches = lambda c: (F.col(f"min_{c}") != F.col(f"max_{c}")) | (F.col(f"min_{c}") == 0)
    ends = ways.filter(branches("before") | branches("after"))
    ends = ends.select(F.explode(F.array(F.when(branches("before"), F.col("edge")), F.when(branches("after"), F.bitwise_not("edge")))).alias("end"))
    ends.filter("end is not null").write.parquet(path)
    cuts = share_members(spark.read.parquet(path))

    def find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, own in edges(batches, 2):
            own.keep(maybe_members(repeated.value, own.anchor))
            names = own.names()
            inner = own.follows() & ~maybe_members(cuts.value, names)
            inner[1:] &= ~maybe_members(cuts.value, ~names[:-1])
            first = np.flatnonzero(~inner)
            counts = np.diff(np.append(first, len(names)))
            place, text = own.place[first], own.text[first]
            raw, digests = own.data.tobytes(), []
            for a, b in zip(own.starts[place].tolist(), own.ends[place + counts + size - 2].tolist(), strict=True):
                digests.append(hashlib.blake2b(b" ".join(raw[a:b].split()), digest_size=16).digest())
            at = pa.array(text + row)
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(digests, pa.binary()), pa.array((place - own.before[text]).astype(np.int32)), pa.array((counts + size - 1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "path", "place", "words"])

    path = work_dir(spark, "paths")
    docs.select("doc_id", "version", "text").mapInArrow(find_paths, "doc_id long, version long, path binary, place int, words int").write.parquet(path)
    paths = spark.read.parquet(path)
    sources = paths.groupBy("path").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    later = join_counted(paths, sources.filter("source < last"), "path").filter("doc_id > source")
    return later.groupBy("doc_id", "version").agg(F.collect_set(F.struct("place", "words")).alias("spans"))


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words of each text that no span covers, joined by a space, and how many there were."""
    rows = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        words = (text or "").encode().split()
        left = np.ones(len(words), bool)
        for span in own or ():
            left[span["place"] : span["place"] + span["words"]] = False
        kept = words if left.all() else [words[k] for k in np.flatnonzero(left).tolist()]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def drop_repeated_spans(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words of windows that a document with a smaller id has too.

    A window is ``size`` words in a row; words are what ASCII white space parts. All windows are
    judged on the whole input texts. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the words left, joined by a space. Null texts are empty. Rows with equal ids are no sources for
    each other, and one without an id is none and keeps its words. Other columns are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    spans = repeated_spans(rows.filter("doc_id is not null and text is not null"), size)
    left = F.arrow_udf(without_spans, "struct<n_words:long,n_removed:long,kept:string>")
    found = rows.join(spans, ["doc_id", "version"], "left").select("doc_id", left("text", "spans").alias("found"))
    return found.select("doc_id", "found.*")
