"""Remove lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.families import families, links, member_filter
from fleetspark.llm.graph import components
from fleetspark.llm.joins import join_counted
from fleetspark.llm.text import CHUNK_BYTES, byte_codes, chunks, mix, ragged, spaced_words
from fleetspark.session import materialize, work_dir

#: Bytes in a shingle of a line; shorter lines are alike only if they are equal.
SHINGLE = 5
#: Of ``BANDS`` bands of ``ROWS`` minima each, lines with a similarity of 0.8 share one with a
#: probability of 1 - (1 - 0.8 ** 6) ** 17 = 0.994. Lines of one language share a tenth of their
#: shingles or more by chance; six minima a band keep most of these apart.
BANDS, ROWS = 17, 6

_CODES = byte_codes()
_WORDS = spaced_words()
_EMPTY = np.uint32(0xFFFFFFFF)
#: For each minimum of a line the others in an order of its own.
_OTHERS = np.stack([k + 1 + np.random.default_rng(k).permutation(BANDS * ROWS - 1) for k in range(BANDS * ROWS)]) % (BANDS * ROWS)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every line, and the number of lines before each text (one more at the end)."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    per_text = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    return starts, ends, np.concatenate([[0], np.cumsum(per_text)])


def line_shingles(data: np.ndarray) -> np.ndarray:
    """Hash of the ``SHINGLE`` bytes from each byte on, whatever the case of A-Z."""
    codes = _CODES[data]
    n = max(len(data) - SHINGLE + 1, 0)
    out = codes[:n].copy()
    for k in range(1, SHINGLE):
        out = out * np.uint64(0xD6E8FEB86659FD93) + codes[k : k + n]
    return out ^ (out >> np.uint64(32))


def minima(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` minima for each span: its shingles are dealt to as many places by their hash.

    A place without shingles takes the minimum of the first other one that has some, in the same
    order for every span, so two spans have as many minima in common as their sets are similar.
    """
    n = BANDS * ROWS
    counts = ends - starts - SHINGLE + 1
    own = mix(hashes[ragged(starts, counts)])
    place = ((own >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
    dealt = np.full(len(starts) * n, _EMPTY, np.uint32)
    np.minimum.at(dealt, np.repeat(np.arange(len(starts)) * n, counts) + place, own.astype(np.uint32))
    lowest = dealt.copy()
    row, place = np.divmod(np.flatnonzero(dealt == _EMPTY), n)
    for k in range(n - 1):
        if not len(row):
            break
        found = dealt[row * n + _OTHERS[place, k]]
        lowest[row * n + place] = found
        row, place = row[found == _EMPTY], place[found == _EMPTY]
    return lowest.reshape(-1, n)


def band_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each span, equal for two spans where all minima of a band are."""
    lowest = minima(hashes, starts, ends)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(starts), 1))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + lowest[:, row::ROWS])
    return keys


class Lines:
    """The lines of a chunk of texts that are not blank: text, place in it, bytes and hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, before = line_spans(data, offsets)
        inked = np.concatenate([[0], np.cumsum(_WORDS.word_bytes[data])])
        full = np.flatnonzero(inked[ends] > inked[starts])
        self.data, self.starts, self.ends = data, starts[full], ends[full]
        self.text = np.searchsorted(before, full, "right") - 1
        self.place = full - before[self.text]
        self.names = _WORDS.hashes(data, self.starts, self.ends)


def find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``place``, hash ``line`` and ``size`` of every line."""
    for batch in batches:
        row = 0
        for data, offsets in chunks(batch.column(1)):
            own = Lines(data, offsets)
            columns = [batch.column(0).take(pa.array(own.text + row)), pa.array(own.place.astype(np.int32)), pa.array(own.names.view(np.int64)), pa.array((own.ends - own.starts).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "line", "size"])
            row += len(offsets) - 1


def index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key`` and ``node`` for every band of every line with a shingle.

    A task remembers lines that it has indexed, so one that many of its texts repeat is indexed
    once as long as it is remembered; more copies of a key change nothing.
    """
    known = np.zeros(1 << 20, np.uint64)
    for batch in batches:
        for data, offsets in chunks(batch.column(0), CHUNK_BYTES // 2):
            own = Lines(data, offsets)
            names, first = np.unique(own.names, return_index=True)
            at = (names >> np.uint64(44)).astype(np.int64)
            new = (known[at] != names) & (own.ends[first] - own.starts[first] >= SHINGLE)
            names, first = names[new], first[new]
            known[at[new]] = names
            keys = band_keys(line_shingles(data), own.starts[first], own.ends[first])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(names, BANDS).view(np.int64))], ["key", "node"])


def line_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each line."""
    out = []
    for data, offsets in chunks(texts):
        hashes = line_shingles(data)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            own = np.sort(hashes[a : b - SHINGLE + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])[: len(own)]])
    return out


def candidate_lines(docs: DataFrame, member) -> DataFrame:
    """``node`` and ``text`` of the lines that may have a family, each text once a task."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in chunks(batch.column(0)):
                starts, ends, _ = line_spans(data, offsets)
                long = ends - starts >= SHINGLE
                starts, ends = starts[long], ends[long]
                names, first = np.unique(_WORDS.hashes(data, starts, ends), return_index=True)
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array([raw[starts[i] : ends[i]].decode() for i in first.tolist()], pa.string())], ["node", "text"])

    return docs.select("text").mapInArrow(split, "node long, text string").filter(member(F.col("node"))).dropDuplicates(["node"])


def repeated_lines(docs: DataFrame, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """``doc_id`` and the ``places`` (from 0) of its lines that an earlier place of the corpus has.

    ``docs`` has ``doc_id`` and ``text``. Places are ordered by document id, then by line.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "lines")
    docs.select("doc_id", "text").mapInArrow(find_lines, "doc_id long, place int, line long, size int").write.parquet(path)
    lines, spot = spark.read.parquet(path), F.struct("doc_id", "place")
    path = work_dir(spark, "distinct-lines")
    lines.groupBy("line").agg(F.min(spot).alias("kept"), F.count("*").alias("n"), F.max("size").alias("size")).write.parquet(path)
    distinct = spark.read.parquet(path)

    members = families(docs.select("text").mapInArrow(index_lines, "key long, node long"))
    members = materialize(members.join(distinct.select(F.col("line").alias("node"), "size"), "node"))
    near = components(links(members, lambda member: candidate_lines(docs, member), line_sets, least))

    linked = distinct.join(near.withColumnRenamed("node", "line"), "line")
    first = linked.groupBy("component").agg(F.min("kept").alias("kept"))
    linked = linked.drop("kept").join(first, "component").select("line", "kept", "n")
    repeated = distinct.filter("n > 1").join(linked, "line", "left_anti").select("line", "kept", "n").unionByName(linked)
    path = work_dir(spark, "repeated-lines")
    repeated.write.parquet(path)
    repeated = spark.read.parquet(path)
    member = member_filter(repeated.select(F.col("line").alias("node")))  # spares most lines the shuffle
    path = work_dir(spark, "repeated-places")
    lines.select("doc_id", "place", "line").filter(member(F.col("line"))).write.parquet(path)
    later = join_counted(spark.read.parquet(path), repeated, "line").filter(spot > F.col("kept"))
    return later.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: Fraction = Fraction(4, 5), keep_emptied: bool = True) -> DataFrame:
    """Keep one line of each group of equal or similar lines, and every blank line.

    Lines are alike when they are equal but for the case of A-Z, or the Jaccard similarity of
    their sets of five-byte shingles is ``least`` or more. The line kept is the first by document
    id and place. All columns and rows stay; only the text changes. A null text stays null, and
    documents without an id stay whole. Rows with equal ids lose the same places. Unless
    ``keep_emptied``, documents go that have nothing but white space left after losing lines.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    found = repeated_lines(rows, least).select(F.col("doc_id").alias("line_dedup_id"), F.col("places").alias("line_dedup_places"))
    joined = docs.join(found, docs[id_col] == found["line_dedup_id"], "left")
    left = F.filter(F.split(docs[text_col], "\n", -1), lambda _, i: ~F.array_contains(found["line_dedup_places"], i))
    text = F.when(found["line_dedup_id"].isNull(), docs[text_col]).otherwise(F.array_join(left, "\n"))
    if not keep_emptied:
        joined = joined.filter(found["line_dedup_id"].isNull() | text.rlike(r"\S"))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
