"""Token ids in files: Simple-8b words in blocks, written in document order and read back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.tokens import PieceEncoder, encoded_texts

#: How many values one 64-bit word holds, by selector (its top four bits); 60 bits are shared out.
#: Selector 0 is the escape: the next word is one value of more than 60 bits.
COUNTS = (0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
#: Ids gathered in a block before it is closed; a document is never parted.
BLOCK_IDS = 1 << 17


def pack_words(values: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned integers; each word takes as many values as fit."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64)
    v = np.concatenate([values.astype(np.uint64), np.zeros(COUNTS[1], np.uint64)])
    most = int(v.max())
    held = np.ones(n, np.int64)
    fit = np.arange(n)
    for count in reversed(COUNTS[1:-1]):  # what fits in a wider word's share fits in a narrower one's
        bits = 60 // count
        if most >> bits:
            for k in range(count):
                fit = fit[v[fit + k] < np.uint64(1 << bits)]
        if not len(fit):
            break
        held[fit] = count
    after, starts, i = (np.arange(n) + held).tolist(), [], 0
    while i < n:
        starts.append(i)
        i = after[i]
    first = np.array(starts)
    count = held[first]
    escaped = v[first] >> np.uint64(60) != 0
    at = np.arange(len(first)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(first) + int(escaped.sum()), np.uint64)
    for selector, c in enumerate(COUNTS[1:], 1):
        rows = np.flatnonzero((count == c) & ~escaped)
        if len(rows):
            word = np.full(len(rows), selector << 60, np.uint64)
            for k in range(c):
                word |= v[first[rows] + k] << np.uint64(k * (60 // c))
            words[at[rows]] = word
    words[at[escaped] + 1] = v[first[escaped]]
    return words


def unpack_words(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of ``pack_words``, whole selectors at a time."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selectors == 0).tolist():  # only values of over 60 bits come here
        if not raw[i]:
            raw[i + 1] = True
    counts = np.where(raw, 1, np.array(COUNTS + (0,))[selectors])
    before = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    out[before[raw]] = words[raw]
    for selector, c in enumerate(COUNTS[1:], 1):
        rows = np.flatnonzero((selectors == selector) & ~raw)
        for k in range(c if len(rows) else 0):
            out[before[rows] + k] = (words[rows] >> np.uint64(k * (60 // c))) & np.uint64((1 << (60 // c)) - 1)
    return out[:n]


BLOCK = "part int, block int, ids array<long>, ends array<int>, words binary"


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending order of ``id_col``.

    ``spec`` is the text of a tokenizer file. The folder holds Parquet rows of one block each:
    ``words`` are Simple-8b words, ``ids`` the documents in it and ``ends`` where each one's ids
    end in the block. A null text is empty. Null ids come first and rows with equal ids are all
    kept, next to each other. Other columns are left out.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = PieceEncoder(spec), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        names: list[int | None] = []

        def block() -> pa.RecordBatch:
            words = pack_words(np.concatenate(held)).astype("<u8").tobytes()
            ends = np.cumsum([len(x) for x in held]).tolist()
            return pa.RecordBatch.from_pylist([{"part": part, "block": number, "ids": names, "ends": ends, "words": words}], schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("words", pa.binary())])
        size = 0
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoded_texts(encoder, batch.column(1), end_id), strict=True):
                held.append(ids)
                names.append(name)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    held, names, size, number = [], [], 0, number + 1
        if held:
            yield block()

    ordered = docs.select(F.col(id_col).cast("long"), F.col(text_col)).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"], np.int64)
                ids = unpack_words(np.frombuffer(row["words"], "<u8"), int(ends[-1])).astype("<u4")
                cuts = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["ids"], pa.int64()),
                        pa.array(row["start"] + cuts[:-1]),
                        pa.array(np.diff(cuts)),
                        pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", F.element_at("ends", -1).cast("long").alias("n"))
    # One row per written partition is numbered in one task, the blocks of each within it.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    base = parts.select("part", before(Window.orderBy("part")).alias("base"))
    starts = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("inner"))
    starts = starts.join(base, "part").select("part", "block", (F.col("base") + F.col("inner")).alias("start"))
    return blocks.join(starts, ["part", "block"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
