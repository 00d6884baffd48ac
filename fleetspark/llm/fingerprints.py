"""Document fingerprints from content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.text import byte_codes, flat, mix

#: Chunk sizes in bytes. Before ``NORMAL`` a boundary needs two more zero bits than after it, so
#: most chunks end near that size wherever the text was edited.
SMALLEST, NORMAL, LARGEST = 16, 64, 255
_STRICT, _LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)
_GEAR = byte_codes(fold_case=False).astype(np.uint32)


def boundaries(data: np.ndarray) -> list[int]:
    """Where the chunks of a text end: at bytes whose gear hash of the last 32 bytes ends so."""
    n = len(data)
    if n <= SMALLEST:
        return [n] if n else []
    gear = _GEAR[data]
    for k in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
        gear[k:] = gear[k:] + (gear[:-k] << np.uint32(k))
    loose = np.flatnonzero((gear & _LOOSE) == 0) + 1
    strict = loose[(gear[loose - 1] & _STRICT) == 0]
    ends, at, i, j = [], 0, 0, 0
    strict_at, loose_at = [*strict.tolist(), n], [*loose.tolist(), n]
    while at < n:
        while i < len(strict_at) - 1 and strict_at[i] < at + SMALLEST:
            i += 1
        end = strict_at[i]
        if end > at + NORMAL:
            while j < len(loose_at) - 1 and loose_at[j] < at + NORMAL:
                j += 1
            end = min(loose_at[j], at + LARGEST)
        at = min(max(end, at + 1), n)
        ends.append(at)
    return ends


def chunk_weights(text: bytes) -> dict[int, int]:
    """The distinct chunks of a text by a 40-bit digest, each with its length in bytes."""
    out, at = {}, 0
    for end in boundaries(np.frombuffer(text, np.uint8)):
        out[int.from_bytes(hashlib.blake2b(text[at:end], digest_size=5).digest(), "big")] = end - at
        at = end
    return out


def written(chunks: dict[int, int]) -> str:
    """A fingerprint as text: 12 hex digits a chunk (digest, length), in the digests' order."""
    return "".join(f"{d:010x}{n:02x}" for d, n in sorted(chunks.items()))


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """Bytes in chunks that both have over the bytes of the smaller; two empty texts are alike."""
    if not a or not b:
        return float(not a and not b)
    shared = sum(n for d, n in a.items() if d in b)
    return min(1.0, shared / min(sum(a.values()), sum(b.values())))


OUTPUT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def successors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents out so that each can be read right before the next one in descending id order.

    Each ``bucket`` holds a range of ids and, marked ``carried``, the first document after that
    range (after the last one: the first of all). Only the bucket limits, one id per partition,
    are gathered. Null ids count as the lowest; rows with equal ids are ordered by their text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = np.array(sorted({int(x) for x in docs.select(F.col(id_col).cast("long").alias("i")).approxQuantile("i", [k / buckets for k in range(1, buckets)], 0.2 / buckets)}), np.int64)

    @F.arrow_udf("int")
    def bucket(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, ids.to_numpy(zero_copy_only=False)).astype(np.int32))

    firsts = sorted(rows.select(place.alias("place")).groupBy(bucket("place").alias("b")).agg(F.max("place")).collect())
    before = {first: firsts[(k + 1) % len(firsts)][0] for k, (_, first) in enumerate(firsts)}
    ids, into = np.array(sorted(before), np.int64), np.array([before[k] for k in sorted(before)], np.int32)

    @F.arrow_udf("array<struct<bucket:int,carried:boolean>>")
    def targets(places: pa.Array) -> pa.Array:
        own = places.to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(ids, own), max(len(ids) - 1, 0))
        extra = ids[at] == own
        starts = np.concatenate([[0], np.cumsum(1 + extra)]).astype(np.int32)
        where, carried = np.zeros(starts[-1], np.int32), np.zeros(starts[-1], bool)
        where[starts[:-1]] = np.searchsorted(limits, own)
        where[starts[1:][extra] - 1], carried[starts[1:][extra] - 1] = into[at[extra]], True
        return pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays([pa.array(where), pa.array(carried)], ["bucket", "carried"]))

    dealt = rows.withColumn("place", place).select("*", F.inline(targets("place")))
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "carried", F.desc("place"), "text").drop("place")


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text, and measure how the fingerprint changes with an edit.

    The edit replaces the last third of a text (its characters, rounded down) by as much of the
    beginning of the next document in descending id order. ``near_edited`` and ``near_next`` are
    the ``likeness`` to the edited text and to that next document. Null texts are empty; repeated
    rows are kept; columns other than the two named ones are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last document, until the next one is seen
        for batch in batches:
            out = []
            for doc_id, text, bucket, carried in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if carried and held is None:
                    continue
                chunks = chunk_weights(text.encode())
                if held is not None and held[0] == bucket:
                    _, own_id, own, own_chunks = held
                    k = len(own) // 3
                    edited = (own[: len(own) - k] + text[:k]).encode()
                    new = chunk_weights(edited)
                    out.append((own_id, len(own), hashlib.sha256(edited).hexdigest(), written(own_chunks), written(new), likeness(own_chunks, new), likeness(own_chunks, chunks)))
                held = None if carried else (bucket, doc_id, text, chunks)
            columns = zip(*out, strict=True) if out else [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], [c.split()[0] for c in OUTPUT.split(", ")])

    return successors(docs, id_col, text_col).select("doc_id", "text", "bucket", "carried").mapInArrow(compare, OUTPUT)
