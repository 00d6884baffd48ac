"""Find passages of benchmark items in documents by a prefix-filtered join on rare shingles."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.text import alphanumeric_words, chunks, flat, shingles
from fleetspark.session import materialize

#: Words in a window of an item, and words in the shingles that a window is found by.
WINDOW, SHINGLE = 10, 3
#: Windows sent to every task at once (about 200 bytes each); more are handled in further passes.
WINDOWS_AT_ONCE = 500_000

FOUND = "struct<n_words:long,spans:array<struct<first:long,end:long>>,items:array<string>>"


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct run of ``WINDOW`` item words: ``item``, ``words`` (lower case, space between)
    and the ``keys`` of its shingles in order. A shorter item is one window; without words, none."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = alphanumeric_words()
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data, offsets = flat(pa.array([text], pa.string()))
                starts, ends, _ = finder.spans(data, offsets)
                hashes, raw = finder.hashes(data, starts, ends), data.tobytes().lower()
                words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                for k in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
                    keys = shingles(hashes[k : k + WINDOW], SHINGLE).view(np.int64)
                    rows.append({"item": name, "words": b" ".join(words[k : k + WINDOW]).decode(), "keys": keys.tolist()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item", pa.string()), ("words", pa.string()), ("keys", pa.list_(pa.int64()))]))

    return items.select(F.col(id_col).cast("string"), F.col(text_col)).mapInArrow(windows, "item string, words string, keys array<long>").distinct()


def document_shingles(texts: pa.Array) -> Iterator[tuple]:
    """Per chunk: bytes, word spans, words before each text, and a shingle hash for each word.

    A shingle that would run past the end of its text has its first words only, as in an item
    that is shorter than a shingle.
    """
    finder = alphanumeric_words()
    for data, offsets in chunks(texts):
        starts, ends, before = finder.spans(data, offsets)
        yield data, starts, ends, before, finder.hashes(data, starts, ends)


def count_keys(docs: DataFrame, keys: np.ndarray, sizes: list[int], text_col: str) -> dict[int, int]:
    """How often each of ``keys`` (sorted; shingles of ``sizes`` words) occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        member = near(keys)
        for batch in batches:
            for _, _, _, _, hashes in document_shingles(batch.column(0)):
                for size in sizes:
                    at, _ = member(runs(hashes, size))
                    total += np.bincount(at, minlength=len(keys))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys[seen].view(np.int64)), pa.array(total[seen])], ["key", "n"])

    return dict(docs.select(text_col).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n")).collect())


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Shingles of ``size`` words, also across texts; what spans two texts is told by its place."""
    return shingles(hashes, size) if len(hashes) >= size else hashes[:0]


def near(keys: np.ndarray) -> Callable:
    """A lookup of hashes in sorted ``keys``: positions in ``keys`` and in the hashes asked for."""
    bits = max(12, int(len(keys) * 16).bit_length())
    seen = np.zeros(1 << bits, bool)
    seen[keys >> np.uint64(64 - bits)] = True

    def member(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        there = np.flatnonzero(seen[hashes >> np.uint64(64 - bits)])
        at = np.minimum(np.searchsorted(keys, hashes[there]), len(keys) - 1)
        same = keys[at] == hashes[there]
        return at[same], there[same]

    return member


def window_finder(windows: dict[str, tuple[int, int, int, list[str]]]) -> Callable:
    """A UDF that finds the given windows in whole texts: words -> (rarest key, its place, size, items)."""
    by_key = defaultdict(list)
    for words, (key, place, size, names) in windows.items():
        by_key[key & (1 << 64) - 1].append((place, size, words.encode(), names))
    keys = np.array(sorted(by_key), np.uint64)
    sizes = sorted({min(size, SHINGLE) for x in by_key.values() for _, size, _, _ in x})

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        member = near(keys)
        for texts in batches:
            rows = []
            for data, starts, ends, before, hashes in document_shingles(texts):
                hits = defaultdict(list)
                for size in sizes:
                    at, there = member(runs(hashes, size))
                    docs = np.searchsorted(before, there, "right") - 1
                    for key, word, doc in zip(keys[at].tolist(), there.tolist(), docs.tolist(), strict=True):
                        for place, n, words, names in by_key[key]:
                            first = word - place
                            # The whole window must lie in this document, and be equal word by word.
                            if min(n, SHINGLE) == size and before[doc] <= first and first + n <= before[doc + 1]:
                                own = b" ".join([data[a:b].tobytes() for a, b in zip(starts[first : first + n], ends[first : first + n], strict=True)])
                                if own.lower() == words:
                                    hits[doc].append((first - int(before[doc]), first - int(before[doc]) + n, names))
                for doc, n in enumerate(np.diff(before).tolist()):
                    rows.append({"n_words": n, "spans": joined(hits.get(doc, ())), "items": sorted({x for _, _, names in hits.get(doc, ()) for x in names})})
            kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
            yield pa.array(rows, kind)

    return find


def joined(hits) -> list[dict[str, int]]:
    """Word ranges in order, those that touch or overlap made one."""
    out: list[dict[str, int]] = []
    for first, end, *_ in sorted((h[0], h[1]) for h in hits):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


def finders(docs: DataFrame, items: DataFrame, text_col: str = "text") -> list[Callable]:
    """The UDFs that together find every window of ``items``, each with a bounded number of them.

    A window is contained only if its rarest shingle is, so that one is its whole prefix in the
    join; windows with a shingle that no document has are out at once.
    """
    windows = materialize(item_windows(items))
    passes = max(1, math.ceil(windows.count() / WINDOWS_AT_ONCE))
    out = []
    for k in range(passes):
        held = windows.filter(F.pmod(F.xxhash64("words"), F.lit(passes)) == k).collect()
        keys = np.unique(np.array([x for w in held for x in w["keys"]], np.int64).view(np.uint64))
        sizes = sorted({min(w["words"].count(" ") + 1, SHINGLE) for w in held})
        counts = count_keys(docs, keys, sizes, text_col) if len(keys) else {}
        found: dict[str, tuple[int, int, int, list[str]]] = {}
        for item, words, own in held:
            n, key, place = min((counts.get(x, 0), x, i) for i, x in enumerate(own))
            if n and item is not None:
                found.setdefault(words, (key, place, words.count(" ") + 1, []))[3].append(item)
        out.append(window_finder(found))
    return out


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every passage of a benchmark item in every whole document.

    Returns ``doc_id``, ``n_words``, ``spans`` (word ranges inside occurrences of item windows,
    joined where they touch) and ``items`` (the ids of items with such windows, as sorted
    strings). Null texts have no words. Rows are kept as they are, repeated ones too; an item
    without an id is not reported; columns other than those named are left out.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    first, *more = finders(docs, items, text_col)
    found = found.withColumn("found", first("text"))
    for finder in more:  # each pass over a written table, so that a task holds one set of windows
        found = materialize(found).withColumn("other", finder("text")).select(
            "doc_id", "text",
            F.struct(
                F.col("found.n_words").alias("n_words"),
                span_merger()(F.concat("found.spans", "other.spans")).alias("spans"),
                F.array_sort(F.array_union("found.items", "other.items")).alias("items"),
            ).alias("found"),
        )
    return found.select("doc_id", "found.*")


def span_merger() -> Callable:
    """A UDF that joins the word ranges of several passes where they touch."""
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<first:long,end:long>>")
    def merge(spans: pa.Array) -> pa.Array:
        return pa.array([joined([(s["first"], s["end"]) for s in x]) for x in spans.to_pylist()], kind)

    return merge


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no passage of an item, with all their columns."""
    for finder in finders(docs, items, text_col):
        docs = docs.filter(F.size(finder(F.col(text_col))["items"]) == 0)
    return docs
