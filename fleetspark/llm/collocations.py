"""Phrases whose words stand together more often than by chance, from an index of each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.membership import maybe_members, share_members
from fleetspark.llm.text import Words, chunks, mix, ragged
from fleetspark.session import work_dir

#: Bytes of text that a task indexes at once.
SHARD_BYTES = 7 << 20
#: Phrases that a task hands on at once.
PHRASES_AT_ONCE = 200_000

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Shard:
    """The words of many texts of one language in a row."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, finder: Words, data: np.ndarray, offsets: np.ndarray) -> None:
        starts, ends, before = finder.spans(data, offsets)
        names = finder.hashes(data, starts, ends)
        piece = np.cumsum(_BREAKS[data])[starts]
        joined = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
        joined[before[1:-1][before[1:-1] > 0] - 1] = False
        sizes = ends - starts + 1
        written = np.append(_LOWER[data], np.uint8(32))[ragged(starts, sizes)]
        written[np.cumsum(sizes) - 1] = 32
        self.parts.append((written, sizes, names, joined))
        self.size += len(data)

    def close(self) -> None:
        """Put the parts together; ``ids`` number the shard's distinct words."""
        self.text, sizes, self.names, self.joined = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.parts = []
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = np.unique(self.names, return_inverse=True)[1].astype(np.int32)

    def phrases(self, first: np.ndarray, words: int) -> pa.Array:
        """The texts of the phrases of so many words from the given places on."""
        starts = self.starts[first]
        sizes = self.starts[first + words] - 1 - starts
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(self.text[ragged(starts, sizes)]))


def intervals(ids: np.ndarray, joined: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every phrase of up to ``most`` words: its length, and each one's first place and count.

    The places are kept in the order of what follows them, so a phrase is an interval. The word to
    the left of each place is the Burrows-Wheeler transform; sorting by it alone, without changing
    the order of equal ones, is the step that extends all intervals by a word to the left at once.
    ``joined`` tells where a phrase may go on to the next word.
    """
    order = np.argsort(ids, kind="stable")
    inner = np.zeros(len(ids), np.int32)
    for words in range(1, most + 1):
        if not len(order):
            return
        outer = ids[order]
        new = np.concatenate([[True], (outer[1:] != outer[:-1]) | (inner[1:] != inner[:-1])])
        first = np.flatnonzero(new)
        yield words, order[first], np.diff(np.append(first, len(order)))
        inner = np.cumsum(new, dtype=np.int32)
        left = order - 1
        there = (left >= 0) & joined[left]
        left, inner = left[there], inner[there]
        by = np.argsort(ids[left], kind="stable")
        order, inner = left[by], inner[by]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, Shard]]:
    """The texts of a task by language, in shards of about ``SHARD_BYTES``: language, seed, words."""
    kept = ~_BREAKS
    kept[[9, 32]] = False
    finder = Words(kept)
    held: dict[tuple[str, int], Shard] = {}

    def closed(key: tuple[str, int]) -> tuple[str, np.uint64, Shard]:
        shard = held.pop(key)
        shard.close()
        return key[0], np.uint64(key[1] & (1 << 64) - 1), shard

    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.filter(pa.array(langs.indices.to_numpy() == k))
            key = (lang, own.column(1)[0].as_py())
            for data, offsets in chunks(own.column(2)):
                held.setdefault(key, Shard()).add(finder, data, offsets)
                if sum(s.size for s in held.values()) > 3 * SHARD_BYTES // 2 or held[key].size > SHARD_BYTES:
                    yield closed(max(held, key=lambda x: held[x].size))
    for key in list(held):
        yield closed(key)


def phrase_keys(shard: Shard, seed: np.uint64, first: np.ndarray, words: int) -> np.ndarray:
    """A hash of the language and the first one or two words from each place on."""
    key = shard.names[first] + seed
    return mix(key) if words == 1 else mix(mix(key) * np.uint64(3) + shard.names[first + 1])


def count_phrases(docs: DataFrame, most: int, least: int) -> DataFrame:
    """``lang``, ``size`` (words), ``phrase`` and count ``a`` of phrases that occur ``least`` times.

    A phrase that frequent has only words and pairs that are too, so these are counted first, by
    hash, and shards leave out phrases with others. The counts of all shards are summed up
    before any is judged. A row of ``size`` 0 holds the number of all words of a language.
    """
    spark = docs.sparkSession

    def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, seed, shard in shards(batches):
            for words, first, counts in intervals(shard.ids, shard.joined, 2):
                for k in range(0, len(first), PHRASES_AT_ONCE):
                    keys = phrase_keys(shard, seed, first[k : k + PHRASES_AT_ONCE], words)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts[k : k + PHRASES_AT_ONCE])], ["key", "n"])

    path = work_dir(spark, "frequent-pairs")
    short = docs.mapInArrow(count_short, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    short.filter(F.col("n") >= least).select("key").write.parquet(path)
    frequent = share_members(spark.read.parquet(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "size", "phrase", "a"]
        for lang, seed, shard in shards(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([0], pa.int32()), pa.array([""]), pa.array([len(shard.ids)])], names)
            pairs = np.flatnonzero(shard.joined)
            shard.joined[pairs] = maybe_members(frequent.value, phrase_keys(shard, seed, pairs, 2))
            for words, first, counts in intervals(shard.ids, shard.joined, most):
                if words == 1:
                    there = maybe_members(frequent.value, phrase_keys(shard, seed, first, 1))
                    first, counts = first[there], counts[there]
                for k in range(0, len(first), PHRASES_AT_ONCE):
                    own = first[k : k + PHRASES_AT_ONCE]
                    columns = [pa.array([lang] * len(own)), pa.array(np.full(len(own), words, np.int32)), shard.phrases(own, words), pa.array(counts[k : k + PHRASES_AT_ONCE])]
                    yield pa.RecordBatch.from_arrays(columns, names)

    found = docs.mapInArrow(count, "lang string, size int, phrase string, a long")
    found = found.groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a"))
    path = work_dir(spark, "phrases")
    found.filter((F.col("a") >= least) | (F.col("size") == 0)).write.parquet(path)
    return spark.read.parquet(path)


def collocations(docs: DataFrame, most: int = 5, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    Texts are cut at ``.,;:!?`` and line breaks, and words at spaces and tabs, with A-Z in lower
    case. A phrase has 2 to ``most`` words and ``least`` occurrences ``a`` or more. Cut in two
    parts that occur ``l`` and ``r`` times among ``n`` words, it scores ``1000 * a * n / (l * r)``,
    rounded down; its weakest cut counts. A phrase that only occurs inside one longer phrase is
    left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Null texts are empty, texts without a language are those of ``und``, repeated rows count each,
    and other columns don't matter. A table without frequent phrases gives no rows.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    found = count_phrases(docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.col(text_col).alias("text")), most, least)

    # With a longer phrase as frequent, one longer by a single word is as frequent too.
    words = F.split("phrase", " ")
    inside = lambda first: F.array_join(F.slice(words, first, F.col("size") - 1), " ")
    longer = found.filter("size > 2").select("lang", F.explode(F.array(inside(1), inside(2))).alias("phrase"), "a")
    left = found.filter("size > 1").join(longer, ["lang", "phrase", "a"], "left_anti")

    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("head", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("tail", F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " "))
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    cuts = cuts.join(found.filter("size = 0").select("lang", F.col("a").alias("n")), "lang")
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "n", "cut.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))  # so that no task ranks all phrases of a language
    ranked = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = ranked.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
