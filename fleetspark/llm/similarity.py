"""Documents linked by the Jaccard similarity of their word n-grams, found without a cross join."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.families import families, links, segment_keys, sifted, sketch
from fleetspark.llm.graph import components
from fleetspark.llm.text import chunks, mix, shingles, spaced_words
from fleetspark.session import materialize, work_dir

def set_sums(elements: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums over a set of hashes, that tell it from other sets."""
    return int(elements.sum(dtype=np.uint64)), int(mix(elements).sum(dtype=np.uint64))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct hashed runs of ``words`` words of each text, sorted."""
    finder = spaced_words()
    for data, offsets in chunks(texts):
        starts, ends, before = finder.spans(data, offsets)
        hashes = finder.hashes(data, starts, ends)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            yield np.unique(shingles(hashes[a:b], words))


def link_similar(
    docs: DataFrame, words: int = 3, least: Fraction = Fraction(9, 10), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Connect documents whose sets of word n-grams have a Jaccard similarity of ``least`` or more.

    Words are what white space parts, with A-Z in lower case; a text of fewer than ``words``
    words is one n-gram. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached by links. Texts without words, null ones too, have an empty set and are
    linked with nothing. Rows are kept as they are; rows with equal ids count as one document
    for links, and a null id has a null component. Other columns are left out.

    Equal sets are joined by their size and two 64-bit sums over them, and only one document of
    each is looked at further. ``families.segment_keys`` finds every similar pair of the rest; the candidates'
    n-grams are then compared exactly.
    """
    spark = docs.sparkSession

    @F.arrow_udf("struct<size:int,low:long,high:long,sketch:binary>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, sketches = [], []
            for own in shingle_sets(texts, words):
                found.append((len(own), *set_sums(own)))
                sketches.append(sketch(own))
            table = np.array(found, np.uint64).reshape(-1, 3).view(np.int64)
            columns = [pa.array(np.ascontiguousarray(table[:, k])) for k in range(3)]
            yield pa.StructArray.from_arrays([columns[0].cast(pa.int32()), *columns[1:], pa.array(sketches, pa.binary())], ["size", "low", "high", "sketch"])

    @F.arrow_udf("array<struct<key:long,node:long>>")
    def index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [(set_sums(own)[0], segment_keys(own, least)) for own in shingle_sets(texts, words) if len(own)]
            counts = np.zeros(len(texts), np.int64)
            counts[0] = sum(len(keys) for _, keys in sets)  # the rows are the batch's, whichever text they stand with
            nodes = np.repeat(np.array([low for low, _ in sets], np.uint64), [len(keys) for _, keys in sets])
            keys = np.concatenate([*(keys for _, keys in sets), np.zeros(0, np.uint64)])
            pairs = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes.view(np.int64))], ["key", "node"])
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pairs)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    path = work_dir(spark, "shingle-sets")
    rows.select("doc_id", identify("text").alias("set")).select("doc_id", "set.*").write.parquet(path)
    sets = spark.read.parquet(path)

    identity = ["size", "low", "high"]
    known = sets.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
    distinct = known.groupBy(*identity).agg(F.min("doc_id").alias("doc_id"), F.min("sketch").alias("sketch"))
    members = families(rows.filter("doc_id is not null").select(F.inline(index("text"))))
    members = members.join(distinct, F.col("node") == F.col("low")).select("hub", F.col("doc_id").alias("node"), "size", "sketch")
    members = materialize(sifted(members, least))
    texts = rows.select(F.col("doc_id").alias("node"), "text")
    found = links(members, lambda member: texts.filter(member(F.col("node"))), lambda batch: list(shingle_sets(batch, words)), least)

    first = known.groupBy(*identity).agg(F.min("doc_id").alias("node"))
    joined = first.join(components(found), "node", "left").select(*identity, F.coalesce("component", "node").alias("component_id"))
    out = sets.select("doc_id", *identity).join(joined, identity, "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", F.col("size").cast("long").alias("n_shingles"), own.alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, least: Fraction = Fraction(4, 5), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest id, with all columns.

    Documents without an id are kept.
    """
    groups = link_similar(docs, words, least, id_col, text_col)
    dropped = groups.filter("component_id < doc_id").select(F.col("doc_id").alias("dropped_doc_id")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["dropped_doc_id"], "left_anti")
