"""Pack documents into training sequences by vector best fit."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.tokens import PieceEncoder, encoded_texts
from fleetspark.session import materialize


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, documents, and attention cost (sum of squared lengths)."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


def token_pieces(spec: str, end_id: int, most: int) -> Callable:
    """A UDF from a text to its token pieces; the ids themselves stay in the task.

    Texts of more than ``most`` ids are cut so that all pieces but the first are full.
    """

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(spec)
        for texts in batches:
            counts, rows = [0], []
            for ids in encoded_texts(encoder, texts, end_id):
                cuts = [0, *range(len(ids) % most or most, len(ids) + 1, most)] if len(ids) > most else [0, len(ids)]
                rows += [(k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                counts.append(len(rows))
            table = np.array(rows, np.int64).reshape(-1, 4)
            values = pa.StructArray.from_arrays(
                [pa.array(table[:, 0], pa.int32()), *(pa.array(np.ascontiguousarray(table[:, k])) for k in (1, 2, 3))],
                ["piece", "start", "length", "ids_crc32"],
            )
            yield pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)

    return pieces


def best_fit(lengths: np.ndarray, capacity: Capacity, measure: str = "norm") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, place in it and token offset of each item, items taken from the longest down.

    Every capacity must hold. Of the open bins that do, "norm" takes the one with the smallest
    weighted norm of what would be left, "dot" the one whose free room points most the way of
    the item. Each dimension weighs as much as all items ask for of it.
    """
    room = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    asked = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / room
    weight = asked.sum(0) / max(asked.sum(), 1e-12)
    order = np.argsort(-lengths, kind="stable")
    left = np.ones((max(len(lengths), 1), 3))
    names = np.zeros(max(len(lengths), 1), np.int64)
    counts, used = np.zeros((2, len(lengths) + 1), np.int64)
    bins, places, offsets = np.zeros((3, len(lengths)), np.int64)
    opened = active = 0
    smallest = asked.min(0) if len(lengths) else asked
    for i in order:
        after = left[:active] - asked[i]
        fits = np.flatnonzero((after >= -1e-12).all(1))
        if len(fits):
            rest = after[fits]
            score = (weight * rest**2).sum(1) if measure == "norm" else -(weight * asked[i] * left[fits]).sum(1)
            at = fits[np.argmin(score)]
        else:
            at = active
            names[at], left[at] = opened, 1.0
            active, opened = active + 1, opened + 1
        left[at] -= asked[i]
        b = names[at]
        bins[i], places[i], offsets[i] = b, counts[b], used[b]
        counts[b] += 1
        used[b] += lengths[i]
        if (left[at] < smallest - 1e-12).any():  # closed: nothing fits any more
            active -= 1
            left[at], names[at] = left[active], names[active]
    return bins, places, offsets


def pack_documents(
    docs: DataFrame, spec: str, end_id: int, capacity: Capacity = Capacity(), measure: str = "norm",
    id_col: str = "doc_id", text_col: str = "text", group_size: int = 20_000,
) -> DataFrame:
    """Pack the token pieces of every whole text into sequences, as few as best fit finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``sequence_id`` and
    ``offset`` in the sequence. A null text is empty and still has its ``end_id``. Repeated rows
    are packed each. Only ``id_col`` and ``text_col`` are read, so other columns can't clash.

    Full pieces are sequences of their own. The others are dealt into groups of about
    ``group_size`` pieces by a hash, each packed in one task; a group leaves at most its last
    few sequences part-filled, so the number of groups hardly matters for the total.
    """
    longest = min(capacity.tokens, math.isqrt(capacity.attention))
    found = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.inline(token_pieces(spec, end_id, longest)(F.col(text_col)))
    )
    pieces = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    groups = max(1, math.ceil(pieces.filter(F.col("length") < longest).count() / group_size))

    def pack(table: pa.Table) -> pa.Table:
        bins, _, offsets = best_fit(table["length"].to_numpy(), capacity, measure)
        group = table["group"].to_numpy()
        out = table.drop_columns(["group", "row"])
        return out.append_column("sequence_id", pa.array((group.astype(np.int64) << 32) + bins)).append_column("offset", pa.array(offsets))

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    short = pieces.filter(F.col("length") < longest).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    full = pieces.filter(F.col("length") >= longest)
    return short.groupBy("group").applyInArrow(pack, columns).unionByName(
        full.withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}).drop("row")
    )
