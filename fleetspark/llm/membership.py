"""Sets of 64-bit hashes as bitmaps of a bounded size that every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap grows with the set, from 128 kB to 32 MB. A set too large for it lets more hashes
#: through that are not in it, and still none that is in it goes missing.
FEWEST_BITS, MOST_BITS = 20, 28
_PAGE = 1 << 15  # bits in one bitmap of Spark's


def share_members(hashes: DataFrame) -> Broadcast:
    """Bitmap of the hashes in the only column of a written table, for ``maybe_members``."""
    (name,) = hashes.columns
    bits = min(MOST_BITS, max(FEWEST_BITS, (16 * hashes.count()).bit_length()))
    at = hashes.select((F.shiftrightunsigned(name, 64 - bits) + 1).alias("at"))
    pages = at.groupBy(F.bitmap_bucket_number("at").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")))
    held = np.zeros((1 << bits) // 8, np.uint8)
    for page, own in pages.toLocalIterator():
        held[(page - 1) * _PAGE // 8 : page * _PAGE // 8] = np.frombuffer(bytes(own), np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(held)


def maybe_members(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash in the set, and for few others."""
    at = hashes >> np.uint64(64 - (len(held) * 8).bit_length() + 1)
    return (held[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
