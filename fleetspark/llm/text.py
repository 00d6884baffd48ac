"""Vectorised text helpers: Arrow string batches as byte arrays, word spans and word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a single longer text is a chunk of its own.
CHUNK_BYTES = 1 << 19

_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(fold_case: bool = True) -> np.ndarray:
    """A random 64-bit code per byte; with ``fold_case``, A-Z take the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``flat`` for runs of whole texts of about ``size`` bytes, in order."""
    data, offsets = flat(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the runs that begin at ``starts`` and are ``counts`` long, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class Words:
    """Finds the words of texts, given the bytes that words consist of, and hashes them."""

    def __init__(self, word_bytes: np.ndarray, fold_case: bool = True):
        self.word_bytes = word_bytes
        self.codes = byte_codes(fold_case)
        self.powers = self.inverse = np.ones(1, np.uint64)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and end byte of each word; the number of words before each text (one more at the end)."""
        inside = self.word_bytes[data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        after[edges - 1] = False
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span, the same wherever the span stands."""
        if len(self.powers) <= len(data):
            n = max(len(data) + 1, CHUNK_BYTES + 1)
            step = np.full(n, _FACTOR, np.uint64)
            back = np.full(n, pow(_FACTOR, -1, 1 << 64), np.uint64)
            step[0] = back[0] = 1
            self.powers, self.inverse = np.multiply.accumulate(step), np.multiply.accumulate(back)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def alphanumeric_words() -> Words:
    """Words of ASCII letters, digits and every character beyond ASCII."""
    kept = np.zeros(256, bool)
    kept[48:58] = kept[65:91] = kept[97:123] = kept[128:] = True
    return Words(kept)


def spaced_words() -> Words:
    """Words as whatever ASCII white space parts."""
    kept = np.ones(256, bool)
    kept[9:14] = kept[32] = False
    return Words(kept)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; fewer words than that are one run, none give none."""
    size = min(size, len(words))
    if not size:
        return words
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - size + 1 + k]
    return mix(out + np.uint64(size))
