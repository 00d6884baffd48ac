"""Token ids of texts by a public tokenizer file, each distinct piece of text encoded once."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetspark.llm.text import chunks, ragged


def tokenizer_spec(folder: str | None, name: str) -> str:
    """The text of a tokenizer file; ``folder`` is ``TOKENIZER_DIR`` where none is given.

    Read where the job is started and sent to the tasks, which may not see that folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in kept]
    return [chr(b) if b in kept else chr(256 + moved.index(b)) for b in range(256)]


class PieceEncoder:
    """Encodes whole texts exactly as the tokenizer does, through a bounded store of pieces.

    A piece begins at white space after a word and where an ASCII letter is followed by some
    other ASCII character. No token of the supported tokenizers spans such a place, so the ids
    of a text are those of its pieces in order. ``most`` bounds the pieces remembered.
    """

    def __init__(self, spec: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self.added = [x["content"].encode() for x in parts["added_tokens"]]
        # A tokenizer of lower-cased words drops white space; the others keep it before the word.
        self.words_only = "Lowercase" in json.dumps(parts["normalizer"])
        self.same = np.arange(256, dtype=np.uint8)
        if self.words_only:
            self.same[65:91] += 32
            self.same[9:14] = 32
        self.letters = byte_letters()
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.at = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        """Plain words go straight to the vocabulary's merges, all else through every step."""
        found: list[list[int] | None] = []
        other = []
        for p in pieces:
            word = p[1:] if p[:1] == " " else p
            if word.isalpha() and word.isascii():
                found.append([t.id for t in self.tokenizer.model.tokenize(word if self.words_only or word is p else self.letters[32] + word)])
            elif word.isalpha() and max(word) < "\u0100" and (word.islower() or not self.words_only):
                written = "".join([self.letters[b] for b in (word if self.words_only else p).encode()])
                found.append([t.id for t in self.tokenizer.model.tokenize(written)])
            else:
                found.append(None)
                other.append(p)
        rest = iter(self.tokenizer.encode_batch_fast(other, add_special_tokens=False))
        return [next(rest).ids if x is None else x for x in found]

    def _learn(self, pieces: list[str]) -> None:
        found = self._ids(pieces)
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum([len(x) for x in found])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids before each text (one more at the end)."""
        data = self.same[data]
        starts = piece_starts(data, offsets)
        bounds = np.append(starts, len(data)).astype(np.int64)
        coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > self.most:
            self._forget()
        own = list(map(self.known.get, pieces))
        if new := [p for p, k in zip(pieces, own, strict=True) if k is None]:
            self._learn(new)
            own = list(map(self.known.get, pieces))
        own = np.array(own, np.int64)[coded.indices.to_numpy()]
        counts = self.at[own + 1] - self.at[own]
        before = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ragged(self.at[own], counts)], before[np.searchsorted(starts, offsets)]


    def whole(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[int]]:
        """The ids of the texts that contain an added token, such as an end mark: no piece may cut it."""
        raw, found = data.tobytes(), {}
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                k = int(np.searchsorted(offsets, at, "right")) - 1
                if at + len(token) <= offsets[k + 1] and k not in found:
                    found[k] = self.tokenizer.encode(raw[offsets[k] : offsets[k + 1]].decode(), add_special_tokens=False).ids
                at = raw.find(token, offsets[k + 1] if k in found else at + 1)
        return found


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the pieces.

    After a character of three bytes or a no-break space the piece goes on, since that may be
    white space too; the ids are the same, only the piece is longer.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    kind = np.zeros(256, np.uint8)  # 1: white space, 2: ASCII letter, 4: beyond ASCII
    kind[9:14] = kind[32] = 1
    kind[65:91] = kind[97:123] = 2
    kind[128:] = 4
    kinds = kind[data]
    start = np.zeros(len(data), bool)
    start[1:] = ((kinds[1:] == 1) & (kinds[:-1] != 1)) | ((kinds[:-1] == 2) & (kinds[1:] < 2))
    wide = np.flatnonzero((data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))) + 2
    wider = np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3
    start[wide[wide < len(data)]] = start[wider[wider < len(data)]] = False
    start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(start)


def encoded_texts(encoder: PieceEncoder, texts: pa.Array, end_id: int):
    """The ids of each text in order, with ``end_id`` after them."""
    for data, offsets in chunks(texts, 2 << 20):
        ids, before = encoder.encode(data, offsets)
        whole = encoder.whole(data, offsets)
        for k, (a, b) in enumerate(zip(before[:-1].tolist(), before[1:].tolist(), strict=True)):
            found = whole.get(k, ids[a:b])
            own = np.empty(len(found) + 1, "<u4")
            own[:-1] = found
            own[-1] = end_id
            yield own
