"""Language of each word by a linear-chain conditional random field, and of each text by its words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.text import Words, chunks, flat, mix

#: Labelled documents a language that the field is fitted on, about.
DOCUMENTS = 200
#: Words in a chain; a longer text is several chains.
CHAIN = 64
#: Bits of the table of feature weights.
TABLE_BITS = 18
UNKNOWN = "und"


def letter_words() -> Words:
    """Words of ASCII letters and every character beyond ASCII."""
    kept = np.zeros(256, bool)
    kept[65:91] = kept[97:123] = kept[128:] = True
    return Words(kept)


def word_features(finder: Words, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of each word as places in the weight table, and the word of each feature.

    Features are the word itself (the lexicon), its first and last one to three bytes, and every
    three bytes within it.
    """
    n = len(starts)
    word = np.arange(n)
    inner = np.maximum(ends - starts - 2, 0)
    owner = np.repeat(word, inner)
    first = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner)
    spans = [(0, word, starts, ends), (1, owner, first, first + 3)]
    for k in (1, 2, 3):
        spans += [(2 * k, word, starts, np.minimum(starts + k, ends)), (2 * k + 1, word, np.maximum(ends - k, starts), ends)]
    kinds = np.concatenate([np.full(len(w), kind, np.uint64) for kind, w, _, _ in spans])
    hashes = finder.hashes(data, np.concatenate([a for _, _, a, _ in spans]), np.concatenate([b for _, _, _, b in spans]))
    owners = np.concatenate([w for _, w, _, _ in spans])
    return (mix(hashes + kinds) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), owners


def posteriors(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` has the exponent of each label for each chain and place, ``moves`` that of each
    pair of labels in a row. Returns each label's probability, and the expected number of moves.
    """
    here = np.exp(scores - scores.max(2, keepdims=True))
    step = np.exp(moves)
    forward, backward = np.empty_like(here), np.ones_like(here)
    forward[:, 0] = here[:, 0] / here[:, 0].sum(1, keepdims=True)
    for t in range(1, here.shape[1]):
        x = (forward[:, t - 1] @ step) * here[:, t]
        forward[:, t] = x / x.sum(1, keepdims=True)
    moved = np.zeros_like(step)
    for t in range(here.shape[1] - 2, -1, -1):
        after = here[:, t + 1] * backward[:, t + 1]
        x = after @ step.T
        backward[:, t] = x / x.sum(1, keepdims=True)
        total = ((forward[:, t] @ step) * after).sum(1, keepdims=True)
        moved += step * (forward[:, t].T @ (after / total))
    found = forward * backward
    return found / found.sum(2, keepdims=True), moved


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weight of each feature for each of them, and the weight of each transition."""

    languages: tuple[str, ...]
    weights: np.ndarray
    moves: np.ndarray


def fit(words: list[tuple[str, list[str]]], rounds: int = 60, seed: int = 7) -> LanguageModel:
    """Learn the field from texts of known language, given as lists of words.

    Runs of 4 to 40 words of different texts are put in a row, so that the transitions are those
    of text that switches between languages. Weights follow the gradient of the likelihood with
    steps that shrink with the gradients seen (AdaGrad).
    """
    languages = tuple(sorted({name for name, own in words if own}))
    k = len(languages)
    weights, moves = np.zeros((1 << TABLE_BITS, max(k, 1))), np.zeros((max(k, 1), max(k, 1)))
    if k < 2:
        return LanguageModel(languages, weights, moves)
    known = {w: i for i, w in enumerate(sorted({w for _, own in words for w in own}))}
    data, offsets = flat(pa.array(known, pa.string()))
    features, owners = word_features(letter_words(), data, offsets[:-1], offsets[1:])
    rng = np.random.default_rng(seed)
    runs = []
    for name, own in words:
        codes, at = [known[w] for w in own], 0
        while at < len(codes):
            n = int(rng.integers(4, 41))
            runs.append((codes[at : at + n], languages.index(name)))
            at += n
    row = np.array([(w, y) for i in rng.permutation(len(runs)) for w in runs[i][0] for y in (runs[i][1],)])
    row = row[: max(len(row) // CHAIN, 1) * CHAIN] if len(row) >= CHAIN else np.resize(row, (CHAIN, 2))
    chains, truth = row[:, 0].reshape(-1, CHAIN), row[:, 1].reshape(-1, CHAIN)
    rare = 1 / np.bincount(truth.ravel(), minlength=k).clip(1)
    seen, seen_moves = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    for _ in range(rounds):
        own = rng.choice(len(chains), min(len(chains), 1000), replace=False)
        x, y = chains[own], truth[own]
        scores = np.stack([np.bincount(owners, weights[features, j], len(known)) for j in range(k)], 1)
        found, moved = posteriors(scores[x], moves)
        wrong = np.eye(k)[y] - found
        pairs = np.zeros_like(moves)
        np.add.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        by_word = np.stack([np.bincount(x.ravel(), (wrong[..., j] * (rare[y] / rare.mean())).ravel(), len(known)) for j in range(k)], 1)
        gradient = np.stack([np.bincount(features, by_word[owners, j], len(weights)) for j in range(k)], 1) / len(own) - 1e-4 * weights
        seen += gradient**2
        weights += 0.3 * gradient / np.sqrt(seen)
        gradient = (pairs - moved) / len(own) - 1e-4 * moves
        seen_moves += gradient**2
        moves += 0.3 * gradient / np.sqrt(seen_moves)
    return LanguageModel(languages, weights.astype(np.float32), moves.astype(np.float32))


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the field on a sample of labelled documents, ``DOCUMENTS`` or so of each language.

    The sample is chosen by a hash of the id and used with its whole texts. Rows without a language
    or text are left out.
    """
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return fit([])
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, DOCUMENTS / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)

    @F.arrow_udf("array<string>")
    def text_words(texts: pa.Array) -> pa.Array:
        finder, out = letter_words(), []
        for data, offsets in chunks(texts):
            starts, ends, before = finder.spans(data, offsets)
            for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
                out.append([data[starts[i] : ends[i]].tobytes().decode() for i in range(a, b)])
        return pa.array(out, pa.list_(pa.string()))

    sample = known.filter(place < share[F.col("lang")]).select("doc_id", "lang", text_words("text").alias("words"))
    rows = sample.limit(2 * DOCUMENTS * len(sizes)).collect()
    return fit([(r["lang"], r["words"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["words"]))])


def text_languages(model: LanguageModel, finder: Words, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the share of its letters that each language has, by its words' probabilities."""
    starts, ends, before = finder.spans(data, offsets)
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    if not len(starts) or not len(model.languages):
        return out
    _, first, same = np.unique(finder.hashes(data, starts, ends), return_index=True, return_inverse=True)
    features, owners = word_features(finder, data, starts[first], ends[first])
    scores = np.stack([np.bincount(owners, model.weights[features, j], len(first)) for j in range(out.shape[1])], 1).astype(np.float32)
    counts = np.diff(before)
    chains = -(-counts // CHAIN)  # a text's last chain is filled up with words that say nothing
    word_text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(starts)) - before[word_text]
    at = (np.cumsum(chains) - chains)[word_text] * CHAIN + within
    padded = np.zeros((int(chains.sum()) * CHAIN, out.shape[1]), np.float32)
    padded[at] = scores[same]
    found, _ = posteriors(padded.reshape(-1, CHAIN, out.shape[1]), model.moves)
    found = found.reshape(padded.shape)[at]
    for j in range(out.shape[1]):
        out[:, j] = np.bincount(word_text, found[:, j] * (ends - starts), len(out))
    return out / out.sum(1, keepdims=True).clip(1e-9)


def predictor(model: LanguageModel) -> Callable:
    """A UDF from whole texts to ``lang`` and ``score`` (0 to 1), ``und`` and 0 without a letter."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = letter_words()
        for texts in batches:
            names, scores = [], []
            for data, offsets in chunks(texts):
                shares = text_languages(model, finder, data, offsets)
                plain = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
                letters = plain[offsets[1:]] > plain[offsets[:-1]]
                for i in np.flatnonzero(~letters & (offsets[1:] > offsets[:-1])).tolist():
                    letters[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode())
                known = letters & (shares.sum(1) > 0)
                best = shares.argmax(1) if shares.shape[1] else np.zeros(len(shares), int)
                names += [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)]
                scores.append(np.where(known, shares.max(1, initial=0), 0.0))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]).clip(0, 1))], ["lang", "score"])

    return predict
