"""Toxicity by a weighted lexicon, matched in folded text with an Aho-Corasick automaton."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.text import chunks

#: Letters of other scripts that look like Latin ones, and the Latin ones.
HOMOGLYPHS = str.maketrans("аеорсухікмтвнзαοειρνκτυυ", "aeopcyxikmtbh3aoeipvktuu")
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Insults known without any labels.
SEEDS = ("idiot", "moron", "scum", "stupid", "imbecile", "dumbass", "trottel", "arschloch", "connard", "imbécile", "gilipollas", "pendejo")
SEED_WEIGHT = 4.0
#: Characters of a word's beginning that may be a term of the lexicon.
STEMS = (4, 5, 6, 7)
#: Labelled documents of each class that the lexicon and the curve are fitted on at most.
SAMPLE = 5000

_ASCII = bytes(
    ord(SUBSTITUTES.get(c := chr(b), c.lower() if c.isalpha() else " ")) if b < 128 else b for b in range(256)
)


def fold(data: np.ndarray) -> str:
    """Text as lower-case words with single look, every other ASCII character a space."""
    text = data.tobytes().translate(_ASCII).decode("utf-8", "replace").lower()
    return text.translate(HOMOGLYPHS) if len(data) and data.max() >= 0xCD else text


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their weights (0 for exceptions), and the curve from matches to a score."""

    terms: dict[str, float]
    curve: tuple[float, ...]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(" " + term, weight)
        found.make_automaton()
        return found


def features(automaton: ahocorasick.Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text: 1, the weight of all matches, and that weight over the text's length."""
    out = np.zeros((len(offsets) - 1, 3))
    out[:, 0] = 1
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        # The longest term at a place counts, so a longer exception takes a match back.
        weight = sum(w for _, w in automaton.iter_long(" " + fold(data[a:b])))
        out[i, 1:] = np.log1p(weight), 100 * weight / (100 + b - a)
    return out


def scorer(model: ToxicityModel) -> Callable:
    """A UDF from whole texts (null: empty) to scores from 0 to 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = model.automaton()
        for texts in batches:
            found = [features(automaton, data, offsets) @ np.array(model.curve) for data, offsets in chunks(texts)]
            yield pa.array(1 / (1 + np.exp(-np.concatenate([*found, np.zeros(0)]))))

    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, text_col: str = "text", most: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of up to ``most`` documents of each label, chosen by a hash of the id."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1)).dropna().dropDuplicates(["doc_id"])
    taken = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    chosen = F.broadcast(taken[0].unionByName(taken[1]))  # at most 2 * most rows of two numbers
    return docs.select("doc_id", F.col(text_col).alias("text")).join(chosen, "doc_id").select("text", "toxic")


def term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word and word beginning stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            toxic = iter(batch.column(1).to_pylist())
            for data, offsets in chunks(batch.column(0)):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    words = {w for w in fold(data[a:b]).split() if len(w) >= STEMS[0]}
                    seen[next(toxic)].update(words | {w[:n] for w in words for n in STEMS if len(w) > n})
        terms = [*(seen[0].keys() | seen[1].keys())]
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "toxic": pa.array([seen[1][t] for t in terms], pa.int64()), "other": pa.array([seen[0][t] for t in terms], pa.int64())})

    found = sample.mapInArrow(count, "term string, toxic long, other long")
    return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> ToxicityModel:
    """Fit lexicon and curve on labelled documents; without toxic ones only ``SEEDS`` count.

    A term stands in at least 5 toxic texts and 20 times as often in them as in others. Its
    weight is the logarithm of that ratio. Words that begin with a term but stand mostly in
    other texts are exceptions.
    """
    sample = labelled_sample(docs, labels, text_col).cache()
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, other = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    ratio = (F.col("toxic") + 0.5) / toxic / ((F.col("other") + 0.5) / other)
    counts = term_counts(sample).withColumn("weight", F.log(ratio))
    terms = {s: SEED_WEIGHT for s in SEEDS}
    leading = counts.filter((F.col("toxic") >= 5) & (ratio >= 20)).select("term", "weight").orderBy(F.length("term"), "term").collect()
    for term, weight in leading:
        if not any(term[:n] in terms for n in range(STEMS[0], len(term))):
            terms[term] = weight
    stems = sorted({t[:n] for t in terms for n in STEMS if len(t) == n} | set(terms))
    starts = F.array(*[F.substring("term", 1, n) for n in sorted({len(t) for t in stems})])
    exceptions = counts.filter((F.col("other") >= 3) & (ratio <= 1) & F.arrays_overlap(starts, F.lit(stems)))
    terms |= {t: 0.0 for (t,) in exceptions.select("term").collect() if t not in terms}

    automaton = ToxicityModel(terms, ()).automaton
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = automaton()
        for batch in batches:
            for data, offsets in chunks(batch.column(0)):
                found = features(built, data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[:, k])) for k in (1, 2)], ["total", "share"])

    rows = [(k, *r) for k in (0, 1) for r in sample.filter(F.col("toxic") == k).select("text").mapInArrow(measure, "total double, share double").collect()]
    sample.unpersist()
    return ToxicityModel(terms, fitted_curve(np.array(rows, float).reshape(-1, 3)))


def fitted_curve(rows: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the first column on the others, drawn to a default curve."""
    start = np.array([-4.0, 2.0, 0.0])
    x, y = np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0]

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - y @ (x @ w) + 0.5 * ((w - start) ** 2).sum())

    w = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + w - start
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), gradient)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w - step
    return tuple(w.tolist())


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.filter(scorer(model)(F.col(text_col)) < threshold)
