"""Dataset manifests, phrases and repeated spans on small made-up rows, compared with plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetspark.llm import collocations, manifest, repeated_spans

WORDS = [a + b for a in ("ka", "lo", "Mi", "rü", "te", "vo") for b in ("n", "sta", "rim", "漢", "dou")]


def sentence(rng: random.Random, n: int, words: int = 30) -> str:
    """Made-up words for the test."""
    return " ".join(rng.choice(WORDS[:words]) for _ in range(n))


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree of threes, and each leaf's siblings from the leaf up."""
    own, proofs = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for k, leaves in enumerate(own):
            first = k - k % 3
            for leaf in leaves:
                proofs[leaf] += [nodes[j] for j in range(first, min(first + 3, len(nodes))) if j != k]
        own = [sum(own[k : k + 3], []) for k in range(0, len(own), 3)]
        nodes = [sha(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 1, "a": 30, "é": 2, "b": 9}, {"big": 2300, "x": 3}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(k * 7 % 5000 if k else None, part, f"text {part} {k}") for part, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "id long, part string, text string")
    fields = [F.col("id"), F.col("part"), F.col("text")]
    claim = F.when(F.col("id") % 2 == 0, "0" * 64).otherwise(manifest.row_digest(fields))
    found = manifest.verify(docs.select("*", manifest.row_digest(fields).alias("digest"), claim.alias("claim"), F.lit(1).alias("rank"))).collect()

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for part in parts:
        own = sorted((r for r in rows if r[1] == part), key=lambda r: (r[0] is not None, r[0]))
        leaves = [sha(*map(written, r)) for r in own]
        trees[part] = (own, leaves, *plain_tree(leaves))
    root, above = plain_tree([trees[p][2] for p in parts])
    expected = []
    for part, up in zip(parts, above, strict=True):
        own, leaves, top, proofs = trees[part]
        expected += [(leaf, top, root, tuple(proof + up), r[0] is None or r[0] % 2 == 1) for r, leaf, proof in zip(own, leaves, proofs, strict=True)]
    got = [(r["leaf"], r["subroot"], r["root"], tuple(r["siblings"]), r["verified"]) for r in found]
    assert sorted(got) == sorted(expected)


def test_manifest_of_no_rows_and_of_equal_rows(spark):
    kind = "id long, part string, digest string, claim string"
    assert manifest.verify(spark.createDataFrame([], kind)).count() == 0
    found = manifest.verify(spark.createDataFrame([(1, "a", "x", "x")] * 7, kind)).collect()
    assert len(found) == 7 and all(r["verified"] and r["leaf"] == "x" for r in found)


def plain_phrases(docs, most: int, least: int, top: int):
    """All counts by plain search; a longer phrase is looked for in all lengths."""
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            for n in range(1, most + 1):
                own.update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        rows, n = [], own[()]
        frequent = [p for p, a in own.items() if len(p) > 1 and a >= least]
        for p in frequent:
            a = own[p]
            if any(len(q) > len(p) and own[q] >= a and any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1)) for q in frequent):
                continue
            score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [None, 2000])
def test_phrases_match_plain_counts(spark, shard, monkeypatch):
    rng = random.Random(5)
    docs = []
    for k in range(60):
        text = "".join(rng.choice((" ", " ", "  ", "\t", ", ", ".\n", ";")) + sentence(rng, rng.randint(1, 9), 9) for _ in range(25))
        docs.append((("en", "de", None)[k % 3], text))
    docs += [("en", None), ("en", ""), ("fr", " ,, "), ("fr", "one"), ("en", "Always The Same Five Words." * 12), ("de", docs[1][1])]
    df = spark.createDataFrame(docs, "lang string, text string").withColumns({c: F.lit("x") for c in ("a", "size", "phrase", "n")})
    if shard:  # texts are indexed in many small parts
        df = df.repartition(7)
    for top in (2000, 9):
        found = [tuple(r) for r in collocations.collocations(df, least=12, top=top).collect()]
        assert sorted(found) == plain_phrases(docs, 5, 12, top)
    assert collocations.collocations(df.limit(0)).count() == 0


def plain_spans(docs, size: int):
    first: dict[tuple, int] = {}
    split = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, (_, text) in enumerate(docs)}
    for k, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            for i in range(len(split[k]) - size + 1):
                w = tuple(split[k][i : i + size])
                first[w] = min(first.get(w, doc_id), doc_id)
    out = []
    for k, (doc_id, _) in enumerate(docs):
        words, gone = split[k], set()
        if doc_id is not None:
            for i in range(len(words) - size + 1):
                if first[tuple(words[i : i + size])] < doc_id:
                    gone |= set(range(i, i + size))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_repeated_spans_match_a_plain_search(spark):
    rng = random.Random(3)
    passages = [sentence(rng, n) for n in (12, 13, 14, 30, 60)]
    docs = []
    for k in range(150):  # passages in different surroundings, cut short, overlapping and twice in one text
        parts = [sentence(rng, rng.randint(0, 20))]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(passages).split()
            a = rng.choice((0, 0, rng.randint(0, 12)))
            parts += [" ".join(words[a : rng.choice((None, None, -3))]), sentence(rng, rng.choice((0, 1, 5)))]
        docs.append((k * 37 % 151, rng.choice((" ", "\n", " \t ")).join(parts)))
    docs += [(400 + k, docs[k][1]) for k in range(20)]  # copies
    docs += [(300 + k, sentence(rng, 40, 2)) for k in range(10)]  # two words only: many loops
    docs += [(500, None), (501, ""), (502, " \n "), (503, "one"), (None, docs[5][1]), (504, sentence(rng, 30_000) + " " + passages[4]), (505, passages[3].upper())]
    docs += [(510, passages[3]), (510, passages[3]), (510, "another text " + passages[4])]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("version", "spans", "n_words", "place")})
    found = sorted((tuple(r) for r in repeated_spans.drop_repeated_spans(df).collect()), key=str)
    assert found == plain_spans(docs, 13)
    assert repeated_spans.drop_repeated_spans(df.limit(0)).count() == 0
