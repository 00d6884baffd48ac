"""Corpus operators on small hand-made rows, compared with plain Python and exact round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetspark.llm import decontamination, families, fingerprints, html_text, language, line_dedup, packing, similarity, token_files, tokens, toxicity
from fleetspark.llm.families import linked, segment_keys

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("n", "sta", "rim", "pel", "dou")]


def sentence(rng: random.Random, n: int) -> str:
    """Made-up words for the test."""
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "s", "t")) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, repeated and one very long text; repeated and null ids."""
    long = "very long words " * 40_000
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "Üß 漢字 — ½"), (6, long), (None, "no id at all"), (7, "one")]


def table(spark, rows, extra: bool = True):
    """Documents with columns that carry the names of the operators' own results."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({c: F.lit("x") for c in ("n_words", "score", "piece", "node", "component", "size", "keep")}) if extra else df


def empty(spark):
    return table(spark, []).withColumn("lang", F.lit("en"))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_passages_match_a_plain_search(spark):
    rng = random.Random(1)
    items = [("a", sentence(rng, 25)), ("b", "Short item, here"), ("c", None), ("d", "!!"), ("e", sentence(rng, 12)), ("e2", "word")]
    rows = [(i, sentence(rng, 40)) for i in range(20)]
    rows += [(20, f"x {items[0][1].upper()} y"), (21, " ".join(items[0][1].split()[3:14])), (22, "short ITEM here; " + items[4][1]), (23, "a word")]
    rows += odd_rows()[:6]
    windows = {}
    for name, text in items:
        w = words_of(text)
        for k in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name)
    expected = []
    for doc_id, text in rows:
        w, hit, names = words_of(text), set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= own
        expected.append((doc_id, len(w), len(hit), sorted(names)))
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_items(table(spark, rows), bench).collect()
    assert sorted((r["doc_id"], r["n_words"], sum(s["end"] - s["first"] for s in r["spans"]), r["items"]) for r in found) == sorted(expected)
    left = decontamination.without_items(table(spark, rows), bench)
    assert left.columns == table(spark, rows).columns
    assert left.count() == sum(not e[3] for e in expected)
    assert decontamination.find_items(empty(spark), bench).count() == 0
    assert decontamination.without_items(table(spark, rows), bench.limit(0)).count() == len(rows)


def test_passages_in_several_passes(spark, monkeypatch):
    rng = random.Random(2)
    items = [(str(k), sentence(rng, 15)) for k in range(6)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    docs = table(spark, [(1, items[0][1] + " " + items[5][1]), (2, items[3][1]), (3, "none")])
    whole = sorted(map(str, decontamination.find_items(docs, bench).collect()))
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 10)
    assert sorted(map(str, decontamination.find_items(docs, bench).collect())) == whole


def brute_components(rows, words: int, least: Fraction) -> dict:
    sets, group = {}, {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[k : k + words]) for k in range(max(len(w) - words, 0) + 1)} if w else set()
        group[doc_id] = doc_id
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j])) >= least:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


@pytest.mark.parametrize(("words", "least"), [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(1, 2))])
def test_similar_documents_match_all_pairs(spark, words, least):
    rng = random.Random(words)
    rows = []
    for size in (1, 2, 9, 10, 11, 12, 20, 21, 60, 200):
        base = sentence(rng, size).split()
        for _ in range(6):
            own = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                own[rng.randrange(len(own))] = rng.choice(WORDS)
            if rng.random() < 0.3:
                own.append("end")
            rows.append((len(rows), " ".join(own)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "One"), (1004, "one")]
    found = similarity.link_similar(table(spark, rows), words, least).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(rows, words, least)


def test_similar_documents_with_odd_rows(spark):
    found = similarity.link_similar(table(spark, odd_rows())).collect()
    assert len(found) == len(odd_rows())
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (None, None), (7, 4)}
    kept = similarity.one_of_each(table(spark, odd_rows()))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 4, 5, 6]
    assert similarity.link_similar(empty(spark)).count() == 0


@pytest.mark.parametrize("least", [Fraction(9, 10), Fraction(4, 5)])
def test_segment_keys_miss_no_similar_pair(least):
    rng = np.random.default_rng(3)
    for n in [*range(5, 60), *[80, 100, 200] * 20, 700]:
        base = rng.integers(0, 1 << 63, n).astype(np.uint64)
        for drop in range(1, max(2, n // 5 + 1)):
            other = np.unique(np.concatenate([base[drop:], rng.integers(0, 1 << 63, rng.integers(0, 3)).astype(np.uint64)]))
            common = len(np.intersect1d(base, other))
            if Fraction(common, len(base) + len(other) - common) >= least:
                assert np.intersect1d(segment_keys(np.unique(base), least), segment_keys(other, least)).size


def test_links_join_each_component_once():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 3, 4, 5], [9], [9], [7, 8])]
    found = linked(sets, Fraction(3, 5))
    assert len(found) == 3
    assert {frozenset(x) for x in found} >= {frozenset((3, 4))}


@pytest.mark.parametrize("many", [3, 50])
def test_families_are_compared_within_themselves(many, monkeypatch):
    monkeypatch.setattr(families, "MANY", many)
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 12, 8).astype(np.uint64)) for _ in range(60)]
    family, least = np.sort(rng.integers(0, 9, 60)), Fraction(3, 5)
    joined = lambda links: {frozenset(np.flatnonzero(c == k).tolist()) for c in [components_of(links, 60)] for k in set(c.tolist())}
    pairs = [(i, j) for i in range(60) for j in range(i) if family[i] == family[j] and len(np.intersect1d(sets[i], sets[j])) * 5 >= len(np.union1d(sets[i], sets[j])) * 3]
    assert joined(families.linked_within(sets, family, least)) == joined(pairs)
    for least in (Fraction(2, 5), Fraction(3, 5), Fraction(4, 5)):
        pairs = [(i, j) for i in range(60) for j in range(i) if len(np.intersect1d(sets[i], sets[j])) >= least * len(np.union1d(sets[i], sets[j]))]
        assert joined(linked(sets, least)) == joined(pairs)


@pytest.mark.parametrize("sets_at_once", [1, 600])
def test_common_elements_are_summed_up_in_portions(sets_at_once, monkeypatch):
    monkeypatch.setattr(families, "SETS_AT_ONCE", sets_at_once)
    monkeypatch.setattr(families, "COMMON_AT_ONCE", 7)
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 20, 9).astype(np.uint64)) for _ in range(30)]
    element, owner = np.concatenate(sets), np.repeat(np.arange(30), [len(s) for s in sets])
    order = np.argsort(element, kind="stable")
    pairs, common = families.common_counts(element[order], owner[order], 30)
    expected = {i * 30 + j: n for i in range(30) for j in range(i + 1, 30) if (n := len(np.intersect1d(sets[i], sets[j])))}
    assert dict(zip(pairs.tolist(), common.tolist(), strict=True)) == expected


def test_families_of_dozens_of_long_texts_take_little_memory():
    base = np.arange(14 * 2500, dtype=np.uint64).reshape(14, 2500)
    sets = [base[k // 45][k % 45 :] for k in range(14 * 45)]
    tracemalloc.start()
    found = families.linked_within(sets, np.repeat(np.arange(14), 45), Fraction(4, 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 14 * 45 * 44 // 2
    assert peak < 150e6


def test_long_texts_are_compared_in_smaller_runs():
    def batch(hubs, text):
        cells = pa.StructArray.from_arrays([pa.array([0] * len(hubs))] * 2, ["low", "high"])
        return pa.RecordBatch.from_arrays([pa.array(hubs), cells, pa.array(hubs), pa.array([text] * len(hubs))], ["hub", "cell", "node", "text"])

    def runs(text):
        hubs = [k // 3 for k in range(60)]
        found = [nodes.tolist() for _, nodes, _ in families.whole_groups(iter([batch(hubs[:31], text), batch(hubs[31:], text)]), 600)]
        assert sum(found, []) == hubs
        assert all(a[-1] != b[0] for a, b in zip(found, found[1:]))
        return [len(run) for run in found]

    assert runs("short") == [60]
    assert max(runs("long " * 200_000)) <= 9


def components_of(links, n: int) -> np.ndarray:
    group = np.arange(n)
    for a, b in links:
        group[group == group[a]] = group[b]
    return group


def test_repeated_lines(spark):
    rng = random.Random(4)
    shared, other = sentence(rng, 20), sentence(rng, 30)
    near = shared + "!"
    rows = [(2, f"{shared}\nshort\n\n{other}"), (1, f"begin\n{shared}\nshort"), (3, near), (4, None), (5, ""), (None, shared), (6, f"{other} x\nown")]
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()}
    assert left == {1: f"begin\n{shared}\nshort", 2: f"\n{other}", 3: "", 4: None, 5: "", None: shared, 6: "own"}
    full = line_dedup.drop_repeated_lines(table(spark, rows), keep_emptied=False)
    assert full.columns == table(spark, rows).columns
    assert {r["doc_id"] for r in full.collect()} == {1, 2, 4, 5, None, 6}
    assert line_dedup.drop_repeated_lines(empty(spark)).count() == 0
    assert line_dedup.drop_repeated_lines(table(spark, odd_rows())).count() == len(odd_rows())


def test_short_lines_repeat_too(spark):
    rows = [(1, "Title\n \t\n漢字\nab"), (2, "title\n \t\n漢字\nac\n\nAB"), (3, "All rights reserved.\nab"), (4, "All rights reserved.")]
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()}
    assert left == {1: rows[0][1], 2: " \t\nac\n", 3: "All rights reserved.", 4: ""}


def test_lines_with_changed_words_are_alike(spark):
    rng = random.Random(14)
    rows, alike = [], set()
    for i in range(0, 600, 2):
        line = sentence(rng, 24).split()
        edited = [*line]
        for at in rng.sample(range(24), 2):
            edited[at] = f"q{at}"
        a, b = ({x[k : k + 5] for k in range(len(x) - 4)} for x in (" ".join(line), " ".join(edited)))
        alike |= {i + 1} if len(a & b) >= 0.8 * len(a | b) else set()
        rows += [(i, " ".join(line)), (i + 1, " ".join(edited))]
    left = {r["doc_id"] for r in line_dedup.drop_repeated_lines(table(spark, rows), keep_emptied=False).collect()}
    gone = {i for i, _ in rows} - left
    assert len(alike) > 50 and gone <= alike and len(gone) >= 0.97 * len(alike)


def test_fingerprints_of_edits(spark):
    rng = random.Random(5)
    rows = [(i * 7 % 31, sentence(rng, 5 + 20 * i)) for i in range(31)] + [(40, None), (41, "é" * 9)]
    texts = {i: t or "" for i, t in rows}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1], strict=True))
    found = fingerprints.compare_edits(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r["doc_id"]]
        k = len(text) // 3
        edited = text[: len(text) - k] + texts[after[r["doc_id"]]][:k]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_next"] <= 1
        assert len(text) < 1000 or 0.5 < r["near_edited"] < 1
    assert fingerprints.compare_edits(table(spark, odd_rows())).count() == len(odd_rows())
    assert fingerprints.compare_edits(empty(spark)).count() == 0


def test_chunks_shift_with_the_text():
    text = sentence(random.Random(6), 3000).encode()
    a, b = fingerprints.chunk_weights(text), fingerprints.chunk_weights(b"something new in front " + text)
    assert fingerprints.likeness(a, b) > 0.98
    assert fingerprints.written(a) == fingerprints.written(fingerprints.chunk_weights(text))
    assert fingerprints.likeness({}, {}) == 1 and fingerprints.likeness(a, {}) == 0


def test_word_packing_round_trip():
    rng = np.random.default_rng(7)
    for values in ([], [0], [1 << 63, 5, (1 << 64) - 1, 3], rng.integers(0, 50_000, 5000), np.zeros(500, int), rng.integers(0, 1 << 62, 300), 2 ** rng.integers(0, 60, 2000)):
        values = np.array(values, np.uint64)
        assert (token_files.unpack_words(token_files.pack_words(values), len(values)) == values).all()
    assert len(token_files.pack_words(np.zeros(600, np.uint64))) == 10


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_tokenizers(name):
    texts = ["", "  lead  two\n\n x  y  é q\x1c!\x1c ", "it's 12 'LL's  a.b,C É", "日本 語 a　 b  c  ", "á É ﬁ İI ΑΣ", "<|endoftext|> a<|endoftext|>b", "plain <|endof", "text|> text", "A <|startoftext|>", "x" * 3000, " \n"]
    encoder = tokens.PieceEncoder(tokens.tokenizer_spec(None, name), most=20)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for _ in range(2):
        found = list(tokens.encoded_texts(encoder, pa.array([*texts, None]), 7))
        assert [x[:-1].tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]


def test_token_files_round_trip(spark, tmp_path):
    rows = [*odd_rows(), *((i, f"text {i} of {i * i}") for i in range(100, 140))]
    spec = tokens.tokenizer_spec(None, "word_bpe_49k.json")
    token_files.write_token_files(table(spark, rows), str(tmp_path / "ids"), spec, end_id=1)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    plain, at = Tokenizer.from_str(spec), 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda r: (r[0] or 0)), found, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, at, len(ids))
        assert bytes(r["ids"]) == np.array(ids, "<u4").tobytes()
        at += len(ids)
    token_files.write_token_files(empty(spark), str(tmp_path / "none"), spec, end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_keeps_every_token_within_capacity(spark):
    rng = random.Random(8)
    rows = [*odd_rows(), *((i, sentence(rng, rng.randint(1, 900))) for i in range(100, 160))]
    spec = tokens.tokenizer_spec(None, "byte_bpe_50k.json")
    capacity = packing.Capacity(tokens=256, documents=5)
    found = packing.pack_documents(table(spark, rows), spec, 0, capacity).collect()
    plain, sequences, lengths = Tokenizer.from_str(spec), {}, {}
    ids = {d: np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for d, t in rows}
    for r in found:
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(own.tobytes()) == r["ids_crc32"] and (r["piece"] == 0 or r["length"] == 256)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    assert lengths == {d: len(x) * sum(d == e for e, _ in rows) for d, x in ids.items()}
    for own in sequences.values():
        own.sort()
        assert len(own) <= 5 and sum(n for _, n in own) <= 256
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
    assert packing.pack_documents(empty(spark), spec, 0).count() == 0


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_best_fit_heeds_attention_cost(measure):
    lengths = np.array([60, 50, 50, 40, 30, 20, 10, 10])
    bins, _, _ = packing.best_fit(lengths, packing.Capacity(100, 10, 5000), measure)
    for b in set(bins):
        assert lengths[bins == b].sum() <= 100 and (lengths[bins == b] ** 2).sum() <= 5000


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header><nav><ul><li>Home</ul></nav>
<div class="cookie-notice">We use cookies</div>{body}<form>Mail<input></form><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    article = "<article><h1>Big &amp; new</h1><p><b>First\n  line<br>goes on<p>Second &#233;<!-- no --><div class='comments'><p>Nice!</div></article>"
    site = [(i, "http://Site.test/a", PAGE.format(body=f"<div>Story {i}</div><div class='top'>Always here</div>")) for i in range(10, 30)]
    rows = [(1, "https://one.test/x", PAGE.format(body=article)), (2, None, None), (3, "x", ""), (4, None, "plain < text"), (5, "", "<p>cut off <a href='"), *site]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("path", F.lit(2))
    found = {r["page_id"]: r["text"] for r in html_text.extract(df).collect()}
    assert found[1] == "Big & new\n\nFirst line goes on\n\nSecond é"
    assert (found[2], found[3], found[4]) == ("", "", "plain < text")
    assert all(found[i] == f"Story {i}" for i in range(10, 30))
    assert html_text.extract(df.limit(0)).count() == 0


def page_texts(spark, pages: list[str]) -> list[str]:
    """Main text of pages of one site."""
    df = spark.createDataFrame([(i, "https://site.test/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in html_text.extract(df).orderBy("page_id").collect()]


def test_article_text_stays_whatever_others_repeat(spark):
    pages = [f"<article><h2>Ingredients</h2><p>Dish {k}</p></article>" for k in range(30)]
    assert page_texts(spark, pages) == [f"Ingredients\n\nDish {k}" for k in range(30)]


def test_odd_markup_loses_no_text():
    texts = lambda html: [b.text for b in html_text.blocks(html)]
    assert texts("<p title=don't>Hello</p><p>It's here</p><p a='>' b=\"'>\" c = 'x'>End</p>") == ["Hello", "It's here", "End"]
    start = time.time()
    for part in ("<a ", "<div>", "</ ", "<b>", "<p class='x", "<script", "<b></i>", "<!--", "<div class=x>"):
        texts(part * 60_000)
    assert time.time() - start < 20  # quadratic time would take minutes


def test_copies_of_a_page_do_not_hide_its_text(spark):
    pages = [f"<p>Story {max(i, 30)}</p><div>Menu</div>" for i in range(40)]
    assert page_texts(spark, pages) == [f"Story {max(i, 30)}" for i in range(40)]



def test_words_in_the_class_of_a_wrapper_drop_no_article(spark):
    story = "<p>A story of some length</p>"
    pages = [f'<body class="post no-sidebar">{story}', f'<div class="content banner">{story}<div class="share">Share</div></div>', f'<body class="social"><div>{"Much else " * 9}</div><article>{story}</article>']
    assert [page_texts(spark, [p]) for p in pages] == [["A story of some length"]] * 3



def test_menus_of_small_sites_and_numbered_elements(spark):
    pages = [f'<div id="post-{i}"><div class="top">Always here</div><p>Story {i}</p></div>' for i in range(12)]
    assert page_texts(spark, pages[:2]) == ["Story 0", "Story 1"]
    assert page_texts(spark, pages) == [f"Story {i}" for i in range(12)]



def labelled(spark):
    """Made-up insults for the test: 'zorgle' with endings, and 'zorglemint', a harmless plant."""
    rng = random.Random(9)
    rows = [(i, f"{sentence(rng, 30)} zorgle{rng.choice(WORDS)} {sentence(rng, 9)} Z0RGLE!") for i in range(60)]
    rows += [(i, sentence(rng, 40) + " zorglemint tea" * (i % 3 == 0)) for i in range(60, 300)]
    return table(spark, rows), spark.createDataFrame([(i, int(i < 60)) for i in range(300)] + [(None, 1), (5000, None)], "doc_id long, toxic int")


def test_toxicity_learns_terms_and_exceptions(spark):
    docs, labels = labelled(spark)
    model = toxicity.learn(docs, labels)
    tests = [(1, "you zоrglevan"), (2, "zorglemint"), (3, None), (4, ""), (5, "what an IDI0T"), (6, "kan losta")]
    scores = dict(table(spark, tests).select("doc_id", toxicity.scorer(model)("text")).collect())
    assert {i for i, s in scores.items() if s >= 0.5} == {1, 5}
    assert {r["doc_id"] for r in toxicity.without_toxic(table(spark, tests), model).collect()} == {2, 3, 4, 6}
    bare = toxicity.learn(empty(spark), labels.limit(0))
    assert table(spark, odd_rows()).filter(toxicity.scorer(bare)("text") < 0.5).count() == len(odd_rows())


#: Common words of three languages, for made-up sentences.
SPEECH = {"en": "the and with house water that from over night", "de": "der und nicht haus wasser durch schon über nacht", "fr": "le et avec maison eau dans très nuit être"}


def test_languages_of_switched_text(spark):
    rng = random.Random(10)
    say = lambda name, n: " ".join(rng.choice(SPEECH[name].split()) for _ in range(n))
    rows = [(i, say(name, 40), name) for i, name in enumerate(["en", "de", "fr"] * 40)]
    docs = spark.createDataFrame([*rows, (900, "text", None), (901, None, "en")], "doc_id long, text string, lang string")
    model = language.learn(docs)
    tests = [(1, say("de", 30)), (2, say("fr", 20) + " " + say("en", 50)), (3, None), (4, "12 — !"), (5, "nicht"), (6, "")]
    found = {r[0]: r[1] for r in table(spark, tests).select("doc_id", language.predictor(model)("text").alias("r")).collect()}
    assert [found[i]["lang"] for i in range(1, 7)] == ["de", "en", "und", "und", "de", "und"]
    assert 0.6 < found[2]["score"] < 0.85  # about the share of the longer part
    assert language.learn(empty(spark).filter("false")).languages == ()


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(11)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    total, own, pairs = 0.0, np.zeros((4, 3)), np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3, 3):
        p = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += p
        for t, y in enumerate(path):
            own[t, y] += p
        for a, b in zip(path, path[1:], strict=False):
            pairs[a, b] += p
    found, moved = language.posteriors(scores, moves)
    assert np.allclose(found[0], own / total) and np.allclose(moved, pairs / total)


def plain_model(texts: list[list[str]]) -> tuple[dict, dict]:
    """Interpolated modified Kneser-Ney estimates by the textbook: probabilities, and what contexts leave."""
    levels = {3: Counter(tuple(p[k : k + 3]) for t in texts for p in [["<", "<", *t, ">"]] for k in range(len(t) + 1))}
    for n in (2, 1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    p, left = {}, {}
    for n in (1, 2, 3):
        n1, n2, n3, n4 = (sum(c == k for c in levels[n].values()) + 1 for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cuts = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        total, cut = Counter(), Counter()
        for g, c in levels[n].items():
            total[g[:-1]] += c
            cut[g[:-1]] += cuts[min(c, 3) - 1]
        left |= {c: cut[c] / total[c] for c in total}
        below = lambda g: p[g[1:]] if len(g) > 1 else 1 / (len(levels[1]) + 1)
        p |= {g: (c - cuts[min(c, 3) - 1]) / total[g[:-1]] + left[g[:-1]] * below(g) for g, c in levels[n].items()}
    p[("?",)] = left[()] / (len(levels[1]) + 1)
    return p, left
