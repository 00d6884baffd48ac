"""Main text of web pages by a site style tree: what a site's pages share is not their content."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quotes count in an attribute's value only, and what is never closed goes on to the end of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: What a class says that an element has or lacks, not what it is.
_TRAIT = re.compile(r"(?<![\w-])(?:no|has|with|without)[-_][\w-]*")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in classes, ids and roles, that mark what is not the article.
ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice popup promo promoted related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe widget".split()
)
#: Pages with text of their own that each style is taken to have been seen on besides: the fewer
#: pages a site has, the less a repeat says.
PRIOR = 0.5
#: Parts of classes and ids with a digit mostly name one page, as in ``post-17``.
_NUMBERED = re.compile(r"[a-z]*\d\w*")
#: Least importance of what is kept on pages that mark no article.
LEAST = 0.5


@dataclass
class Block:
    """A run of text: the styles above it, its text, and whether the page marks it as article or not."""

    path: str
    text: str
    article: bool
    aside: bool


def blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order; references decoded, white space made single.

    A word in a class, id or role marks an element as not the article, unless the element contains
    the article or most of the page's text: then the word tells of a part or a trait of the page.
    """
    out: list[Block] = []
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    held: list[int] = []  # characters in each element marked by a word
    around: set[int] = set()  # of these, the ones that contain the article
    above: list[tuple[int, ...]] = []  # for each block, the ones it stands in
    opened: Counter[str] = Counter()
    text: list[str] = []

    def close() -> None:
        if words := " ".join(unescape("".join(text)).split()):
            _, path, article, aside, marked = next((x for x in reversed(stack) if x[0] in BLOCKS), stack[0])
            out.append(Block(path, words, article, aside))
            above.append(marked)
            for k in marked:
                held[k] += 0 if aside else len(words)
        text.clear()

    def leave(first: int) -> None:
        opened.subtract(x[0] for x in stack[first:])
        del stack[first:]

    at = 0
    for m in _TOKEN.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name in BLOCKS:
            close()
        elif name == "br":
            text.append(" ")
        if m[2]:
            if opened[name]:
                leave(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name))
            continue
        if name in BLOCKS and name != "hr":  # a paragraph ends where another block begins
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == "p" or stack[k][0] == name == "li":
                    leave(k)
                    break
                if stack[k][0] in BLOCKS:
                    break
        if name not in EMPTY:
            _, path, article, aside, marked = stack[-1]
            marks = " ".join(x.strip("\"'") for x in _MARKED.findall(m[4])).lower() if m[4] else ""
            if marks and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", _TRAIT.sub("", marks))):
                marked = (*marked, len(held))
                held.append(0)
            if not article and (name in ("article", "main") or marks == "main"):
                article = True
                around.update(marked)
            aside = aside or name in ASIDE or (name == "header" and not article) or bool(m[4]) and _HIDDEN.search(m[4]) is not None
            if name in BLOCKS:  # a digest, as the names of all elements above could be long
                path = blake2b(f"{path}/{name}.{_NUMBERED.sub('', marks)}".encode(), digest_size=8).hexdigest()
            stack.append((name, path, article, aside, marked))
            opened[name] += 1
    text.append(html[at:])
    close()
    most = sum(len(b.text) for b in out if not b.aside) / 2
    for b, marked in zip(out, above, strict=True):
        b.aside = b.aside or any(held[k] <= most and k not in around for k in marked)
    return out


def styles(pages: DataFrame) -> DataFrame:
    """The merged tree of each site: ``host``, ``path``, ``n`` pages and ``importance`` of each style.

    The importance is the entropy of what pages show there, as a share of the most it could be:
    near 0 where many pages of the site have the same blocks, 1 where each has its own. Presentation
    (how many blocks) and content (their text) count for what differs more. Copies of a page count
    as one, or an article with many copies would pass for what the site's pages share.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                merged: dict[str, list[str]] = {}
                for b in blocks(html):
                    merged.setdefault(b.path, []).append(b.text)
                rows += [(host, page, path, len(found), "\n".join(found)) for path, found in merged.items()]
            columns = [*zip(*rows, strict=True)] or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.string()), strict=True)], ["host", "page", "path", "count", "text"])

    shown = pages.select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(read, "host string, page long, path string, count int, text string")
    shown = shown.select("host", "page", "path", "count", F.xxhash64("text").alias("text")).distinct()
    same = shown.groupBy("host", "path", "text", "count").agg(F.count("*").alias("c"))
    looks = same.groupBy("host", "path", "count").agg(F.sum("c").alias("c"), F.sum(F.col("c") * F.log("c")).alias("texts"))
    own = looks.groupBy("host", "path").agg(F.sum("c").alias("n"), F.sum("texts").alias("texts"), F.sum(F.col("c") * F.log("c")).alias("counts"))
    entropy = lambda part: 1 - F.col(part) / F.col("n") / F.log("n")
    importance = (F.col("n") * F.greatest(entropy("texts"), entropy("counts")) + PRIOR) / (F.col("n") + PRIOR)
    return own.filter("n > 1").select("host", "path", "n", importance.alias("importance"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text``; blocks stand apart by an empty line.

    Kept are the blocks of the page's article that are not marked as something else, however many
    other pages have them too. Where no article is marked, the site's style tree decides: blocks of
    low importance go. A null page
    is empty, and an empty page gives an empty text. Pages without a url are a site of their own.
    Rows are kept as they are; other columns are left out.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = rows.withColumn("host", host)
    low = styles(rows).filter(F.col("importance") < LEAST)
    low = low.groupBy("host").agg(F.collect_list(F.struct("path", "importance")).alias("low"))

    @F.arrow_udf("string")
    def main_text(html: pa.Array, low: pa.Array) -> pa.Array:
        out = []
        for page, shared in zip(html.to_pylist(), low.to_pylist(), strict=True):
            importance = {x["path"]: x["importance"] for x in shared or ()}
            found = [b for b in blocks(page) if not b.aside]
            found = [b for b in found if b.article] or found
            out.append("\n\n".join(b.text for b in found if b.article or importance.get(b.path, 1.0) >= LEAST))
        return pa.array(out, pa.string())

    return rows.join(low, "host", "left").select("page_id", "url", main_text("html", "low").alias("text"))
