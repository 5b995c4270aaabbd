"""The article of a web page, without its menus, notices, adverts, forms and comments.

A page is cut into flat blocks: stretches of text between tags that start a new
line.  Each block is described by its number of words and its link density
(the share of words inside links), by those of its neighbours, and by where it
stands: in an article element, beside one (outside it, or in a part whose tag or
class names it as something else), or on a page that does not tell.  A decision
tree, trained on the small labelled pages in ``page_samples``, tells blocks of
the article from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from stopwise.llm.page_samples import SAMPLES

#: Tags whose contents are never shown as text of the page.
UNSEEN = frozenset("script style noscript template title svg math head iframe object select textarea button canvas audio video".split())
#: Tags within a line; every other tag starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What may stand in the head of a page; any other tag ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that stand beside an article.
BESIDE = frozenset("nav aside footer form menu dialog fieldset".split())
#: Words in a class, id or role that name such a part.
BESIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo
    cookie cookies dialog disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager
    pagination popup promo promotion promoted recommended related replies reply respond search share sharing sidebar signup skip social
    sponsor sponsored subscribe subscription toolbar widget""".split()
)
#: Only outside an article, where they head the page and not the article.
HEADING_WORDS = frozenset(["header", "topbar"])
SETTINGS = frozenset(["has", "with", "no", "without"])


@dataclass
class Block:
    text: str
    words: int
    linked: int
    inside: bool
    beside: bool


@dataclass
class _Open:
    tag: str
    inside: bool
    beside: bool
    unseen: bool


def _names_beside(tag: str, attrs: dict[str, str | None], inside: bool) -> bool:
    """Whether an element's tag or names say that it is no part of the article."""
    if tag in BESIDE or (tag == "header" and not inside) or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", attrs.get("style") or "", re.I):
        return True
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''} {attrs.get('role') or ''}".split():
        parts = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()
        parts = [p for p in re.split(r"[^a-z]+", parts) if p]
        # "has-sidebar" tells of a layout, and is no sidebar.
        if parts and parts[0] not in SETTINGS and (BESIDE_WORDS.intersection((parts[0], parts[-1])) or (not inside and parts[-1] in HEADING_WORDS)):
            return True
    return False


@dataclass
class _Blocks(HTMLParser):
    """Collects the blocks of one page; unclosed and stray tags are taken as browsers take them."""

    blocks: list[Block] = field(default_factory=list)
    open: list[_Open] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    links: int = 0  # one more than the elements around the open link
    linked: int = 0

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)

    @property
    def at(self) -> _Open:
        return self.open[-1] if self.open else _Open("", False, False, False)

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append(Block(" ".join(words), len(words), min(self.linked, len(words)), self.at.inside, self.at.beside))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.links = len(self.open) + 1
        if tag in INLINE:
            return
        self.end_block()
        if self.at.tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in VOID or tag in ("p", "body", "html"):
            return
        at = self.at
        inside = at.inside or tag in ("article", "main")
        named = _names_beside(tag, dict(attrs), at.inside)
        self.open.append(_Open(tag, inside, at.beside or named, at.unseen or tag in UNSEEN))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
        if self.links > len(self.open) + 1:
            self.links = 0  # the element that held the link has ended

    def handle_data(self, data: str) -> None:
        if not self.at.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order, white space inside each turned into single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row a block: words and link density of it and its neighbours, and where it stands."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.vstack([edge, own, edge])
    article = any(b.inside and not b.beside for b in blocks)
    # 0 beside the article, 2 in its element, 1 where the page does not tell.
    place = np.array([0 if b.beside or (article and not b.inside) else 1 + b.inside for b in blocks], dtype=float)
    return np.hstack([own, around[:-2], around[2:], place[:, None]])


@dataclass
class Tree:
    """A node that asks whether a feature is above ``above``, or a leaf with an answer."""

    answer: bool
    feature: int = -1
    above: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(x), self.answer)
        high = x[:, self.feature] > self.above
        out = np.empty(len(x), dtype=bool)
        out[high], out[~high] = self.high.predict(x[high]), self.low.predict(x[~high])
        return out


def grow(x: np.ndarray, y: np.ndarray, least: int = 2, depth: int = 8) -> Tree:
    """A decision tree by Gini impurity, with at least ``least`` rows in a leaf."""
    leaf = Tree(bool(2 * y.sum() > len(y)))
    if depth == 0 or y.all() or not y.any():
        return leaf
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, -1, 0.0)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        value, good = x[order, f], np.cumsum(y[order])
        n = np.arange(1, len(y))
        left, right = good[:-1], good[-1] - good[:-1]
        impurity = left * (n - left) / n + right * (len(y) - n - right) / (len(y) - n)
        allowed = (value[1:] > value[:-1]) & (n >= least) & (len(y) - n >= least)
        if allowed.any():
            at = np.flatnonzero(allowed)[impurity[allowed].argmin()]
            best = min(best, (impurity[at], f, (value[at] + value[at + 1]) / 2))
    if best[1] < 0:
        return leaf
    high = x[:, best[1]] > best[2]
    return Tree(leaf.answer, best[1], best[2], grow(x[~high], y[~high], least, depth - 1), grow(x[high], y[high], least, depth - 1))


@lru_cache(1)
def trained_tree() -> Tree:
    """The tree for the labelled pages, in whose text blocks of the article begin with ``+``."""
    pages = [blocks_of(html) for html in SAMPLES]
    return grow(np.vstack([features(p) for p in pages]), np.array([b.text.startswith("+") for p in pages for b in p]))


def article_text(html: str | None, tree: Tree) -> str:
    """The blocks of the article joined by single spaces; an empty string for a page without one."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    return " ".join(b.text for b, kept in zip(blocks, tree.predict(features(blocks)), strict=True) if kept)


def extract_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add ``text``, the article in ``html``, to all columns of ``pages``; a column of that name is replaced.

    Pages are read whole, however long, and null ones are empty.
    """
    tree = tree or trained_tree()
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):  # few texts are held at a time
                part = batch.slice(start, 100)
                texts = pa.array([article_text(html, tree) for html in part.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "text"])

    return pages.mapInArrow(run, StructType([*pages.schema.fields, StructField("text", StringType())]))
