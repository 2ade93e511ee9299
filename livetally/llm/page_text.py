"""Main text of web pages by two passes of rules over their blocks.

The first pass decides blocks by link density, by length and share of function
words, and by the part of the page they stand in. Blocks that remain in doubt, mostly
short ones, take the label of the nearest decided block; the borders of an
article count as decided.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.quality import STOP_WORDS

MOST_LINKS = 0.5  # share of letters in links beyond which a block is a menu
LONG_BLOCK = 70
FEW_STOP_WORDS = 0.1
MANY_STOP_WORDS = 0.25

UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "iframe", "svg", "canvas", "object", "audio", "video", "datalist"}
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
ARTICLE = {"article", "main"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "embed", "area", "base", "col", "track", "param"}
# Words in class and id attributes that mark what doesn't belong to an article.
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
WHOLE_PAGE = {"html", "body", *ARTICLE}

GOOD, BAD, UNSURE = "good", "bad", "unsure"


@dataclass
class Block:
    """Text of one block, how much of it is links, and where it stands."""

    text: str
    linked: int
    aside: bool
    article: int  # number of the article around it; 0 outside of all


@dataclass
class _Part:
    tag: str
    aside: bool
    article: int
    unseen: bool = False


@dataclass
class _Blocks(HTMLParser):
    found: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts = [_Part("", False, 0)]
        self.open: dict[str, list[int]] = defaultdict(list)  # depths of the open parts of each tag
        self.borders: list[int] = []  # depths of those that a stray end tag can't reach beyond
        self.pieces: list[str] = []
        self.linked = self.links = self.articles = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.found.append(Block(text, self.linked, self.parts[-1].aside, self.parts[-1].article))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1  # links don't nest
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in BLOCKS and tag not in UNSEEN:
            return
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID or tag == "p" and not attrs:
            return
        outer = self.parts[-1]
        names = set(re.split(r"[^a-z]+", " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower()))
        aside = tag in ASIDE or tag == "header" and not outer.article or tag not in WHOLE_PAGE and bool(names & ASIDE_NAMES)
        hidden = tag in UNSEEN or any(key == "hidden" for key, _ in attrs)
        article = outer.article
        if tag in ARTICLE and not article and not outer.aside:
            self.articles += 1
            article = self.articles
        self.open[tag].append(len(self.parts))
        if tag in ARTICLE | ASIDE:
            self.borders.append(len(self.parts))
        self.parts.append(_Part(tag, outer.aside or aside, article, outer.unseen or hidden))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self.end_block()
            self.links = 0
        if self.open[tag] and (tag in WHOLE_PAGE | ASIDE or not self.borders or self.borders[-1] <= self.open[tag][-1]):
            depth = self.open[tag][-1]
            for part in reversed(self.parts[depth:]):
                self.open[part.tag].pop()
            del self.parts[depth:]
            while self.borders and self.borders[-1] >= depth:
                self.borders.pop()

    def handle_data(self, data: str) -> None:
        if not self.parts[-1].unseen:
            self.pieces.append(data)
            self.linked += self.links * len(data.strip())


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of a page that hold text, in order.

    A page that has text beside its asides but marks no article is one article, apart from them.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    if not parser.articles and sum(len(block.text) for block in parser.found if not is_aside(block)) >= LONG_BLOCK:
        for block in parser.found:
            block.article = 1
    return parser.found


def is_aside(block: Block) -> bool:
    """Whether a block is no part of an article, by its place, its links or a copyright sign."""
    return block.aside or block.linked > MOST_LINKS * len(block.text) or block.text.startswith("©")


def first_label(block: Block) -> str:
    """What a block's own features say about it."""
    if is_aside(block):
        return BAD
    if len(block.text) < LONG_BLOCK:
        return UNSURE
    words = re.findall(r"[^\W\d_]+", block.text.lower())
    density = sum(word in _STOP_WORDS for word in words) / max(1, len(words))
    if density >= MANY_STOP_WORDS:
        return GOOD
    return UNSURE if density >= FEW_STOP_WORDS or block.article else BAD


_STOP_WORDS = frozenset(STOP_WORDS)


def label(blocks: list[Block]) -> list[str]:
    """Final labels: blocks in doubt follow the nearest decided one, at equal distance a good one."""
    labels = [first_label(block) for block in blocks]
    nearest: list[list[tuple[int, str]]] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        seen, distance, article, side = BAD, 0, 0, {}
        for k in order:
            if blocks[k].article != article:  # inside an article, only its own blocks and borders count
                article = blocks[k].article
                seen, distance = (GOOD if article else BAD), 0
            distance += 1
            if labels[k] != UNSURE and not (article and blocks[k].aside):
                seen, distance = labels[k], 0
            side[k] = (distance, seen)
        nearest.append([side[k] for k in range(len(blocks))])
    return [
        own if own != UNSURE else min(before, after, key=lambda x: (x[0], x[1] != GOOD))[1]
        for own, before, after in zip(labels, *nearest, strict=True)
    ]


def main_text(html: str | None) -> str:
    """Main text of a page: its good blocks, one to a line."""
    blocks = blocks_of(html)
    return "\n".join(block.text for block, kind in zip(blocks, label(blocks), strict=True) if kind == GOOD)


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """All rows and columns of ``pages`` with the main text of html as one more column.

    Null and empty pages, and pages with next to no text beside menus and other asides, have an
    empty text. Texts are never cut. A column of that name is replaced. White space inside a block, line breaks included, becomes one blank.
    """

    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn(column, F.arrow_udf(extract, "string")(F.col("html").cast("string")))
