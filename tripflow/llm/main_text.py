"""Takes the main text out of web pages, leaving menus, notices, adverts and
comments behind.

A page is cut into blocks, and two passes of rules tell its text from the
rest. The first judges blocks alone, by their length, their share of stop
words and their share of link text, and by what the markup says of them. Short
blocks, on which these say little, then follow the nearest judged block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import read

# Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a and are as at be by for from in is it not of on or that the this to was were with you
auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
au dans de du elle en est et il la le les ne pas pour que qui sur un une
con del el las los no para por se su y
""".split())
# Elements that start and end a block of text; all others run inside a line.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol optgroup option p pre search section
select summary table tbody td template tfoot th thead tr ul
""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without content, which are never closed.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup and no text to read.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements and roles that never hold main text, and those that hold all of it.
ASIDE = frozenset("aside button dialog footer form menu nav noscript search select svg template".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
MAIN = frozenset("article main".split())
# Words in class names and identifiers of elements beside the main text.
ASIDE_NAMES = frozenset("""
ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login menu modal nav navbar
navigation newsletter notice notification pagination popup promo promotion related share sharing sidebar signup social sponsor
sponsored subscribe toolbar
""".split())
# ... unless they only say what a page has: "with-sidebar"
NOT_NAMES = frozenset("has no with without".split())

LONG = 70
MIN_STOP_WORDS = 0.1
MAX_LINKED = 0.5

MARKUP = re.compile(r"""<(?:!--(?P<comment>)|(?P<end>/)?(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+)|[^>])*+)>?|[!?/][^>]*+>?)""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++)))?""")
COMMENT_END = re.compile("--!?>")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between two block boundaries, and where it stands."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    beside: bool = False
    main: bool = False
    heading: bool = False
    listed: bool = False
    text: str = ""


def stands_beside(name: str, attributes: str, in_main: bool) -> bool:
    """Whether the markup of an element says that it is no main text."""
    if name in ASIDE or name == "header" and not in_main:
        return True
    if not attributes or name in ("html", "body"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "role" and value.lower() in ASIDE_ROLES or key == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if key in ("class", "id"):
            for part in value.split():
                said = {word.lower() for word in NAME_PARTS.findall(part)}
                if said & ASIDE_NAMES and not said & NOT_NAMES:
                    return True
    return False


class PageReader:
    """Walks through a page's markup and collects its blocks of text.

    Markup may be broken: elements left open end with the element around them,
    and end tags without a start are only boundaries.
    """

    def __init__(self):
        self.blocks: list[Block] = [Block()]
        # open elements as (name, whether beside the text); how many have each name
        self.stack: list[tuple[str, bool]] = []
        self.open: Counter[str] = Counter()
        self.beside = self.headings = 0

    def boundary(self) -> None:
        if self.blocks[-1].parts or self.blocks[-1].beside:
            self.blocks.append(Block())

    def text(self, raw: str) -> None:
        block, text = self.blocks[-1], unescape(raw) if "&" in raw else raw
        if self.beside:
            block.beside |= not text.isspace()
            return
        block.parts.append(text)
        if self.open["a"]:
            block.linked += len("".join(text.split()))
        block.main |= self.open["article"] + self.open["main"] > 0
        block.listed |= self.open["li"] > 0
        block.heading |= self.headings > 0

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            if self.open["p"]:
                self.end("p")
            self.boundary()
        elif name == "br":
            self.blocks[-1].parts.append(" ")
        elif name == "a" and self.open["a"]:
            self.end("a")
        if name not in EMPTY:
            beside = stands_beside(name, attributes, self.open["article"] + self.open["main"] > 0)
            self.stack.append((name, beside))
            self.open[name] += 1
            self.beside += beside
            self.headings += name in HEADINGS

    def end(self, name: str) -> None:
        if name in BLOCKS:
            self.boundary()
        while self.open[name]:
            last, beside = self.stack.pop()
            self.open[last] -= 1
            self.beside -= beside
            self.headings -= last in HEADINGS
            if last == name:
                break

    def read(self, html: str) -> list[Block]:
        place = 0
        while found := MARKUP.search(html, place):
            if found.start() > place:
                self.text(html[place : found.start()])
            place, name = found.end(), (found["name"] or "").lower()
            if found["comment"] is not None:
                # "<!-->" is a whole comment
                close = COMMENT_END.search(html, place - 2)
                place = close.end() if close else len(html)
            elif found["end"]:
                self.end(name)
            elif name in RAW:
                close = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(html, place)
                place = close.end() if close else len(html)
            elif name:
                self.start(name, found["attributes"])
        self.text(html[place:])
        for block in self.blocks:
            block.text = " ".join("".join(block.parts).split())
        return [block for block in self.blocks if block.text or block.beside]


def judge(block: Block, min_stop_words: float) -> bool | None:
    """First pass: whether a block is main text, or None if that is open."""
    if not block.text:
        return False
    if block.linked > MAX_LINKED * len(block.text.replace(" ", "")) and not block.heading and (block.listed or not block.main):
        return False
    if len(block.text) < LONG:
        return None
    words = WORDS.findall(block.text.lower())
    if sum(map(STOP_WORDS.__contains__, words)) >= min_stop_words * max(len(words), 1):
        return True
    return None if block.main else False


def follow_neighbours(labels: list[bool | None]) -> np.ndarray:
    """Second pass: open blocks take the label of the nearest judged one, the
    better of two equally near ones. With none judged as text, all are."""
    decided = np.array([i for i, label in enumerate(labels) if label is not None], np.int64)
    values = np.array([labels[i] for i in decided], bool)
    if not values.any():
        return np.array([label is not False for label in labels], bool)
    place = np.arange(len(labels))
    after = np.searchsorted(decided, place)
    before, after = np.maximum(after - 1, 0), np.minimum(after, len(decided) - 1)
    gap_before, gap_after = abs(place - decided[before]), abs(decided[after] - place)
    return np.where(gap_before == gap_after, values[before] | values[after], np.where(gap_before < gap_after, values[before], values[after]))


def main_blocks(html: str | None) -> list[str]:
    """Blocks of a page's main text, in page order.

    Where the markup names the article, blocks outside it are left behind,
    and lists of links in it don't speak for the blocks around them. A page without
    any known stop word, such as one in another language, is judged by the
    other rules.
    """
    blocks = PageReader().read(html or "")
    marked = any(block.main and block.text for block in blocks)
    if marked:
        blocks = [block for block in blocks if block.main]
    labels = [judge(block, MIN_STOP_WORDS) for block in blocks]
    if True not in labels:
        labels = [judge(block, 0) for block in blocks]
    if marked:
        blocks, labels = [b for b, label in zip(blocks, labels) if label is not False], [label for label in labels if label is not False]
    return [block.text for block, keep in zip(blocks, follow_neighbours(labels)) if keep]


def main_text(html: Column | str) -> Column:
    """Main text of a page: its blocks joined by newlines, with character
    references decoded and white space inside a block as one space. Null and
    empty pages, and those without text, give the empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(["\n".join(main_blocks(html)) for html in pages], dtype=object)

    return extract.asNondeterministic()(html)  # so that its length doesn't repeat the work


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``) and its length
    in code points. Repeated rows stay; other columns are ignored."""
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read(spark, folder, "pages"))
