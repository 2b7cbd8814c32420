"""Extract the main text of web pages by tag-path ratios.

All text blocks of a page that hang on the same path of tags from the root are
alike: the paragraphs of an article share one path, the entries of a link list
another. For each path the text length and the punctuation marks per block are
aggregated, smoothed over neighbouring blocks in page order, fused into one
score and compared with a threshold. The article is the ``article`` or ``main``
element around the text above the threshold, or else the innermost element that
holds all of it with its heading, and every block in it is returned, however
short. Elements that state their purpose, such as ``nav`` or a comment list,
are left out before. A name alone leaves out no element that holds an article,
nor one that holds most of the text above the threshold in its article or, on
pages without one, in the page: elements are often named after parts that they
have or lack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp "
                   "small span strike strong sub sup time tt u var".split())
#: Elements that never hold main text; a header does inside an article.
LEFT_OUT = frozenset("aside button canvas dialog footer form head iframe math menu nav noscript object option script select "
                     "style svg template textarea title".split())
#: Words of a class, id or role that mark an element as no part of the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification popup promo promotion related replies search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Those of other people's texts, which can be articles themselves and longer than the page's own.
OTHERS_NAMES = frozenset("comment comments disqus related replies".split())
#: Elements that an element of the same kind ends, up to the elements that hold them.
ENDS = {"p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"),
        "th": ("table", "tr"), "option": ("select",)}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?…、。，]")


class Block(NamedTuple):
    """A text block: the innermost element around it that isn't inline (0 for none), the number of its path, and its text."""

    element: int
    path: int
    text: str


class _Page(HTMLParser):
    """Collects the text blocks outside the elements to leave out.

    Elements are numbered in page order, and ``parent`` leads from each to the
    one around it, so that anything about ancestors is worked out in one pass.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, bool]] = []  # tag, number, path, left out
        self.opened: Counter[str] = Counter()
        self.parent = [0]
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.articles: list[int] = []  # article and main elements
        self.named: dict[int, bool] = {}  # elements to leave out by name: if others' texts
        self.headings: set[int] = set()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            around = next((x for x in reversed(self.open) if x[0] not in INLINE), ("", 0, 0, False))
            self.blocks.append(Block(around[1], around[2], text))
        self.text = []

    def _close(self, tag: str, within: tuple[str, ...] = (), only_inline: bool = False) -> None:
        """Close the innermost ``tag`` and all in it, unless an element of ``within`` or, with ``only_inline``, any other is in between."""
        for at in range(len(self.open) - 1, -1, -1) if self.opened[tag] else ():
            if self.open[at][0] == tag:
                self.opened.subtract(x[0] for x in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in within or only_inline and self.open[at][0] not in INLINE:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            self.text.append(" " if tag == "br" else "")
            return
        if tag not in INLINE:
            self.end_block()
            self._close("p", ("button", "td", "th", "table"))
            if tag in ENDS and tag != "p":
                self._close(tag, ENDS[tag])
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        _, around, path, out = self.open[-1] if self.open else ("", 0, 0, False)
        out = out or tag in LEFT_OUT or hidden or tag == "header" and not (self.opened["article"] or self.opened["main"])
        number = len(self.parent)
        if named and not out and tag not in ("html", "body", "article", "main"):
            names = LEFT_OUT_NAMES.intersection(re.findall("[a-z]+", named.lower()))
            if names and tag in INLINE:
                out = True
            elif names:
                self.named[number] = not names.isdisjoint(OTHERS_NAMES)
        if tag in ("article", "main") and not out:
            self.articles.append(number)
        elif tag in HEADINGS:
            self.headings.add(number)
        self.parent.append(around)
        if tag not in INLINE:
            path = self.paths.setdefault((path, f"{tag}.{named}"), len(self.paths) + 1)
        self.open.append((tag, number, path, out))
        self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._close(tag, only_inline=tag in INLINE)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][3]):
            self.text.append(data)

    def held(self, sizes: Iterable[tuple[int, int]]) -> list[int]:
        """For each element the sum of the sizes at it and in it, from pairs of element and size."""
        out = [0] * len(self.parent)
        for element, size in sizes:
            out[element] += size
        for element in range(len(out) - 1, 0, -1):
            out[self.parent[element]] += out[element]
        return out

    def within(self, elements: set[int]) -> list[bool]:
        """For each element whether it is one of ``elements`` or in one."""
        out = [0 in elements]
        for element in range(1, len(self.parent)):
            out.append(element in elements or out[self.parent[element]])
        return out


def _smooth(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]


def _content(blocks: list[Block], threshold: float) -> list[int]:
    """Text length of each block whose score reaches the threshold, 0 for the others."""
    paths: dict[int, list[float]] = {}
    for _, path, text in blocks:
        total = paths.setdefault(path, [0, 0, 0])
        total[0] += 1
        total[1] += len(text)
        total[2] += len(PUNCTUATION.findall(text))
    lengths = _smooth([paths[path][1] / paths[path][0] for _, path, _ in blocks])
    marks = _smooth([paths[path][2] / paths[path][0] for _, path, _ in blocks])
    scores = [a * (1 + b) for a, b in zip(lengths, marks, strict=True)]
    sizes = [len(text) for _, _, text in blocks]
    mean = sum(a * b for a, b in zip(scores, sizes, strict=True)) / sum(sizes)
    return [size if score >= threshold * mean else 0 for score, size in zip(scores, sizes, strict=True)]


def _left_out(page: _Page, content: list[int]) -> set[int]:
    """The elements that their names leave out."""
    held = page.held((block.element, size) for block, size in zip(page.blocks, content, strict=True))
    articles = page.held((article, 1) for article in page.articles)
    # The innermost article around each element, 0 for none.
    own, around = set(page.articles), [0]
    for element in range(1, len(page.parent)):
        around.append(element if element in own else around[page.parent[element]])
    out = set()
    for element, others in page.named.items():
        article = around[element]
        whole = held[article]  # without an article around, all text of the page
        if others:  # stays only if it is all that there is
            stays = (article > 0 or articles[element] == len(page.articles)) and whole > 0 and held[element] >= 0.9 * whole
        else:
            stays = articles[element] > 0 or (article > 0 or not page.articles) and held[element] > 0.5 * whole
        if not stays:
            out.add(element)
    return out


def _article(page: _Page, blocks: list[Block], content: list[int], most: float) -> int:
    """The element that holds the article; 0 for text outside all elements."""
    # A block's own element holds only that block, so what is around it counts.
    held = page.held((page.parent[block.element] or block.element, size) for block, size in zip(blocks, content, strict=True))
    whole = held[0]
    marked = [element for element in page.articles if held[element] >= most * whole]
    if marked:
        return max((element for element in marked if held[element] == whole), default=marked[0])
    article = max(element for element, size in enumerate(held) if size == whole)
    # A heading right beside the element and before it is the article's, so what holds both is the article.
    first_heading: dict[int, int] = {}
    for block in blocks:
        if block.element in page.headings:
            first_heading.setdefault(page.parent[block.element], block.element)
    parent = page.parent[article]
    while parent:
        if first_heading.get(parent, article) < article:
            article = parent
        parent = page.parent[parent]
    return article


def main_text(html: str | None, threshold: float = 0.5, most: float = 0.8) -> str:
    """The page's article as one line per block; empty if there is none.

    Blocks count as content if their score reaches ``threshold`` times the mean
    score, weighted by length. An ``article`` or ``main`` element with at least
    ``most`` of the content is the article, the innermost one if several hold
    all content. On pages without, it is the innermost element with all content
    and the heading before. Null and empty pages have no text.
    """
    page = _Page()
    html = html or ""
    if html.rfind("<") > html.rfind(">"):  # the page ends within a tag
        html = re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html)
    page.feed(html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    blocks, content = page.blocks, _content(page.blocks, threshold)
    if page.named and (out := _left_out(page, content)):
        gone = page.within(out)
        blocks = [block for block in blocks if not gone[block.element]]
        if not blocks:
            return ""
        content = _content(blocks, threshold)
    inside = page.within({_article(page, blocks, content, most)})
    return "\n".join(block.text for block in blocks if inside[block.element])


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add column ``name`` with each page's main text, in place of any such column."""
    pages = pages.drop(name) if name != html else pages
    kept = [c for c in pages.columns if c != name]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, name])

    return pages.mapInArrow(extract, StructType([*pages.select(*kept).schema, StructField(name, StringType())]))
