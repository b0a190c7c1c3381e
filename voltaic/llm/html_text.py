"""The main text of web pages, found by tag-path ratios.

Text that belongs together stands under the same path of tags: an article's
paragraphs share one, a menu's entries another. For each path of a page the
extractor adds up text and punctuation, and divides both by the number of
blocks there. The two ratios are smoothed over neighbouring blocks, multiplied,
and compared with the page's best path.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltaic.llm.texts import map_slices

#: Elements whose text is never part of an article.
OUTSIDE = frozenset(
    "head title script style template noscript iframe object svg canvas nav footer aside form button select "
    "textarea dialog menu".split()
)
#: Words of class names, ids and roles that say the same.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar complementary widget footer contentinfo cookie cookies consent notice notices "
    "popup modal dialog comment comments replies disqus share sharing social related recommended newsletter "
    "subscribe login search".split()
)
#: A page's header is left out, an article's own is part of it.
HEADERS = frozenset("header masthead".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the same group, whose end tag may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: No end tag is assumed beyond these.
SCOPES = frozenset("table ul ol dl div section article main body blockquote".split())

PUNCTUATION = re.compile(r"[.,;:!?…¿¡、。，！？]")
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
WORD = re.compile(r"[a-z]+")
#: Weights of a block and its neighbours on both sides.
SMOOTHING = np.array([0.1, 0.2, 0.4, 0.2, 0.1])
#: Share of the best path's score that makes a path part of the article.
LEAST_SHARE = 0.2


class Blocks(HTMLParser):
    """Splits a page into blocks of text, each with its path of tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.count: Counter[str] = Counter()
        # For each open element: number of its path of block elements, and whether it is outside the article or inside one.
        self.state: list[tuple[int, bool, bool]] = [(0, False, False)]
        self.paths: dict[tuple[int, str], int] = {}
        self.parent = [0]
        self.name = [""]
        self.blocks: list[tuple[int, bool, str]] = []
        self.has_article = False
        self.text: list[str] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                path, _, inside = self.state[-1]
                self.blocks.append((path, inside, text))
            self.text = []

    def pop_to(self, tags: set[str], scopes: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``tags``, and all within it."""
        if not any(self.count[t] for t in tags):
            return
        for depth in range(len(self.tags) - 1, -1, -1):
            if self.tags[depth] in tags:
                if any(t not in INLINE for t in self.tags[depth:]):
                    self.end_block()
                self.count.subtract(self.tags[depth:])
                del self.tags[depth:], self.state[depth + 1 :]
                return
            if self.tags[depth] in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE and tag in VOID:
            return
        if tag not in INLINE:
            self.pop_to({"p"}, SCOPES)
            if tag in ENDS:
                self.pop_to(ENDS[tag], SCOPES)
            self.end_block()
        if tag in VOID:
            return
        path, outside, inside = self.state[-1]
        given = dict(attrs)
        names = (given.get("class") or "").lower()
        if not outside and tag not in ("html", "body"):
            words = set(WORD.findall(f"{names} {given.get('id') or ''} {given.get('role') or ''}".lower()))
            if tag in ARTICLE:
                outside = not {"comment", "comments"}.isdisjoint(names.split())
            else:
                outside = tag in OUTSIDE or "hidden" in given or not OUTSIDE_WORDS.isdisjoint(words)
                outside |= not inside and (tag in HEADERS or not HEADERS.isdisjoint(words))
        if tag not in INLINE:
            key = (path, f"{tag}.{names}")
            if key not in self.paths:
                self.paths[key] = len(self.parent)
                self.parent.append(path)
                self.name.append(tag)
            path = self.paths[key]
        self.has_article |= tag in ARTICLE and not outside
        self.tags.append(tag)
        self.count[tag] += 1
        self.state.append((path, outside, inside or tag in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        self.pop_to({tag})

    def handle_data(self, data: str) -> None:
        if not self.state[-1][1]:
            self.text.append(data)


def main_text(html: str | None) -> str:
    """The blocks of a page's article, one to a line; empty if there are none."""
    page = Blocks()
    page.feed(UNFINISHED_TAG.sub("", html or ""))
    page.close()
    page.end_block()
    blocks = [b for b in page.blocks if b[1]] if page.has_article else page.blocks
    if not blocks:
        return ""
    path = np.array([b[0] for b in blocks])
    number = np.bincount(path)
    score = np.ones(len(number))
    for measure in (lambda text: len(text), lambda text: 1 + len(PUNCTUATION.findall(text))):
        ratio = np.bincount(path, [measure(b[2]) for b in blocks]) / np.maximum(number, 1)
        near = np.convolve(ratio[path], SMOOTHING)[2:-2] / np.convolve(np.ones(len(path)), SMOOTHING)[2:-2]
        score *= np.bincount(path, near) / np.maximum(number, 1)
    chosen = set(np.flatnonzero((score >= LEAST_SHARE * score[path].max()) & (number > 0)).tolist())
    # What stands beside an article's paragraphs, such as headings and lists, is part of it;
    # where they stand in the page's body itself, only headings are.
    beside = {page.parent[p] for p in chosen}
    kept = [False] * len(page.parent)
    for p in range(1, len(kept)):
        kept[p] = page.name[p] not in ("html", "body") and (p in beside or kept[page.parent[p]])
        kept[p] |= page.name[p] in HEADINGS and page.parent[p] in beside
    return "\n".join(text for p, _, text in blocks if p in chosen or kept[p])


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_col``; other columns stay as they are.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. A page without such text, a null
    one included, has an empty text.
    """
    kept = [c for c in pages.columns if c != text_col]
    schema = pages.select(*kept).schema.add(text_col, "string")

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(h) for h in part.column(html_col).to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [texts], kept + [text_col])

    return pages.select(*kept).mapInArrow(map_slices(extract, html_col), schema)
