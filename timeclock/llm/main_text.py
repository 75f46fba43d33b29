"""Take the main text out of web pages by a maximum-scoring stretch.

A page is a row of words and tags. Words of running text score positive, tags
and words of other parts negative, with weights counted on pages that mark their
article. One linear scan finds the stretch with the highest sum. Asides such as
menus, adverts and forms are never printed and score nothing, so that the text
around a long one stays together.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.llm.annotate import annotate

#: Labelled pages that weights are counted on at most, chosen by a hash.
TRAINING_PAGES = 2000

#: Quotes enclose a value only right after an equals sign; a stray one is part of a name.
_ATTRIBUTES = r"""(?:[\s/]+|[^\s/>][^\s/>=]*+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?)*+"""


def _tokens(attributes: str) -> re.Pattern:
    return re.compile(
        r"<!--.*?(?:-->|\Z)"
        r"|<(?P<raw>script|style|template|noscript|iframe|svg|title|textarea|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
        rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{attributes})>"
        r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^<]*\Z"
        r"|(?P<text>[^<]+|<)",
        re.DOTALL | re.IGNORECASE,
    )


_TOKEN, _LOOSE_TOKEN = _tokens(_ATTRIBUTES), _tokens("[^>]*")
_TEXT = re.compile("(?P<text>[^<]+|<)")
_CUT_OFF = re.compile(r"<[a-z][^<]*\Z", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that don't part a block of text.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: These close an open element of their own kind.
_SINGLE = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements, and whole names in class, id or role, that hold no part of an article.
_ASIDE = set("nav header footer aside form menu dialog".split())
_ASIDE_NAMES = set(
    "ad ads advert advertisement banner comment comments cookie cookies footer header menu nav navigation newsletter notice popup promo "
    "related respond share sidebar social sponsored subscribe "
    "comment-list comments-area cookie-banner cookie-notice main-navigation nav-menu related-posts share-buttons site-footer site-header widget-area".split()
)
#: Asides that may have articles of their own, such as comments, beside the page's.
_OTHERS = set("aside comment comments comment-list comments-area related related-posts respond".split())
_ARTICLE = {"article", "main"}
#: Weights of tags that no marked page has outside of asides; others cost least, so short list items count.
_USUAL = {"<a>": -0.5}
#: Stands for all contexts in asides, which need no weights of their own.
_ANY_ASIDE = "aside"


@dataclass
class Piece:
    """A tag or a stretch of text, with the block it is in."""

    context: str  # what its weight hangs on
    words: int  # 0 for a tag
    text: str
    parts: bool  # whether it ends a block
    aside: bool
    article: bool


@dataclass
class Element:
    """An element that parts blocks, with the articles and words in it."""

    tag: str
    context: str
    names: set[str]
    outer: Element | None
    article: bool
    articles: int
    words: int
    aside: bool = False

    def is_aside(self, articles: int, words: int) -> bool:
        """Whether it holds no part of the article, on a page of so many articles and words.

        What encloses an article is none, unless it is a place for others'
        articles and the page has more. Nor is a form around most of the page.
        """
        if self.tag in _ARTICLE or self.tag in ("html", "body"):
            return False
        marks = {self.tag} & _ASIDE | self.names & _ASIDE_NAMES
        if self.articles:
            return bool(marks & _OTHERS) and self.articles < articles
        return bool(marks - {"form"}) or "form" in marks and 2 * self.words <= words


def _tokens_of(page: str) -> Iterator[re.Match]:
    """The tags and texts of a page, each letter read a few times at most.

    Where a tag has no end outside of quotes, quotes mean nothing from there on, and
    behind the last > there are no tags.
    """
    for m in _TOKEN.finditer(page):
        if m["text"] == "<" and page[m.end() : m.end() + 1].isalpha():
            break
        yield m
    else:
        return
    last = page.rfind(">") + 1
    start = m.start()
    if start < last:
        for m in _LOOSE_TOKEN.finditer(page, start, last):
            yield m
        start = m.end()
    cut_off = _CUT_OFF.search(page, start)
    yield from _TEXT.finditer(page, start, cut_off.start() if cut_off else len(page))


def pieces(page: str) -> list[Piece]:
    """Tags and texts of a page in order; scripts, styles and comments are left out."""
    found: list[Piece] = []
    within: list[Element] = []
    top = Element("", "", set(), None, False, 0, 0)
    elements, open_elements = [], [top]
    articles = words = 0

    opened: Counter[str] = Counter()

    def close(at: int) -> None:
        for element in open_elements[at:]:
            opened[element.tag] -= 1
            element.articles, element.words = articles - element.articles, words - element.words
        del open_elements[at:]

    for m in _tokens_of(page):
        element = open_elements[-1]
        context = element.context
        if m["text"]:
            text = html.unescape(m["text"])
            found.append(Piece(f"in {context}", len(text.split()), text, False, False, element.article))
            words += found[-1].words
        elif m["tag"]:
            tag = m["tag"].lower()
            if m["end"]:
                if opened[tag]:
                    close(next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag))
            elif tag not in _INLINE and tag not in _VOID:
                if tag in _SINGLE and element.tag == tag:
                    close(-1)
                outer = open_elements[-1]
                values = ["".join(n).lower() for n in _NAMES.findall(m["attributes"])]
                context = outer.context
                if tag not in _ARTICLE:
                    context = ".".join([tag, *sorted({x for v in values for x in re.split(r"[^a-z]+", v) if x})])
                element = Element(tag, context, {x for v in values for x in v.split()}, outer, outer.article or tag in _ARTICLE, articles, words)
                articles += tag in _ARTICLE
                elements.append(element)
                open_elements.append(element)
                opened[tag] += 1
            found.append(Piece(f"<{tag}>", 0, " " if tag == "br" else "", tag not in _INLINE, False, element.article))
        if len(within) < len(found):
            within.append(element)
    close(1)
    for element in elements:
        element.aside = element.outer.aside or element.is_aside(articles, words)
    for piece, element in zip(found, within, strict=True):
        piece.aside = element.aside
    return found


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best stretch of a page, one a line."""
    row = pieces(page)
    best = total = 0.0
    start, chosen = 0, (0, 0)
    for i, piece in enumerate(row):
        if piece.aside:
            continue
        usual = 1.0 if piece.words else _USUAL.get(piece.context, -0.1)
        total += weights.get(piece.context, usual) * max(1, piece.words) if piece.words or not piece.text.isspace() else 0
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, chosen = total, (start, i + 1)
    blocks, block = [], []
    for piece in row[slice(*chosen)]:
        if piece.parts:
            blocks.append(block)
            block = []
        elif not piece.aside:
            block.append(piece.text)
    lines = (" ".join("".join(block).split()) for block in [*blocks, block])
    return "\n".join(line for line in lines if line)


def _context_counts(batches):
    """Words and tags of each context, inside and outside of marked articles."""
    for batch in batches:
        inside, outside = Counter(), Counter()
        for page in batch.column(0).to_pylist():
            for piece in pieces(page):
                context = _ANY_ASIDE if piece.aside else piece.context
                (inside if piece.article and not piece.aside else outside)[context] += max(1, piece.words)
        keys = sorted({*inside, *outside})
        columns = [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in (inside, outside))]
        yield pa.RecordBatch.from_arrays(columns, ["context", "inside", "outside"])


def learn_weights(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """Weights of words by the block they are in, and of tags, from pages that mark their article.

    A weight is how much likelier the context is inside an article than
    outside, as a logarithm; a tag's weight is negative at any rate. What is in
    asides counts as outside, but not against the same context elsewhere: lists
    in menus say nothing about lists in articles. Tags that mark the article
    itself have no weight, so pages without them are judged alike.
    """
    marked = pages.select("html").where(F.lower("html").rlike("<article[ >]"))
    share = min(1.0, max_pages / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("html"), F.lit(1 << 31)) < int(share * (1 << 31)))
    counts = chosen.mapInArrow(_context_counts, "context string, inside long, outside long").groupBy("context")
    counts = counts.agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = counts.collect()  # no more than the chosen pages have
    total = [sum(r[i] for r in rows) + 1 for i in (1, 2)]
    # One more piece is shared out like all others, so a rare context found only in articles still scores positive.
    shared = [t / sum(total) for t in total]
    weights = {}
    for context, inside, outside in rows:
        weight = float(np.log((inside + shared[0]) / total[0]) - np.log((outside + shared[1]) / total[1]))
        if context.startswith("in "):
            weights[context] = max(-3.0, min(3.0, weight))
        elif context not in {_ANY_ASIDE, *(f"<{tag}>" for tag in _ARTICLE)}:
            weights[context] = max(-3.0, min(-0.1, weight))
    return weights


def extract_main_text(pages: DataFrame, name: str = "main_text") -> DataFrame:
    """Pages with their main text, as the struct ``name`` with the field ``text``.

    ``pages`` needs ``html``. Character references are decoded, white space in a
    block (line breaks too) becomes one space, and blocks are joined by line
    feeds. Null and empty pages, and pages without running text, get ''. Other
    columns stay as they are, and repeated rows each get their text.
    """
    weights = pages.sparkSession.sparkContext.broadcast(learn_weights(pages))
    extract = lambda column: [pa.array([main_text(page or "", weights.value) for page in column.to_pylist()], pa.string())]
    return annotate(pages, extract, T.StructType([T.StructField("text", T.StringType())]), name, "html")
