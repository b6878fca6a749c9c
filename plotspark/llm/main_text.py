"""Extract the main text of web pages as the best-scoring stretch of a page.

A page is read as a sequence of blocks of text and the tags between them.  Words
score positive, tags negative, and one linear scan finds the contiguous stretch
with the highest sum: the article.  How much a tag costs, and which elements
hold no article text at all, is learned from pages that mark their article with
an ``article`` or ``main`` element.  Names that stand for menus, adverts,
comments and the like start with counts against them, so that they are left
out also where no labelled page shows them.  On an element that wraps the page
or its article, such a name only tells the layout (``has-sidebar``) and counts
for nothing.  Ids inside an article, and those of headings, paragraphs and the
like anywhere, only count if they are such a name as a whole: ``search-trees``
is a place to link to, not a search form.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table, stored
from plotspark.session import ensure_importable

BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements and words in class, id or role attributes that mark text around an article.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "ad", "ads", "advert",
          "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "consent",
          "disqus", "menubar", "modal", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted",
          "related", "replies", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
          "subscribe", "toolbar", "widget", "complementary", "contentinfo"}
MARKED = {"article", "main"}
# Elements that hold no article, however much of the page they hold.
NEVER_WRAPS = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "select"}
# Elements of a text that carry ids to link to.
ANCHORS = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "section", "li", "dt", "dd", "tr", "td", "th", "figure", "table", "a", "span"}
# Free words that may come before an element that wraps the page, such as a title and a link to skip the menu.
LEAD = 30

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|svg|iframe|textarea|object)\b[^>]*+>.*?(?:</\1\s*+[^>]*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)"
    r"|([^<]++|<)", re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Weights:
    """Cost of each tag and the names whose elements are left out."""

    tags: dict[str, float] = field(default_factory=dict)
    around: set[str] = field(default_factory=lambda: set(AROUND))
    word: float = 1.0
    other_tag: float = 0.3


def _names(tag: str, attributes: str, in_article: bool) -> set[str]:
    found = {tag}
    if "=" in attributes:
        for attribute, *value in NAMED.findall(attributes):
            whole = attribute.lower() == "id" and (in_article or tag in ANCHORS)
            found.update(re.split(r"\s+" if whole else r"[^a-z0-9]+", "".join(value).lower()))
    return found - {""}


class Element:
    """An element of a page: its names, the words in it, and where it lies."""

    __slots__ = ("tag", "names", "parent", "words", "marked", "in_article", "holds_main")

    def __init__(self, tag: str, names: set[str], parent: Element | None) -> None:
        self.tag, self.names, self.parent, self.words, self.holds_main = tag, names, parent, 0, False
        self.marked = bool(names & MARKED) or (parent is not None and parent.marked)
        self.in_article = parent is not None and (parent.tag == "article" or parent.in_article)
        if tag == "main":
            while parent is not None and not parent.holds_main:
                parent.holds_main = True
                parent = parent.parent

    def wraps(self, total: int, before: int) -> bool:
        """Whether it wraps the article, on a page of ``total`` words with ``before`` free ones ahead of it.

        Articles inside another one are mostly comments, and a long list of
        comments has the article ahead of it.
        """
        if self.tag in {"html", "body", "main"} or self.holds_main or (self.tag == "article" and not self.in_article):
            return True
        return (self.tag not in NEVER_WRAPS and 2 * self.words > total and before < max(LEAD, self.words / 10))


def read_blocks(page: str) -> list[tuple[str, list[tuple[str, Element | None]], Element | None]]:
    """``(text, tags since the last block with their elements, innermost open element)`` per block."""
    blocks: list[tuple[str, list[tuple[str, Element | None]], Element | None]] = []
    text: list[str] = []
    tags: list[tuple[str, Element | None]] = []
    elements: list[Element] = []
    open_elements: list[Element] = []

    def end_block() -> None:
        nonlocal text, tags
        words = " ".join("".join(text).split())
        if words:
            blocks.append((words, tags, open_elements[-1] if open_elements else None))
            if open_elements:
                open_elements[-1].words += words.count(" ") + 1
            tags = []
        text = []

    for match in TOKEN.finditer(page):
        closing, tag, attributes, plain = match.group(2, 3, 4, 5)
        if plain:
            text.append(html.unescape(plain))
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            text.append(" ")
        inside = open_elements[-1] if open_elements else None
        if closing:
            at = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i].tag == tag), None)
            if at is not None:
                inside = open_elements[at]
                del open_elements[at:]
        elif tag not in VOID:
            if tag == "p" and open_elements and open_elements[-1].tag == "p":
                open_elements.pop()
            around = open_elements[-1] if open_elements else None
            inside = Element(tag, _names(tag, attributes, around is not None and around.marked), around)
            elements.append(inside)
            open_elements.append(inside)
        tags.append((tag, inside))
    end_block()
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.words += element.words
    return blocks


def judged_blocks(page: str, around: set[str]) -> Iterator[tuple[str, list[str] | None, Element | None]]:
    """``(text, tags, innermost element)`` per block; the tags are None for blocks in elements named in ``around``.

    Tags of such elements are left out of the other blocks' tags too.
    """
    blocks = read_blocks(page)
    total = sum(words.count(" ") + 1 for words, _, _ in blocks)
    before = 0
    left_out: dict[Element | None, bool] = {None: False}

    def is_out(element: Element | None) -> bool:
        path = []
        while element not in left_out:
            path.append(element)
            element = element.parent
        out = left_out[element]
        for inner in reversed(path):
            out = left_out[inner] = out or (bool(inner.names & around) and not inner.wraps(total, before))
        return out

    free: list[str] = []
    for words, tags, element in blocks:
        free += [tag for tag, inside in tags if not is_out(inside)]
        if is_out(element):
            yield words, None, element
        else:
            yield words, free, element
            before += words.count(" ") + 1
            free = []


def best_stretch(scores: Iterable[tuple[float, float]]) -> tuple[int, int]:
    """First and end of the stretch with the highest sum, from the cost of getting to each block and the worth of its words."""
    best = total = 0.0
    start, found = 0, (0, 0)
    for at, (cost, worth) in enumerate(scores):
        total -= cost
        if total <= 0:
            total, start = 0.0, at
        total += worth
        if total > best:
            best, found = total, (start, at + 1)
    return found


def block_score(words: str, tags: list[str], weights: Weights) -> tuple[float, float]:
    """Cost of the tags before a block and worth of its words.

    Tags that no labelled page shows can't outweigh the words between them: a
    table or a list of links with one word in each row is text as well.
    """
    worth = weights.word * (words.count(" ") + 1)
    unknown = sum(weights.other_tag for tag in tags if tag not in weights.tags)
    return sum(weights.tags.get(tag, 0.0) for tag in tags) + min(unknown, worth / 2), worth


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of the best-scoring stretch, joined by line feeds; empty if there is no text."""
    kept = [(words, tags) for words, tags, _ in judged_blocks(page or "", weights.around) if tags is not None]
    start, end = best_stretch(block_score(words, tags, weights) for words, tags in kept)
    return "\n".join(words for words, _ in kept[start:end])


def count_names(page: str) -> Counter:
    """How many words lie inside and outside the marked article, by names of open elements."""
    counts: Counter = Counter()
    for words, free, element in judged_blocks(page, AROUND):
        names: set[str] = set()
        inside = free is not None and element is not None and element.marked
        while element is not None:
            names |= element.names
            element = element.parent
        for name in names - MARKED:
            counts[name, inside] += words.count(" ") + 1
    return counts


def count_tags(page: str, around: set[str]) -> Counter:
    """How many tags lie inside and outside the marked article, without those of elements named in ``around``."""
    counts: Counter = Counter()
    for _, tags, element in judged_blocks(page, around):
        for tag in tags or []:
            counts[tag, element is not None and element.marked] += 1
    return counts


def learn_weights(pages: DataFrame, max_pages: int = 5000, least_words: int = 200) -> Weights:
    """Weights from at most ``max_pages`` different pages that mark their article, the lowest by a hash.

    The cut-off is found from the hashes alone, so that only chosen pages are moved.
    """
    ensure_importable(pages.sparkSession)
    usable = (pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
              .select("html", F.xxhash64("html").alias("hash")))
    last = usable.select("hash").distinct().orderBy("hash").limit(max_pages).agg(F.max("hash")).first()[0]
    marked = stored(usable.where(F.col("hash") <= F.lit(last).cast("long"))
                    .groupBy("hash").agg(F.first("html").alias("html")).select("html"), "marked-pages")

    def counted(count: Callable[[str], Counter]) -> dict[str, tuple[int, int]]:
        """Counts inside and outside the articles by name."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter = Counter()
            for batch in batches:
                for page in batch.column(0):
                    counts.update(count(page.as_py()))
            if counts:
                rows = [(*key, n) for key, n in counts.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["name", "inside", "n"])

        rows = (marked.mapInArrow(run, "name string, inside boolean, n long")
                .groupBy("name", "inside").agg(F.sum("n").alias("n")).where(F.col("n") >= 5).collect())
        counts = {(r["name"], r["inside"]): r["n"] for r in rows}
        return {name: (counts.get((name, True), 0), counts.get((name, False), 0)) for name, _ in counts}

    weights = Weights()
    for name, (inside, outside) in counted(count_names).items():
        if outside >= least_words and inside < 0.001 * outside and name not in BLOCKS | {"a", "b", "i", "span"}:
            weights.around.add(name)
    around = set(weights.around)
    for name, (inside, outside) in counted(lambda page: count_tags(page, around)).items():
        weights.tags[name] = min(1.0, max(0.05, 0.3 * math.log((outside + 1) / (inside + 1)) + 0.3))
    return weights


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row.

    NULL and empty pages, and pages without text, give an empty text; pages
    without tags are taken whole; unclosed elements end with the page; repeated
    rows give equal results; other columns are ignored.
    """
    ensure_importable(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py(), weights) for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of the ``pages`` table and its length in characters."""
    pages = read_corpus_table(spark, tables, "pages")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
