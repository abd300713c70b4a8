"""The main text of web pages, found by how text is spread over their lines.

A page is stripped to lines, one for each block of text, with empty lines where
containers start and end.  The weight of a line is its text outside links, and
summing weights over a few neighbouring lines gives the distribution.  Main
text begins where a sum surges and ends where one falls to zero.

Markup only sets the weights.  Elements that by name, role or class hold menus,
adverts, notices, forms, comments and the like weigh nothing and leave a gap.
Where a page marks its article, lines outside weigh nothing and any text inside
is a surge; elsewhere a surge takes SURGE characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import ship_package

WINDOW = 3  # lines summed at each place
SURGE = 86  # characters that start main text on pages without a marked article

_WORDS = lambda text: frozenset(text.split())
ARTICLE = _WORDS("article main")
# elements that hold no markup and no text of the page
UNSEEN = "script style textarea title iframe"
BOILERPLATE = _WORDS("nav footer aside form dialog button menu noscript template select svg math object")
CONTAINERS = ARTICLE | BOILERPLATE | _WORDS("header div section ul ol dl table figure fieldset details body")
BLOCKS = CONTAINERS | _WORDS("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre blockquote address hr summary legend option html")
HEADINGS = _WORDS("h1 h2 h3 h4 h5 h6")
ROLES = _WORDS("navigation banner contentinfo complementary search form dialog alert menu menubar")
# last words of class names and ids that mark what isn't main text
MARKS = _WORDS("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation
breadcrumb breadcrumbs footer comment comments respond reply replies discussion disqus cookie cookies consent notice popup modal newsletter
subscribe subscription signup login share sharing social related recommended recommendations pagination pager widget toolbar skip""")
_PLAIN = _WORDS("has no with without is not")  # has-sidebar says something about an element that isn't one

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<unseen>{'|'.join(UNSEEN.split())})(?![\w-])(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<more>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?/][^<>]*>", re.S | re.I)
_CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _is_marked(attributes: str) -> bool:
    """Whether class, id or role say that an element isn't main text."""
    for kind, *values in _ATTRIBUTE.findall(attributes):
        names = "".join(values).lower().split()
        if kind.lower() == "role":
            if any(n in ROLES for n in names):
                return True
            continue
        for words in (re.findall("[a-z]+", n) for n in names):
            if words and words[-1] in MARKS and words[0] not in _PLAIN:
                return True
    return False


def _tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """(start, end, is an end tag, name, attributes) of tags, and of parts without text under an empty name.

    Comments, scripts and tags that the page's end cuts off reach to that end.
    """
    last = html.rfind(">") + 1  # what follows can't be a tag, and isn't searched again from each "<"
    for tag in _TAG.finditer(html, 0, last):
        open_end = tag.end() == last and (tag["unseen"] and not re.search(rf"</{tag['unseen']}\s*>\Z", tag[0], re.I)
                                          or tag[0].startswith("<!--") and not tag[0].endswith("-->"))
        if open_end:
            yield tag.start(), len(html), False, "", ""
            return
        yield tag.start(), tag.end(), bool(tag["end"]), (tag["name"] or "").lower(), tag["more"] or ""
    cut = _CUT_TAG.search(html, last)
    if cut:
        yield cut.start(), len(html), False, "", ""


def page_lines(html: str) -> Iterator[tuple[str, int, bool]]:
    """(text, characters outside links, inside a marked article) of each line of a page; lines without text are gaps."""
    stack: list[str] = []  # open containers
    skipped: int | None = None  # depth at which an element that isn't main text began
    article: int | None = None
    header: int | None = None  # a header in an article holds its headings, and else no text of it
    heading = in_link = marked_block = False
    text: list[str] = []
    weight = at = 0

    def line() -> Iterator[tuple[str, int, bool]]:
        nonlocal weight
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            yield whole, weight, article is not None
        text.clear()
        weight = 0

    for start, end, closes, name, attributes in _tags(html):
        part, at = html[at:start], end
        if part and skipped is None and not marked_block and (header is None or heading):
            text.append(part)
            weight += 0 if in_link else len(part.strip())
        if name == "a":
            in_link = not closes
        elif name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        yield from line()
        in_link = marked_block = False
        heading = name in HEADINGS and not closes
        if name not in CONTAINERS:
            marked_block = not closes and bool(attributes) and _is_marked(attributes)
            continue
        yield "", 0, article is not None
        if not closes:
            stack.append(name)
            if skipped is None:
                if name in BOILERPLATE or name == "header" and article is None or name != "body" and attributes and _is_marked(attributes):
                    skipped = len(stack)
                elif name == "header":
                    header = header or len(stack)
                elif name in ARTICLE:
                    article = article or len(stack)
        elif name in stack:
            while stack.pop() != name:
                pass
            if skipped is not None and len(stack) < skipped:
                skipped = None
                yield from [("", 0, False)] * WINDOW
            header = header if header is None or len(stack) >= header else None
            article = article if article is None or len(stack) >= article else None
    if skipped is None and not marked_block and header is None:
        text.append(html[at:])
        weight += len(html[at:].strip())
    yield from line()


def main_text(html: str) -> str:
    """Lines between each surge of the line distribution and the fall after it, joined by line breaks."""
    lines = list(page_lines(html))
    has_article = any(inside for _, _, inside in lines)
    # in a marked article every line counts, also one that is all link
    weights = [max(w, len(t)) * inside if has_article else w for t, w, inside in lines]
    surge = 1 if has_article else SURGE
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(lines))]
    if sums and max(sums) < surge:
        surge = max(max(sums), 1)  # a page of short lines: its densest place
    kept, i = [], 0
    while i < len(lines):
        if sums[i] < surge:
            i += 1
            continue
        while not weights[i]:
            i += 1
        while i < len(lines) and sums[i]:
            if lines[i][0] and (weights[i] or not has_article):
                kept.append(lines[i][0])
            i += 1
    return "\n".join(kept)


def extract_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``: the main text of each page, its blocks joined by line breaks, white space inside them by one space.

    Null and empty pages, and pages without main text, give an empty text.  All
    rows and columns stay; a column already named ``text`` is replaced.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in pages:
            yield pa.array([main_text(page.as_py() or "") for page in column], pa.string())

    return df.withColumn(text, extract(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
