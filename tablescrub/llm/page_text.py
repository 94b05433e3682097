"""The main text of web pages, with each site's template deduced from its pages.

The texts and elements of a page that also stand on other pages of the same host have an
occurrence vector: on which pages they stand, and how often. Those that share a vector form
a class, since a site's template writes them together. A class belongs to the template if it
stands on most pages, or if it is the frame of one of several layouts: two parts or more, on
enough pages, with room for other text between them. A passage that many pages quote has no
such room and stays. What fills the slots between the template's parts is the page's own content.

The markup is a check on what the slots hold: navigation, headers, footers, adverts, forms
and comments are left out, and where most of the slots' text stands in a marked article, the
rest is left out too. A small article, such as a teaser, does not displace the text around it.
Some sites put the whole page into a form, or name every element a widget. So a tag or class
word that would hide most of the article hides nothing on that page.

Not all that recurs belongs to the template. A heading stays if text below it does, as
"Ingredients" does in recipes. An article whose title and most of its text recur is one of
several versions of it, and stays whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.batches import text_slices
from tablescrub.llm.storage import Workspace
from tablescrub.operators.keys import broadcast_if_small

MIN_PAGES = 2
#: Pages from which on a class can be the frame of a layout that most pages do not have.
LAYOUT_PAGES = 4
#: A layout stands on at least one in so many of its host's pages. Near copies of one article rarely do, and it bounds a template's size.
LAYOUT_ONE_IN = 50

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that an end tag of a paragraph, item or inline element cannot close.
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "table", "td", "th",
               "ul", "ol", "dl", "blockquote", "figure", "details", "dialog", "template", "noscript"}
_LEFT_OUT = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "button", "select",
             "textarea", "iframe", "object", "svg", "canvas", "menu", "dialog"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in an element's class, id or role that mark it as reader comments, however long they are.
_COMMENTS = {"comment", "comments", "disqus", "replies", "respond"}
#: Words that mark an element as not part of the text, unless they would hide most of it.
_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "complementary",
          "consent", "contentinfo", "cookie", "cookies", "footer", "form", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
          "newsletter", "notice", "notices", "popup", "promo", "related", "search", "share", "sharing", "sidebar",
          "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
_MARK = re.compile(r"[a-z]+")


class _Block(NamedTuple):
    """A text, the names of the elements around it, whether it is in an article, and a heading."""

    path: str
    article: bool
    heading: bool
    text: str
    #: Numbers of the containing elements, from the outermost on.
    within: tuple[int, ...]
    #: Tags and class words around it that speak against it.
    doubts: frozenset[str]


class _Element(NamedTuple):
    tag: str
    hidden: bool
    article: bool
    number: int
    doubts: frozenset[str]


class _Blocks(HTMLParser):
    """Collects the blocks of a page, without left-out elements.

    ``edges`` has where containing elements begin and end, as ``(name, texts before it)``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.edges: list[tuple[str, int]] = []
        self._seen_edges: list[tuple[str, int, frozenset[str]]] = []
        self._open: list[_Element] = []
        self._parts: list[str] = []
        self._count = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            around = [e for e in self._open if e.tag in _CONTAINERS]
            last = self._open[-1] if self._open else _Element("", False, False, 0, frozenset())
            self.blocks.append(_Block("/".join(e.tag for e in around), last.article, any(e.tag in _HEADINGS for e in self._open), text,
                                      tuple(e.number for e in around), last.doubts))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag in ("br", "hr"):
                self._parts.append(" ")
                if tag == "hr":
                    self._end_block()
            return
        if tag not in _INLINE:
            self._end_block()
        outer = self._open[-1] if self._open else _Element("", False, False, 0, frozenset())
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        words = set() if tag in ("html", "body", "article", "main") else set(_MARK.findall(named))
        doubts = outer.doubts | (words & _MARKS) | ({tag} if tag in ("form", "aside") else set())
        hidden = (outer.hidden or tag in _LEFT_OUT or not _COMMENTS.isdisjoint(words) or (tag == "header" and not outer.article)
                  or any(k == "hidden" for k, _ in attrs))
        self._count += 1
        self._open.append(_Element(tag, hidden, outer.article or tag in ("article", "main"), self._count, doubts))
        if tag in _CONTAINERS and not hidden:
            self._seen_edges.append((f"<{tag} {named}", len(self.blocks), doubts))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag == tag:
                if tag in _CONTAINERS and not self._open[i].hidden:
                    self._seen_edges.append((f"</{tag}", len(self.blocks), self._open[i].doubts))
                del self._open[i:]
                return
            if tag not in _CONTAINERS and self._open[i].tag in _CONTAINERS:
                return

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].hidden):
            self._parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        self._settle_doubts()

    def _settle_doubts(self) -> None:
        """Leave out what is in doubt, but for tags and words around half of the article or more."""
        core = [b for b in self.blocks if b.article] or self.blocks
        held = Counter()
        for block in core:
            for doubt in block.doubts:
                held[doubt] += len(block.text)
        whole = sum(len(b.text) for b in core)
        cleared = {doubt for doubt, size in held.items() if 2 * size >= whole}
        kept = [block.doubts <= cleared for block in self.blocks]
        before = [0, *accumulate(map(int, kept))]
        self.edges = [(name, before[at]) for name, at, doubts in self._seen_edges if doubts <= cleared]
        self.blocks = [block for block, stays in zip(self.blocks, kept, strict=True) if stays]


def _parse(html: str | None) -> _Blocks:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser


def _token(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode("utf-8", "replace")) - (1 << 63)


_PAGE = _token("", "")
_TOKENS = "array<struct<token: bigint, times: int, begin: int, end: int, texts: int>>"


def _page_tokens(html: str | None) -> list[dict[str, int]]:
    """Each distinct text and element edge: how often it occurs, and between which texts of the page.

    A page with any text also has ``_PAGE``, which so counts the pages of a host.
    """
    page, found = _parse(html), {}
    if not page.blocks:
        return []
    places = [(_token(path, text), i, i + 1) for i, (path, text) in enumerate((b.path, b.text) for b in page.blocks)]
    for token, begin, end in [(_PAGE, 0, 0), *places, *((_token("", name), at, at) for name, at in page.edges)]:
        entry = found.setdefault(token, {"token": token, "times": 0, "begin": begin, "end": end, "texts": 0})
        entry["times"] += 1
        entry["end"] = end
        entry["texts"] += end - begin
    return list(found.values())


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = pa.list_(pa.struct([("token", pa.int64()), *((name, pa.int32()) for name in ("times", "begin", "end", "texts"))]))
    for batch in (x for whole in batches for x in text_slices(whole, "html")):
        tokens = [_page_tokens(html.as_py()) for html in batch.column("html")]
        yield pa.record_batch({"host": batch.column("host"), "tokens": pa.array(tokens, fields)})


def deduce_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, pages, template``: different pages and template tokens of each host, from ``host`` and ``html``.

    Pages with the same tokens count once, so copies of a page do not make its text a template.
    Pages are hashed into the occurrence vectors by exclusive or, so a host with very many
    pages is summed up before anything is moved. The tokens of a class stand on the same pages,
    so the first and the last page by hash show for all of them whether there is room between.
    """
    work = Workspace(pages.sparkSession, "templates")
    page = F.xxhash64("tokens").alias("page")
    distinct = pages.mapInArrow(_tokens, f"host string, tokens {_TOKENS}").select("host", page, "tokens").dropDuplicates(["host", "page"])
    tokens = distinct.select("host", "page", F.inline("tokens"))
    place = F.struct("page", "begin", "end", "texts")
    vectors = work.keep(tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("support"),
        F.min(place).alias("first"), F.max(place).alias("last")).where("support > 1"), "vectors")
    sizes = vectors.where(F.col("token") == _PAGE).select("host", F.col("support").alias("pages")).where(F.col("pages") >= min_pages)
    enough = (F.col("support") >= LAYOUT_PAGES) & (LAYOUT_ONE_IN * F.col("support") >= F.col("pages"))
    most = (2 * F.col("support") >= F.col("pages")) & (F.col("support") >= F.least(F.lit(3), "pages"))
    room = [F.max(f"{at}.end") - F.min(f"{at}.begin") > F.sum(f"{at}.texts") for at in ("first", "last")]
    classes = vectors.join(broadcast_if_small(sizes), "host").where(enough | most).groupBy("host", "pages", "support", "vector", most.alias("most")).agg(
        F.collect_list("token").alias("tokens"), (room[0] & room[1]).alias("room"))
    return (classes.where(F.col("most") | ((F.size("tokens") > 1) & F.col("room")))
            .groupBy("host", "pages").agg(F.flatten(F.collect_list("tokens")).alias("template")))


def page_text(html: str | None, template: set[int]) -> str:
    """The text of a page that fills the slots of its site's template."""
    blocks = _parse(html).blocks
    fixed = [_token(block.path, block.text) in template for block in blocks]
    article = [i for i, block in enumerate(blocks) if block.article]
    size = lambda places: sum(len(blocks[i].text) for i in places)
    if article and fixed[article[0]] and 2 * size(i for i in article if fixed[i]) > size(article):
        for i in article:
            fixed[i] = False
    for i in range(len(blocks) - 2, -1, -1):
        if fixed[i] and blocks[i].heading and not fixed[i + 1]:
            fixed[i] = not set(blocks[i].within[-1:]) <= set(blocks[i + 1].within)
    slots = [i for i in range(len(blocks)) if not fixed[i]]
    marked = [i for i in slots if blocks[i].article]
    return "\n".join(blocks[i].text for i in (marked if 2 * size(marked) >= size(slots) else slots))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (x for whole in batches for x in text_slices(whole, "html")):
        texts = [page_text(html.as_py(), set(template.as_py() or ()))
                 for html, template in zip(batch.column("html"), batch.column("template"), strict=True)]
        yield pa.record_batch({"page": batch.column("page"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page, its blocks joined by line breaks.

    Returns ``id_col``, ``url_col`` and ``text``, one row per input row. Character references
    are decoded, and white space within a block becomes one space. A null or empty page has
    an empty text. Pages without a readable host share one template. The only page of a host has
    none, so there the markup alone decides. Repeated rows are extracted one by one. Other columns are
    not read.
    """
    work = Workspace(pages.sparkSession, "pages")
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    source = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    templates = work.keep(deduce_templates(source.select("host", "html")), "templates")
    page_type = source.schema["page"].dataType.simpleString()
    return (source.join(broadcast_if_small(templates, 10_000), "host", "left").select("page", "url", "html", "template")
            .mapInArrow(_extract, f"page {page_type}, url string, text string")
            .withColumnsRenamed({"page": id_col, "url": url_col}))
