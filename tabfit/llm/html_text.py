"""Main text of web pages: content and boilerplate blocks parted by a minimum cut.

A page is read as a row of text blocks (paragraphs, headings, list items, cells) inside a tree of containers. A linear classifier
says how much each block looks like content: by its words, links and punctuation, and by the tags, classes and roles of the
containers around it. These costs join the block to the two terminals of a graph. Edges between blocks that follow each other, or that lie in the
same container, make it dear to part neighbours. The minimum cut labels all blocks of the page together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.minimum_cut import best_labels
from tabfit.llm.texts import read_table

# Elements whose text is never shown as part of a page's text.
UNSEEN = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "canvas", "audio", "video", "select", "datalist", "button", "textarea"}
# Elements that hold blocks of text.
CONTAINERS = {"html", "body", "div", "section", "article", "main", "nav", "aside", "header", "footer", "form", "fieldset", "dialog", "details", "menu", "search",
              "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "figure", "blockquote", "address", "center", "hgroup"}
# Elements that are one block of text each, and which open ones the start of a new one ends.
BLOCKS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
          "h1": {"p"}, "h2": {"p"}, "h3": {"p"}, "h4": {"p"}, "h5": {"p"}, "h6": {"p"}, "pre": {"p"}, "figcaption": {"p"}, "caption": {"p"}, "legend": {"p"}, "summary": {"p"}}
# Tags and roles of page regions: main text, and what surrounds it.
MAIN_TAGS, SIDE_TAGS = {"article", "main"}, {"nav", "aside", "header", "footer", "form", "dialog", "menu", "search"}
MAIN_ROLES, SIDE_ROLES = {"main", "article"}, {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu", "menubar", "toolbar"}
# Words in classes and ids that name such regions.
MAIN_WORDS = {"article", "articlebody", "content", "main", "story", "post", "entry", "text"}
SIDE_WORDS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner",
              "nav", "navbar", "navigation", "menu", "submenu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "toc", "skip",
              "masthead", "footer", "sidebar", "aside", "widget", "widgets", "related", "recommended", "recommendations", "teaser", "teasers", "trending", "popular",
              "share", "sharing", "social", "comment", "comments", "commentlist", "disqus", "discussion", "replies", "reply", "respond", "reviews",
              "cookie", "cookies", "consent", "gdpr", "notice", "notification", "alert", "popup", "modal", "overlay", "paywall",
              "newsletter", "subscribe", "subscription", "signup", "signin", "login", "register", "search", "form", "copyright", "legal", "disclaimer", "hidden"}
# Elements whose content is plain text up to their own end tag.
RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in ("script", "style", "title", "textarea", "iframe")}
# A comment, a declaration, or a tag with its attributes. A quote counts only after an equals sign; a tag without an end runs to the end of the page.
_MARKUP = re.compile(r"""<(?:!--|[!?][^>]*+>?+|/(?![a-zA-Z])[^>]*+>?+|(?P<end>/?+)(?P<tag>[a-zA-Z][^\s/>]*+)
                          (?P<attributes>(?:[^>"'=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+|["'])*+)(?P<closed>>?+))""", re.X)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"?+|'([^']*+)'?+|([^\s>]++)))?+""")
_SHIELDS = CONTAINERS | UNSEEN
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NOTICE = re.compile(r"©|\(c\) ?\d{4}|all rights reserved|\bcookies?\b|privacy policy|terms of (?:use|service)|subscribe|newsletter|advertisement|sponsored|sign (?:in|up)|log in", re.I)
_SENTENCE = re.compile(r"[.!?…。！？][\"'”’»)\]]*(?:\s|$)")


@dataclass(frozen=True)
class BlockCosts:
    """Weights of the classifier, and of the edges between blocks."""

    bias: float = -1.0
    words: float = 0.5
    sentence: float = 0.8
    heading: float = 0.5
    links: float = -4.0
    notice: float = -2.5
    in_main: float = 3.0
    outside_main: float = -2.5
    in_side: float = -9.0
    neighbours: float = 1.0
    same_container: float = 0.5


@dataclass
class Container:
    """An open or closed element that holds text.

    ``kind`` is 1 for main text, -1 for what stands beside it, -2 for what is never shown and 0 for the rest; ``by_name`` tells that only a class, an id or a
    form tag says so. ``resume`` is the block that goes on after an element that is not shown.
    """

    tag: str
    parent: int
    kind: int = 0
    by_name: bool = False
    resume: Block | None = None
    size: int = 0
    main_size: int = 0


@dataclass
class Block:
    """A run of text without a block boundary inside; ``linked`` counts its visible characters in links."""

    container: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def region_kind(tag: str, attributes: dict[str, str]) -> tuple[int, bool]:
    """Main text (1), beside it (-1) or neither (0), by tag, role, class and id; and whether only a class or id, or a form tag, says so."""
    if tag in ("html", "body"):
        return 0, False
    role = attributes.get("role", "").lower()
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or _HIDDEN.search(attributes.get("style", "")):
        return -1, False
    if role in SIDE_ROLES:
        return -1, False
    words = {w.lower() for w in _NAME_PARTS.findall(f"{attributes.get('class', '')} {attributes.get('id', '')}")}
    if words & SIDE_WORDS or "header" in words and not words & MAIN_WORDS:
        return -1, True
    if tag in SIDE_TAGS:
        return -1, tag == "form"
    return int(tag in MAIN_TAGS or role in MAIN_ROLES or bool(words & MAIN_WORDS) or attributes.get("itemprop", "").lower() == "articlebody"), True


class PageReader:
    """Splits a page into its text blocks and the containers around them. Elements left open end where HTML lets them end."""

    def __init__(self, html: str):
        self.containers, self.blocks = [Container("", 0)], []
        self._open, self._count, self._link, self._block = [0], Counter(), False, None
        at = 0
        while at < len(html):
            found = _MARKUP.search(html, at)
            start = found.start() if found else len(html)
            if start > at:
                self._add_text(unescape(html[at:start]))
            at = found.end() if found else start
            if found and found["tag"] and found["closed"]:
                tag = found["tag"].lower()
                if found["end"]:
                    self._end(tag)
                else:
                    self._start(tag, found["attributes"])
                    if tag in RAW:
                        end = RAW[tag].search(html, at)
                        at = end.start() if end else len(html)
            elif found and found[0] == "<!--":
                end = html.find("-->", at - 2)
                at = end + 3 if end >= 0 else len(html)

    def _close(self, tags: set[str], within: set[str], last: bool) -> None:
        """End the last open element of ``tags``, or the first one, with all that it holds; elements of ``within`` shield what is around them."""
        found = None
        if any(self._count[tag] for tag in tags):
            for place in range(len(self._open) - 1, 0, -1):
                tag = self.containers[self._open[place]].tag
                if tag in tags:
                    found = place
                if tag in within or found and last:
                    break
        if found:
            self._block = self.containers[self._open[found]].resume
            self._count.subtract(self.containers[i].tag for i in self._open[found:])
            del self._open[found:]

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link = True
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._block = None
        elif tag in UNSEEN:
            self._push(Container(tag, self._open[-1], -2, False, self._block))
        elif tag in CONTAINERS or tag in BLOCKS:
            self._close(BLOCKS.get(tag, {"p"}), _SHIELDS, last=False)
            named = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in reversed(list(_ATTRIBUTE.finditer(attributes)))} if attributes else {}
            self._push(Container(tag, self._open[-1], *region_kind(tag, named)))

    def _push(self, container: Container) -> None:
        self.containers.append(container)
        self._open.append(len(self.containers) - 1)
        self._count[container.tag] += 1
        self._block = None

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        elif tag in CONTAINERS or tag in BLOCKS:
            self._block = None
            self._close({tag}, CONTAINERS if tag in BLOCKS else set(), last=True)
        elif tag in UNSEEN:
            self._close({tag}, set(), last=True)

    def _add_text(self, text: str) -> None:
        if self._block is None:
            self._block = Block(self._open[-1])
            self.blocks.append(self._block)
        self._block.parts.append(text)
        if self._link:
            self._block.linked += sum(map(len, text.split()))


def find_regions(containers: list[Container], blocks: list[Block]) -> tuple[list[int], bool]:
    """The kind of region that each container lies in, and whether the page has a region of main text.

    What lies beside the main text stays so, whatever it holds. But a class, id or form around most of the page, main text included, says nothing.
    """
    for block in blocks:
        containers[block.container].size += len(block.text)
    headed = {i for i, c in enumerate(containers) if c.tag == "h1"}
    for i in range(len(containers) - 1, 0, -1):  # containers come after those that hold them
        c, parent = containers[i], containers[containers[i].parent]
        if c.kind > 0 and c.tag in MAIN_TAGS:
            c.main_size = c.size
        parent.size += c.size if c.kind > -2 else 0
        parent.main_size = max(parent.main_size, c.main_size)
        if i in headed:
            headed.add(c.parent)
    regions, whole = [0], containers[0].size
    for i, c in enumerate(containers[1:], 1):
        around, kind = regions[c.parent], c.kind
        if kind == -1 and (c.by_name and 2 * (c.size if i in headed else c.main_size) >= whole or around > 0 and c.tag == "header"):
            kind = 0
        regions.append(min(around, kind) if min(around, kind) < 0 else max(around, kind))
    main = sum(len(b.text) for b in blocks if regions[b.container] > 0)
    beside = sum(len(b.text) for b in blocks if regions[b.container] == 0)
    named = any(r > 0 and c.tag in MAIN_TAGS for r, c in zip(regions, containers))
    return regions, main > 0 and (named or main >= beside)


def content_blocks(html: str, costs: BlockCosts = BlockCosts()) -> list[str]:
    """Texts of the blocks that hold the main text of a page, in page order."""
    page = PageReader(html)
    for block in page.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = [b for b in page.blocks if b.text]
    regions, has_main = find_regions(page.containers, blocks)
    blocks = [b for b in blocks if regions[b.container] > -2]
    gains, edges, last_in, holders = [], [], {}, []
    for i, block in enumerate(blocks):
        words, region, tag = block.text.count(" ") + 1, regions[block.container], page.containers[block.container].tag
        gain = costs.bias + costs.words * min(log2(1 + words), 6) + costs.links * min(block.linked / (len(block.text) - words + 1), 1)
        gain += costs.sentence * bool(_SENTENCE.search(block.text)) + costs.heading * (tag[0:1] == "h" and tag[1:].isdigit())
        gain += costs.notice * (words < 40 and bool(_NOTICE.search(block.text)))
        gain += costs.in_main if region > 0 else costs.in_side if region < 0 else costs.outside_main * has_main
        gains.append(round(100 * gain))
        holder = block.container
        while page.containers[holder].tag in BLOCKS:
            holder = page.containers[holder].parent
        if i:
            edges.append((i - 1, i, round(100 * costs.neighbours / (1 + steps_apart(page.containers, holders[-1], holder)))))
        if last_in.get(holder, i - 1) != i - 1:
            edges.append((last_in[holder], i, round(100 * costs.same_container)))
        last_in[holder] = i
        holders.append(holder)
    return [block.text for block, chosen in zip(blocks, best_labels(gains, edges)) if chosen]


def steps_apart(containers: list[Container], a: int, b: int, limit: int = 8) -> int:
    """Steps between two containers in the tree of the page, up to ``limit``."""
    for steps in range(limit):
        if a == b:
            return steps
        if a > b:  # the later one cannot hold the other
            a = containers[a].parent
        else:
            b = containers[b].parent
    return limit


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    Reads the whole ``html``. White space inside a block becomes one space, and blocks are joined by line breaks. A page that is null, empty or without
    main text has an empty text. Broken markup and cut-off pages are read as far as they go.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = ["\n".join(content_blocks(html.as_py() or "")) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    source = pages.select("page_id", "url", F.col("html").cast("string"))
    types = [f"{c} {source.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return source.mapInArrow(extract, ", ".join([*types, "text string", "n_chars long"]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages"))
