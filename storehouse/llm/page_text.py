"""Main text of web pages by wrapper induction.

Pages of one site share a template.  Their block trees are aligned by simple tree
matching: what stays the same at a matched place belongs to the template, what
varies is a slot with content.  Menus, footers, adverts and the like are slots too,
and are told apart by their element, their class and their share of link text.
What an article element holds is its text, even where other pages repeat it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.llm.site_lines import host

#: Pages, and characters of them, that are aligned together.
PAGES_TOGETHER = 256
CHARACTERS_TOGETHER = 1 << 24
#: Text at one place on this share of the pages, and on so many, is template.
CONSTANT_RATIO = 0.8
CONSTANT_PAGES = 4
#: How far from its proportional place among its siblings a block is looked for.
BAND = 64

# Quotes enclose a value after an equals sign only; a tag without an end takes the rest of the page.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|svg|textarea|select|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code del em font i ins kbd label mark q s samp small span strike"
                   " strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html main article section div td table tbody tr center".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Elements that end an open paragraph or an open element of their own kind.
ENDS_ITSELF = frozenset("li dt dd tr td th option p".split())
NOT_CONTENT = frozenset("nav footer aside form button menu dialog".split())
#: Parts of a class, id or role that mark a block as no content ...
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs commentlist complementary consent"
    " contentinfo cookie cookies copyright disqus footer gdpr login masthead menu menubar modal nav navbar navigation"
    " newsletter pagination popup promo sidebar signup sponsored subscribe toolbar widget".split())
#: ... and those that do so only alone or beside words of layout: an article may be about related work.
NOT_CONTENT_ALONE = frozenset("alert comment comments header notice notification recommended related replies reply"
                              " search share sharing side social sponsor".split())
LAYOUT_NAMES = frozenset("area articles bar block body box buttons container content form global group icons inner"
                         " items left links list main panel posts reader right section site stories top user wrap"
                         " wrapper".split())


class Place:
    """A place of the template: how many pages have it, and with which texts."""

    __slots__ = ("pages", "texts")

    def __init__(self) -> None:
        self.pages = 0
        self.texts: Counter = Counter()

    def constant(self, text: str) -> bool:
        return self.texts[text] >= max(CONSTANT_PAGES, CONSTANT_RATIO * self.pages)


class Node:
    """A block element with its own text and its child blocks."""

    __slots__ = ("tag", "names", "kind", "parent", "children", "text", "letters", "linked", "links", "place",
                 "in_article", "own", "size")

    def __init__(self, tag: str, names: str = "", parent: Node | None = None):
        self.tag, self.names, self.parent = tag, names, parent
        self.kind = (tag, re.sub(r"\d+", "", names))
        self.children: list[Node] = []
        self.text = ""
        self.letters = self.linked = self.links = 0  #: letters, those inside links, and links
        self.place: Place | None = None              #: where in the template it stands
        self.in_article = parent is not None and (parent.in_article or parent.tag == "article")
        self.own = False                             #: whether its own text is content
        self.size: int | None = None                 #: content letters in and below it; none if it is no content


class Page:
    """The blocks of a page, parents first, and its text in page order with the block of each part."""

    def __init__(self, source: str):
        self.nodes = [Node("html")]
        self.parts: list[tuple[Node | None, str]] = []
        self._open, self._open_tags, self._links = [self.nodes[0]], Counter(), 0
        at = 0
        for m in _MARKUP.finditer(source):
            if m.start() > at:
                self._add_text(source[at:m.start()])
            at = m.end()
            if m[3]:
                self._add_tag(m[3].lower(), m[2], m[4])
        if at < len(source):
            self._add_text(source[at:])
        texts: dict[int, list[str]] = {}
        for node, text in self.parts:
            texts.setdefault(id(node), []).append(text)
        for node in self.nodes:
            node.text = " ".join("".join(texts.get(id(node), ())).split())

    def _add_tag(self, tag: str, closing: str, attributes: str) -> None:
        if tag == "a":
            self._links = 0 if closing else 1
            self._open[-1].links += self._links
        if tag in INLINE or tag in ("html", "head", "body"):
            return
        self._break()
        if tag in VOID:
            return
        if closing:
            self._close(tag)
            return
        if tag in ENDS_ITSELF:
            self._close(tag, within=True)
        elif self._open[-1].tag == "p":
            self._close("p")
        names = " ".join(n.strip("\"'") for n in _NAMES.findall(attributes)) if attributes else ""
        node = Node(tag, names, self._open[-1])
        node.parent.children.append(node)
        self.nodes.append(node)
        self._open.append(node)
        self._open_tags[tag] += 1
        self._links = 0

    def _break(self) -> None:
        """White space between blocks: in the page's text, and within the open block's own."""
        self.parts.append((self._open[-1], " "))
        self.parts.append((None, " "))

    def _add_text(self, text: str) -> None:
        text = html.unescape(text) if "&" in text else text
        node = self._open[-1]
        self.parts.append((node, text))
        letters = len(text) - text.count(" ")
        node.letters += letters
        node.linked += letters * self._links

    def _close(self, tag: str, within: bool = False) -> None:
        """Leave the nearest open ``tag``; ``within`` the innermost container only."""
        if not self._open_tags[tag]:
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                self._open_tags.subtract(n.tag for n in self._open[i:])
                del self._open[i:]
                return
            if within and self._open[i].tag in CONTAINERS | {"ul", "ol", "dl"}:
                return


def _near(i: int, left: int, right: int) -> tuple[int, int]:
    """The range of ``right`` siblings that the i-th of ``left`` siblings is compared with."""
    return max(0, i * right // left - BAND), min(right, (i + 1) * right // left + BAND)


def _best_order(left: list[Node], right: list[Node], sizes: dict) -> tuple[int, list[tuple[Node, Node]]]:
    """The order-preserving pairs of siblings with the largest total size."""
    rows, above, end = [], [0], 0
    for i, a in enumerate(left):
        low, high = _near(i, len(left), len(right))
        start = rows[-1][0] if rows else 0
        above = above[low - start:] if rows else [0]
        above += above[-1:] * (high - low + 1 - len(above))
        row = [above[0]]
        for j in range(low, high):
            b = right[j]
            if a.kind == b.kind:
                size = sizes.get((id(a), id(b))) or 1 + (a.letters > 0 and a.text == b.text)
                row.append(max(row[-1], above[j - low + 1], above[j - low] + size))
            else:
                row.append(max(row[-1], above[j - low + 1]))
        rows.append((low, row, above))
        above = row
    pairs, j = [], len(right)
    for i in range(len(left) - 1, -1, -1):
        low, row, above = rows[i]
        j = min(j, low + len(row) - 1)
        while j > low and row[j - low] == row[j - low - 1]:
            j -= 1
        if row[j - low] > above[j - low]:
            j -= 1
            pairs.append((left[i], right[j]))
    return (rows[-1][1][-1] if rows else 0), pairs


def align(page: Page, template: Page) -> None:
    """Give the page's blocks their places by simple tree matching.

    That is the largest order-preserving alignment in which element and class agree.
    Equal text counts extra, so a constant block finds its like among varying ones.
    Trees may be of any depth: their pairs of blocks are listed, not visited by recursion.
    """
    pairs = [(page.nodes[0], template.nodes[0])]
    for node, like in pairs:  # grows as it is read, so parents stand before children
        for i, a in enumerate(node.children):
            if a.children:
                low, high = _near(i, len(node.children), len(like.children))
                pairs += [(a, b) for b in like.children[low:high] if b.children and a.kind == b.kind]
    sizes, chosen = {}, {}
    for node, like in reversed(pairs):
        size, chosen[id(node), id(like)] = _best_order(node.children, like.children, sizes)
        sizes[id(node), id(like)] = 1 + (node.letters > 0 and node.text == like.text) + size
    aligned = pairs[:1]
    for node, like in aligned:
        node.place = like.place
        aligned += chosen.get((id(node), id(like)), ())


def induce(pages: list[Page], distinct: list[bool]) -> None:
    """Align all pages with the one of middle size and count the texts at its places.

    Repeated pages are aligned but not counted: their articles are no template.
    """
    counted = [p for p, new in zip(pages, distinct) if new]
    template = sorted(counted, key=lambda p: len(p.nodes))[len(counted) // 2]
    for node in template.nodes:
        node.place = Place()
    for page, new in zip(pages, distinct):
        if page is not template:
            align(page, template)
        for node in page.nodes if new else ():
            if node.place is not None:
                node.place.pages += 1
                node.place.texts[node.text] += 1


def main_text(page: Page) -> str:
    """The content slots of the page's main region, in page order, white space collapsed."""
    _measure(page.nodes)
    region = _region(page.nodes)
    inside = {id(region)}
    for node in page.nodes:
        if node.size is not None and id(node.parent) in inside:
            inside.add(id(node))
    return " ".join("".join(text for node, text in page.parts
                            if node is None or node.own and id(node) in inside).split())


def _named_as_no_content(names: str) -> bool:
    for name in names.lower().split():
        parts = {p for p in re.split(r"[\d_-]+", name) if p}
        if parts & NOT_CONTENT_NAMES or parts & NOT_CONTENT_ALONE and parts <= NOT_CONTENT_ALONE | LAYOUT_NAMES:
            return True
    return False


def _is_content(node: Node) -> bool:
    if node.tag in NOT_CONTENT or node.tag == "header" and not node.in_article:
        return False
    if node.tag in ("article", "main"):
        return node.tag == "main" or not node.in_article  # an article in an article is a reader's comment
    return not (node.names and _named_as_no_content(node.names))


def _measure(nodes: list[Node]) -> None:
    """Find the blocks that are content, whether their own text is, and how much lies below them.

    Outside articles, template and lists of links are no content.  A constant paragraph
    among varying ones is: it belongs to the text around it.
    """
    constant = {id(n) for n in nodes if n.letters and n.place is not None and n.place.constant(n.text)}
    varying = {(id(n.parent), n.kind) for n in nodes
               if n.letters and n.tag in PARAGRAPHS and id(n) not in constant}
    for node in nodes:
        if node.parent is not None and (node.parent.size is None or not _is_content(node)):
            continue
        menu = 2 * node.linked > node.letters and (node.links > 1 or node.tag not in PARAGRAPHS)
        template = id(node) in constant and (id(node.parent), node.kind) not in varying
        node.own = node.letters > 0 and (node.in_article or node.tag == "article" or not (menu or template))
        node.size = node.letters * node.own
    for node in reversed(nodes[1:]):
        if node.size:
            node.parent.size += node.size


def _region(nodes: list[Node]) -> Node:
    """The article with most content, else the innermost container with most of the page's."""
    articles = [n for n in nodes if n.size and n.tag in ("article", "main")]
    if articles:
        return max(articles, key=lambda n: (n.size, n.tag == "article"))
    node = nodes[0]
    while True:
        inner = [c for c in node.children if c.tag in CONTAINERS and 10 * (c.size or 0) > 7 * node.size]
        if not inner:
            return node
        node = inner[0]


def _texts(sources: list[str]) -> list[str]:
    pages = [Page(s) for s in sources]
    seen: set[str] = set()
    induce(pages, [not (s in seen or seen.add(s)) for s in sources])
    return [main_text(p) for p in pages]


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    Pages are laid out by site, and up to ``PAGES_TOGETHER`` neighbours of one site
    are aligned at a time, so a site of any size spreads over many tasks.  A site of
    fewer than four pages shows no constants; its pages are judged by elements,
    classes and links alone, as are pages without a site.  A null or empty page has
    the text "".
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row[0] != held[-1][0] or len(held) == PAGES_TOGETHER or size > CHARACTERS_TOGETHER):
                    yield _result(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3] or "")
        if held:
            yield _result(held)

    def _result(rows: list[tuple]) -> pa.RecordBatch:
        texts = _texts([r[3] or "" for r in rows])
        return pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows], pa.int64()),
                                           pa.array([r[2] for r in rows], pa.string()), pa.array(texts, pa.string())],
                                          ["page_id", "url", "text"])

    laid_out = pages.select(host(F.col(url_col)).alias("site"), F.col(id_col).cast("long").alias("page_id"),
                            F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    order = ["site", F.xxhash64("page_id", "url")]
    return (laid_out.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
