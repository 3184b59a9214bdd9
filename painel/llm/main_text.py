"""Main text of web pages by composite text density.

Every DOM node gets a density, its characters per tag, lowered where text sits
in links.  The subtree whose children's densities sum highest holds the
article.  It grows to the whole article element around it or, without one, to
hold its title and neighbours whose blocks of text are of comparable length.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>"""
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
#: One attribute: its name and its value, quoted or not.
ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
ARTICLE = frozenset(("article", "main"))
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that are parts of a text, never the whole of it.
PARAGRAPHS = frozenset((*HEADINGS, *"blockquote dd dl dt figcaption figure li ol p pre ul".split()))
#: Text beside the article belongs to it from this share of the article's mean block length.
BESIDE = 0.25
#: Elements that never hold article text, and those that don't outside an article.
ASIDE = frozenset("nav footer aside form button select dialog menu svg".split())
HEAD = frozenset(("header",))
#: Words in class, id or role that mark parts of a page other than its article, unless other words go with them.
ASIDE_LABELS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter notice"
    " notices pagination popup promo promoted recommended related replies reply search share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: Words that may go with them, since they only tell how or where a part is shown.
PLACE_LABELS = frozenset(
    "area article articles bar block body bottom box btn button buttons card center col column container content entry feed fixed"
    " float footer form global group header holder icons inner item items js left link links list main message middle mobile module"
    " outer overlay page panel post posts primary right row secondary section signup site slot small sticky stories text thread title"
    " toggle top trail unit user users view window wrap wrapper".split()
)
_CELLS = frozenset("caption object table td th".split())
_ROWS = frozenset("caption colgroup tbody td tfoot th thead tr".split())
_ENDS_P = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main menu nav ol p pre section summary table ul".split()
)
_ENDS_ITEM = _CELLS | _ENDS_P - frozenset("address dd div dt hr li p".split())
#: For a start tag, the open elements whose end it implies, and the elements beyond which it ends none.
IMPLIED_ENDS = {
    "li": [(frozenset(("li",)), _ENDS_ITEM | {"dd", "dt"})],
    "dt": [(frozenset(("dt", "dd")), _ENDS_ITEM | {"li"})],
    "dd": [(frozenset(("dt", "dd")), _ENDS_ITEM | {"li"})],
    "td": [(frozenset(("caption", "td", "th")), frozenset(("table", "tr")))],
    "th": [(frozenset(("caption", "td", "th")), frozenset(("table", "tr")))],
    "tr": [(_ROWS - {"tbody", "tfoot", "thead"}, frozenset("table tbody tfoot thead".split()))],
    **{tag: [(_ROWS, frozenset(("table",)))] for tag in ("tbody", "tfoot", "thead")},
}
for _tag in _ENDS_P:
    IMPLIED_ENDS.setdefault(_tag, []).append((frozenset(("p",)), _CELLS | _ENDS_P - {"p"}))


class Node:
    __slots__ = ("tag", "parent", "in_article", "left_out", "parts", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.in_article = tag in ARTICLE or parent is not None and parent.in_article
        self.left_out = parent is not None and parent.left_out
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def _names(attributes: str) -> list[str]:
    """The class names, id and role among an element's attributes."""
    found = ((name.lower(), a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes))
    return [label for name, value in found if name in ("class", "id", "role") for label in value.lower().split()]


def _marks_aside(name: str) -> bool:
    """Whether a class name or id is made up of aside words and words of place: ``related-box``, not ``related-work``."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    return not ASIDE_LABELS.isdisjoint(words) and ASIDE_LABELS.union(PLACE_LABELS).issuperset(words)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag in HEAD and not in_article:
        return True
    if tag in ("html", "body") or tag in HEADINGS or not attributes:
        return False
    if tag in ARTICLE:  # an article's labels may mention its comments; a comment may itself be an article
        return in_article and not ASIDE_LABELS.isdisjoint(_names(attributes))
    return any(map(_marks_aside, _names(attributes)))


class _Open:
    """The element being read and those around it, counted by tag.

    The counts, one for each table cell or table that is open, tell at once
    that a tag closes nothing, however many elements are open.
    """

    def __init__(self, root: Node):
        self.node = root
        self.in_page, self.in_table, self.in_cell = [Counter()], [Counter()], [Counter()]

    def enter(self, node: Node) -> None:
        self.node = node
        for counts, starts in ((self.in_page, ()), (self.in_table, ("table",)), (self.in_cell, _CELLS)):
            counts[-1][node.tag] += 1
            if node.tag in starts:
                counts.append(Counter((node.tag,)))

    def leave(self, node: Node) -> None:
        """Close ``node`` and all that is open inside it."""
        while True:
            closed, self.node = self.node, self.node.parent
            for counts, starts in ((self.in_page, ()), (self.in_table, ("table",)), (self.in_cell, _CELLS)):
                if closed.tag in starts:
                    counts.pop()
                counts[-1][closed.tag] -= 1
            if closed is node:
                return

    def nearest(self, tags: frozenset[str], beyond: frozenset[str]) -> Node | None:
        """The innermost open element with one of ``tags``, unless one of ``beyond`` is nearer."""
        counts = (self.in_cell if _CELLS <= beyond else self.in_table if "table" in beyond else self.in_page)[-1]
        if any(counts[tag] for tag in tags):
            node = self.node
            while node.parent is not None:
                if node.tag in tags:
                    return node
                if node.tag in beyond:
                    return None
                node = node.parent
        return None

    def before_start(self, tag: str) -> None:
        """Close what a start tag implies to have ended."""
        for ended, beyond in IMPLIED_ENDS.get(tag, ()):
            while (node := self.nearest(ended, beyond)) is not None:
                self.leave(node)

    def end(self, tag: str) -> None:
        """Close what an end tag ends; one without a start tag in reach changes nothing."""
        if tag in ARTICLE or tag == "table":
            beyond = frozenset()
        else:
            beyond = frozenset(("table",)) if tag in _ROWS else _CELLS
        node = self.nearest(frozenset((tag,)), beyond)
        if node is not None:
            self.leave(node)


def parse(page: str) -> Node:
    """DOM of a page without scripts, styles and the parts around its article.

    A part left out is followed like any other element, so it ends where a
    browser would end it, but it isn't among its parent's parts.
    """
    root, at = Node("body", None), 0
    open_elements = _Open(root)
    for m in TOKEN.finditer(page):
        node = open_elements.node
        if m.start() > at and not node.left_out:
            node.parts.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m["end"]:
            open_elements.end(tag)
            continue
        open_elements.before_start(tag)
        node = open_elements.node
        child, empty = Node(tag, node), tag in VOID or tag == "svg" and m["attributes"].endswith("/")
        if not node.left_out:
            child.left_out = tag not in VOID and _is_aside(tag, m["attributes"], node.in_article)
            gap = "" if tag == "svg" else " "
            node.parts.append(gap if child.left_out else child)
        if not empty:
            open_elements.enter(child)
    node = open_elements.node
    if at < len(page) and not node.left_out:
        node.parts.append(html.unescape(page[at:]))
    return root


def _nodes(root: Node) -> list[Node]:
    """All nodes, parents before children."""
    found = [root]
    for node in found:
        found.extend(p for p in node.parts if isinstance(p, Node))
    return found


def measure(root: Node) -> list[Node]:
    """Count characters, tags and links below every node and set its composite density."""
    nodes = _nodes(root)
    for node in reversed(nodes):
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            above = node.parent
            above.chars += node.chars
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    linked = root.link_chars / root.chars if root.chars else 0.0
    for node in nodes:
        if node.chars:
            tags, plain = max(node.tags, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + linked * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
            node.density = node.chars / tags * math.log(max(ratio, 1.0)) / math.log(base + 1)
    return nodes


def _block_chars(nodes: list[Node]) -> float:
    """Mean characters outside links per block of text, for the nodes of one subtree."""
    holds_text = lambda part: part.strip() if isinstance(part, str) else part.tag in INLINE and part.chars
    blocks = sum(node.tag not in INLINE and any(map(holds_text, node.parts)) for node in nodes)
    return (nodes[0].chars - nodes[0].link_chars) / max(blocks, 1)


def _heading_rank(nodes: list[Node]) -> int:
    """1 to 6 for the highest heading that isn't a link, 7 without any."""
    return min((HEADINGS.index(n.tag) + 1 for n in nodes if n.tag in HEADINGS and n.chars > n.link_chars), default=7)


def select(root: Node) -> Node:
    """The subtree that holds the article."""
    nodes = measure(root)
    total = lambda node: sum(p.density for p in node.parts if isinstance(p, Node))
    best = max(nodes, key=total)
    while best.parent is not None and (best.tag in INLINE or best.tag in PARAGRAPHS):
        best = best.parent  # paragraphs beside this one belong to the same text, however short
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    articles = [node for node in path if node.tag in ARTICLE]
    if articles:
        return articles[-1]
    inside = _nodes(best)
    enough, rank = max(BESIDE * _block_chars(inside), 1), _heading_rank(inside)
    chosen = best
    for node, parent in zip(path, path[1:]):
        grows, before, ranks = False, True, [rank]
        for part in parent.parts:
            if part is node:
                before = False
            elif isinstance(part, str):
                grows |= chosen is node and bool(part.strip())
            elif part.chars:
                beside = _nodes(part)
                ranks.append(_heading_rank(beside))
                grows |= _block_chars(beside) >= enough or before and ranks[-1] < rank
        if grows:
            chosen = parent
        rank = min(ranks)
    return chosen


def extract(page: str | None) -> str:
    """The article's text: blocks in page order, white space as single spaces; empty if there is none."""
    if not page:
        return ""
    pieces: list[str] = []
    stack: list[Node | str] = [select(parse(page))]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
            continue
        around = [] if part.tag in INLINE else [" "]
        stack.extend(reversed([*around, *part.parts, *around]))
    return " ".join("".join(pieces).split())


def extract_pages(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with a column ``main_text``, in place of any it has; a null or empty page has an empty one."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((extract(p.as_py()) for p in batch), pa.string())

    return pages.withColumn("main_text", text(page))
