"""The main text of web pages, found by scoring the tree of their elements.

Paragraphs pass points for their length and commas up to their ancestors, less
for the share of their text that is links.  The best container, or the marked
article around it, is kept with all that stands beside it, lists of links
excepted.  Parts that are never article text,
such as menus, forms and comments, are left out by their tag, role or class.
A form or a class does not count where it is around the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is no page text.
HIDDEN = "script style noscript template title textarea iframe object svg math canvas select button head".split()
# Elements that hold no article text.
ASIDE = "nav footer aside dialog menu".split()
# Elements that start a block of text of their own.
BLOCKS = (
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav aside ol p pre section summary table tbody td tfoot th thead tr ul dialog"
).split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
# Opening one of these closes an open element of the group that is nearer than the group's container.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}

ROLES = "navigation banner contentinfo complementary search alert dialog alertdialog menu menubar".split()
# Words in classes and ids that mark parts around the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widgets?)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that tell what a page has, not what the element is, such as "no-sidebar".
STATES = re.compile(r"(?<!\S)(?:no|has|with|without)[_-]\S+", re.IGNORECASE)
# Readers may write more than the author, so the length of such parts says nothing.
ANSWERS = re.compile(r"comment|disqus|replies|respond", re.IGNORECASE)

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)"
    # A quote opens a value only after an equals sign.
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*(?:\"[^\"]*(?:\"|$)|'[^']*(?:'|$))|[^>])*+)(?:>|$)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


class Link(str):
    """Text inside a link."""


@dataclass(eq=False)
class Node:
    """A block element, with its text runs and child blocks in page order."""

    tag: str
    parent: Node | None = None
    aside: bool = False
    # Whether it is, or is inside, an article or the main element.
    article: bool = False
    # If not 0, the element looks like a side part, unless those inside it have more than this share of the page's points.
    doubt: float = 0.0
    parts: list = field(default_factory=list)
    points: float = 0.0
    held: float = 0.0
    score: float = 0.0

    @property
    def linked(self) -> int:
        """Length of the element's own text inside links."""
        return sum(len(p) for p in self.parts if isinstance(p, Link))

    def runs(self) -> Iterator[str]:
        """Blocks of text of this element and those inside it, with single spaces."""
        stack, text = [iter([*self.parts, None])], []
        while stack:
            part = next(stack[-1], stack)
            if part is stack:
                stack.pop()
            elif isinstance(part, str):
                text.append(part)
            else:
                if run := " ".join(unescape("".join(text)).split()):
                    yield run
                text = []
                if part is not None and not part.aside:
                    stack.append(iter([*part.parts, None]))


def _side(tag: str, attributes: str, inside_article: bool) -> tuple[bool, float]:
    """Whether an element is a side part for certain, and its ``doubt``."""
    if tag in ASIDE or tag == "header" and not inside_article:
        return True, 0.0
    doubt = 0.5 if tag == "form" else 0.0
    if not attributes.strip():
        return False, doubt
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display:\s*none", found.get("style", "")):
        return True, 0.0
    named = STATES.sub("", f"{found.get('class', '')} {found.get('id', '')}")
    if found.get("role") in ROLES or tag == "article" and re.search(r"\bcomment", named, re.IGNORECASE):
        return True, 0.0
    if tag not in ("html", "body", "article", "main") and MARKS.search(named):
        doubt = 1.0 if ANSWERS.search(named) else 0.5
    return False, doubt or 0.5 * (found.get("role") == "form")


def parse(html: str) -> list[Node]:
    """All block elements in page order, the root first; missing and stray end tags are tolerated."""
    node = root = Node("html")
    nodes, at, links = [root], 0, 0
    # How many elements of each tag are open, so that none is searched for in vain.
    opened = Counter()

    def leave(to: Node) -> None:
        nonlocal node
        while node is not to:
            opened[node.tag] -= 1
            node = node.parent

    def add(text: str) -> None:
        node.parts.append(Link(text) if links else text)

    while found := TOKEN.search(html, at):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        if not found["tag"]:
            if found[0].startswith("<![CDATA["):
                add(found[0][9:].removesuffix("]]>").replace("&", "&amp;"))
            continue
        tag = found["tag"].lower()
        if tag == "br" or tag == "hr":
            add(" ")
        elif tag in HIDDEN and not found["close"]:
            if tag == "head":
                continue
            if not found["rest"].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "a":
            links = 0 if found["close"] else 1
        elif tag in BLOCKS:
            if found["close"]:
                if opened[tag]:
                    above = node
                    while above.tag != tag:
                        above = above.parent
                    leave(above.parent)
                    links = 0
                continue
            if node.tag == "p":
                leave(node.parent)
            elif tag in CLOSES and any(opened[t] for t in CLOSES[tag]):
                above = node
                while above is not root and above.tag not in CONTAINERS[tag] and above.tag not in CLOSES[tag]:
                    above = above.parent
                if above.tag in CLOSES[tag]:
                    leave(above.parent)
                    if tag == "tr" and node.tag == "tr":
                        leave(node.parent)
            if tag in ("html", "body"):
                continue
            aside, doubt = _side(tag, found["rest"], node.article)
            child = Node(tag, node, node.aside or aside, node.article or tag in ("article", "main"), doubt)
            opened[tag] += 1
            node.parts.append(child)
            nodes.append(child)
            node = child
    if at < len(html):
        add(html[at:])
    return nodes


def _points(node: Node) -> float:
    """Points of an element's own text."""
    text = "".join(p for p in node.parts if isinstance(p, str)).strip()
    if node.aside or not text:
        return 0.0
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(node.linked / len(text), 1))


def _settle_doubts(nodes: list[Node]) -> None:
    """Make side parts of the doubtful elements, except those around the main element or the longest article, or else most points."""
    total, answers = 0.0, set()
    for node in nodes:
        node.points = _points(node)
        if node.doubt == 1 or node.parent in answers:
            answers.add(node)
        else:
            total += node.points
    marked = [n for n in nodes if n.tag in ("article", "main") and not n.aside]
    for node in reversed(nodes):
        if not marked and node.doubt < 1 and node.held > node.doubt * total:
            node.doubt = 0.0
        if node.parent is not None and not node.doubt:
            node.parent.held += node.held + node.points
    longest = max((n for n in marked if n.tag == "article"), key=lambda n: n.held + n.points, default=None)
    cleared = set()
    for node in [longest, *(n for n in marked if n.tag == "main")]:
        while node is not None and node not in cleared:
            cleared.add(node)
            node.doubt, node = 0.0, node.parent
    for node in nodes:
        node.aside = node.aside or node.doubt > 0 or node.parent is not None and node.parent.aside


def _pass_points(nodes: list[Node]) -> None:
    """Score the ancestors of every paragraph: its parent in full, the next by half, the others by less."""
    for node in nodes:
        if node.aside or not node.points:
            continue
        above, share = node.parent or node, 1.0
        for depth in range(2, 7):
            above.score += node.points * share
            if above.parent is None:
                break
            above, share = above.parent, 1 / depth if depth == 2 else 1 / (3 * (depth - 1))


def _mostly_links(parts: list) -> bool:
    """Whether more than half of the text of these parts and those inside them is links."""
    stack, text, linked = [*parts], 0, 0
    while stack:
        part = stack.pop()
        if isinstance(part, Node):
            stack.extend([] if part.aside else part.parts)
        else:
            text += len(part.strip())
            linked += len(part.strip()) * isinstance(part, Link)
    return 2 * linked > text


def _with_siblings(best: Node) -> Node:
    """The parent of the best container, without its other parts that are mostly links."""
    if best.parent is None:
        return best
    kept = Node(best.parent.tag)
    for own, run in groupby(best.parent.parts, key=lambda p: p if isinstance(p, Node) else None):
        run = list(run)
        if own is best or not _mostly_links(run):
            kept.parts.extend(run)
        else:
            kept.parts.append(Node("div"))
    return kept


def main_text(html: str | None) -> str:
    """The article text of a page, a line per block; empty without one."""
    nodes = parse(html or "")
    _settle_doubts(nodes)
    _pass_points(nodes)
    # If the page marks an article with any text, the best container lies inside.
    inside = [n for n in nodes if n.article and not n.aside and n.score + n.points > 0]
    best = max(inside or nodes, key=lambda n: n.score)
    if not inside and best.score <= 0:
        return ""
    above = best
    while above is not None:
        # A marked article counts as a whole.
        best = above if above.tag in ("article", "main") else best
        above = above.parent
    return "\n".join(_with_siblings(best).runs())


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page's ``html``.

    A null or empty page, or one without an article, has an empty text.
    Repeated rows are kept.  Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    columns = [F.col("page_id").cast("long").alias("page_id"), *(F.col(c).cast("string").alias(c) for c in ("url", "html"))]
    return pages.select(columns).mapInArrow(extract, "page_id long, url string, text string")
