"""The main text of web pages, by scoring the page's tree.

Menus, footers, adverts and the like are dropped by tag or by the names in
their class and id, unless they turn out to wrap the article. Every block of text left passes points, for its length and
its commas and less the share that is links, in full to its parent and by half
to the parent above. The element with the most points holds the article;
siblings belong to it too if they have a fair share of its points, are
headings or loose text, or hold text of their own that is hardly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import in_short_batches, read_table

DROPPED = frozenset("head title script style noscript template button select textarea iframe svg canvas object".split())
#: Elements beside the article, unless they wrap it.
BESIDE = frozenset("nav header footer aside form dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
WHOLE = frozenset(("html", "body", "main", "article"))
#: Elements that an element of the same kind, or for paragraphs any block, ends without an end tag.
ENDED_BY_LIKE = frozenset("li dt dd tr td th option".split())
#: Names in a class or id that mark what isn't part of the article, alone or with words for a place or a part;
#: other words, as in has-sidebar, describe the element's surroundings.
ASIDE = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|post|entry|article|user)[-_])*"
    r"(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|breadcrumbs?|comments?|disqus|respond|cookies?|consent|notice|popup|modal|newsletter"
    r"|menu|nav|navigation|navbar|sidebar|footer|header|masthead|related|recommended|share|sharing|social|subscribe|widget|toolbar|pagination|pager)"
    r"(?:[-_](?:ads?|banner|bar|box|block|buttons?|links?|list|items?|menu|nav|notice|posts?|articles?|section|area|form|signup|widget|left|right|top|bottom|\d+))*(?:$|\s)"
)
#: Words that mark adverts, comments and the like wherever they stand in a name, as in ad-slot or reader-comments.
#: Such elements never wrap the article.
TELLING = re.compile(
    r"(?:ads?|adsby[a-z]+|adverts?|advertis[a-z]+|adsense|sponsor[a-z]*|promos?|promot(?:ed|ions?)|comments?|comment(?:list|body|box|form|area|section|ers?|thread)s?|disqus"
    r"|cookies?|gdpr|consent|newsletters?|related|recommended|recommendations|social|sharing|subscribe|subscription|breadcrumbs?|popup|modal)"
)
#: Words that mark what often stands beside the article, but may also wrap it.
PLACED = frozenset("sidebar sidebars navbar navigation".split())
#: A name with one of these words tells what the element has or lacks, not what it is.
HAVING = frozenset("has no not with without free enabled disabled open closed off".split())
SIBLING_SHARE = 0.2
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: A sibling with this many characters is text, if less than this share of it is links; a shorter one must be sentences without links.
SIBLING_CHARS, SIBLING_LINKS = 80, 0.25


def _words_of_names(names: str) -> Iterator[str]:
    """The words of every class and id that says what its element is."""
    for name in names.split():
        words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower())
        if HAVING.isdisjoint(words):
            yield from words


class Node:
    """An element of the page: its texts and elements in order, and its points.

    ``block`` is the element or, for inline ones, the block around it;
    ``linked`` tells whether a link stands between the two.
    """

    __slots__ = ("tag", "parent", "parts", "points", "dropped", "beside", "foreign", "block", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.parts: list[Node | str] = []
        self.points = 0.0
        self.beside = self.foreign = False
        inline = tag in INLINE and parent is not None
        self.block: Node = parent.block if inline else self
        self.linked: bool = inline and (tag == "a" or parent.linked)


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]  # each after its parent
        self.open: Counter[str] = Counter()  # elements around the current place

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.at.parts.append(" ")
            elif tag == "hr":
                self.at.parts.append(Node(tag, self.at, False))
            return
        if tag not in INLINE:
            self._close_open("p", ("article", "section", "div", "td", "body"))
        if tag in ENDED_BY_LIKE:
            self._close_open(tag, ("ul", "ol", "dl", "table", "select"))
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        node = Node(tag, self.at, self.at.dropped or tag in DROPPED)
        if not node.dropped and named and tag not in WHOLE:
            words = list(_words_of_names(named))
            node.foreign = any(TELLING.fullmatch(word) for word in words)
            node.beside = node.foreign or not PLACED.isdisjoint(words) or ASIDE.search(named.lower()) is not None
        node.beside = node.beside or not node.dropped and tag in BESIDE
        if not node.dropped:
            self.nodes.append(node)
        self.at.parts.append(node)
        self.at = node
        self.open[tag] += 1

    def _close(self, node: Node) -> None:
        """End an element and all that is open in it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close_open(self, tag: str, within: tuple[str, ...]) -> None:
        node = self.at
        while self.open[tag] and node.parent is not None and node.tag not in within:
            if node.tag == tag:
                self._close(node)
                return
            node = node.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while self.open[tag] and node.parent is not None:
            if node.tag == tag:
                self._close(node)
                return
            node = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.parts.append(data)


def _drop_what_is_beside(nodes: list[Node]) -> None:
    """Drop the elements beside the article, but not those that wrap it.

    An element wraps the article if it holds an article or main element or
    most of the page's text, and there is no article elsewhere. Adverts and
    comments don't wrap it, however long they are.
    """
    if not any(node.beside for node in nodes):
        return
    chars: dict[Node, int] = {}  # text below, without that of elements beside the article
    holds: set[Node] = set()
    for node in reversed(nodes):
        chars[node] = chars.get(node, 0) + sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.parent is not None:
            if not node.beside:
                chars[node.parent] = chars.get(node.parent, 0) + chars[node]
            if node in holds or node.tag in ("article", "main"):
                holds.add(node.parent)
    total = chars[nodes[0]] + sum(chars[node] for node in nodes if node.beside)
    outer: dict[Node, Node | None] = {}  # the outermost article around each element
    inner: dict[Node, Node | None] = {}  # the innermost article or main element around it
    covered: set[Node] = set()
    for node in nodes:
        above = node.parent
        outer[node] = (above and outer[above]) or (node if node.tag == "article" else None)
        inner[node] = node if node.tag in ("article", "main") else above and inner[above]
        if node.beside or above in covered:
            covered.add(node)
    free = {node for node in nodes if outer[node] is node and node not in covered and chars[node]}
    for node in nodes:
        if node.beside:
            around = inner[node]
            elsewhere = free - {outer[node]} if len(free) < 2 else free
            enough = around is not None and around not in covered and chars[around] >= chars[node] > 0
            node.dropped = bool(elsewhere) or enough or not (node in holds or 2 * chars[node] > total and not node.foreign)


def _walk(root: Node) -> Iterator[tuple[Node, str, bool]]:
    """Texts below an element in page order, with the element each is in and whether a new block begins."""
    stack: list[tuple[Node, int]] = [(root, 0)]
    breaks = True
    while stack:
        node, place = stack.pop()
        if place == 0 and node.tag not in INLINE:
            breaks = True
        while place < len(node.parts):
            part = node.parts[place]
            place += 1
            if isinstance(part, Node):
                if not part.dropped:
                    stack += [(node, place), (part, 0)]
                    break
            else:
                yield node, part, breaks
                breaks = False
        else:
            if node.tag not in INLINE:
                breaks = True


def _blocks(root: Node) -> list[tuple[Node, str, int]]:
    """Blocks of text below an element: the block's element, its text, and how much of it is links."""
    found: list[tuple[Node, list[str], int]] = []
    for node, text, breaks in _walk(root):
        if breaks:
            found.append((node.block, [], 0))
        owner, texts, links = found[-1]
        texts.append(text)
        found[-1] = (owner, texts, links + len(text) * node.linked)
    joined = ((node, " ".join("".join(texts).split()), links) for node, texts, links in found)
    return [block for block in joined if block[1]]


def _siblings(container: Node) -> Iterator[Node]:
    """Blocks right below an element in page order; loose text between them counts as one block of the element's kind."""
    loose: Node | None = None
    for part in container.parts:
        if isinstance(part, str) or part.tag in INLINE:
            if loose is None:
                loose = Node("", container, False)
            loose.parts.append(part)
            continue
        if loose is not None:
            yield loose
            loose = None
        if not part.dropped:
            yield part
    if loose is not None:
        yield loose


def _belongs(sibling: Node, blocks: list[tuple[Node, str, int]], enough: float) -> bool:
    """Whether a sibling of the best element is part of the article."""
    chars, links = sum(len(text) for _, text, _ in blocks), sum(links for *_, links in blocks)
    if sibling.points >= enough or not chars:
        return True
    if sibling.tag in HEADINGS or not sibling.tag or chars >= SIBLING_CHARS:
        return links < SIBLING_LINKS * chars
    return not links and blocks[-1][1].endswith((".", "!", "?", ":", "…", "。"))


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block of text; empty if there is none.

    A ``header`` element goes also within an article, with what stands in it.
    Of several articles side by side, the one with the most points is returned.
    """
    if not html:
        return ""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and html[last + 1 : last + 2] not in ("", " "):
        html = html[:last]  # the page breaks off within a tag
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_what_is_beside(tree.nodes)
    scored: list[Node] = []
    for node, text, links in _blocks(tree.root):
        points = (1 + text.count(",") + len(text) / 100) * (1 - min(links / len(text), 1))
        for holder, share in ((node.parent or node, 1.0), ((node.parent or node).parent, 0.5)):
            if holder is not None:
                holder.points += points * share
                scored.append(holder)
    best = max(scored, key=lambda node: node.points, default=None)
    if best is None:
        return ""
    node = best
    while node is not None:
        if node.tag in ("article", "main"):
            return "\n".join(text for _, text, _ in _blocks(node))
        node = node.parent
    if best.parent is None or best.tag in INLINE:
        return "\n".join(text for _, text, _ in _blocks(best))
    found = [(part, _blocks(part)) for part in _siblings(best.parent)]
    return "\n".join(text for part, blocks in found if part is best or _belongs(part, blocks, SIBLING_SHARE * best.points) for _, text, _ in blocks)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"]
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``(page_id, url, html)``.

    White space within a block becomes one space, and blocks are joined by one
    line feed. Null and empty pages, and pages without text, give an empty
    text. Repeated rows are extracted one by one; other columns are ignored.
    """
    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html"]
    return in_short_batches(pages).select(columns).mapInArrow(_extract_batches, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
