"""A small tree of an HTML page, its text blocks, and the alignment of two such trees."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import xxhash

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A new element of these ends an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
# Parts of a page that are never its main text, by element and by name.
ASIDE_TAGS = frozenset("head nav footer aside form button select iframe svg canvas object audio video dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu modal nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe toolbar "
    "ad-container ad-slot cookie-banner cookie-notice main-menu main-nav main-navigation nav-menu related-posts share-buttons "
    "site-footer site-header site-nav social-share".split()
)
MAIN_TAGS = ("article", "main")
# Deeper elements are put on this level of the tree, which bounds the recursion over it.
MAX_DEPTH = 60


@dataclass
class Node:
    """An element; ``blocks`` holds its own runs of text by their place among all blocks of the page."""

    tag: str
    children: list[Node] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)


@dataclass
class Element:
    """Which blocks, from ``start`` to before ``end``, an element holds; ``aside`` if its own name or class sets it apart."""

    tag: str
    aside: bool
    start: int
    end: int = 0


@dataclass
class Block:
    text: str
    aside: bool
    main: bool

    @property
    def key(self) -> int:
        return xxhash.xxh64_intdigest(self.text.encode("utf-8", "surrogatepass")) - 2**63


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    names = {n.lower() for found in NAMES.findall(attributes) for part in found for n in part.split()} if attributes else set()
    return tag in ASIDE_TAGS or (tag == "header" and not in_article) or bool(names & ASIDE_NAMES)


def _set_apart(blocks: list[Block], elements: list[Element]) -> None:
    """Marks the blocks inside elements that are set apart, but for elements that hold the page's main text themselves."""
    before = [0, *accumulate(len(block.text) for block in blocks)]
    articles = [e for e in elements if e.tag in MAIN_TAGS]
    article = max(articles, key=lambda e: before[e.end] - before[e.start], default=None)
    low, high = (article.start, article.end) if article else (0, len(blocks))
    change = [0] * (len(blocks) + 1)
    for e in elements:
        held = before[max(low, min(e.end, high))] - before[min(high, max(e.start, low))]
        around = 2 * held > before[high] - before[low] and (article or e.tag not in ASIDE_TAGS - {"form"})
        if e.aside and not around:
            change[e.start] += 1
            change[e.end] -= 1
    for block, depth in zip(blocks, accumulate(change), strict=False):
        block.aside = depth > 0


def parse(page: str) -> tuple[Node, list[Block]]:
    """Tree and text blocks of a page; broken markup is closed where the page ends."""
    root, blocks = Node("html"), []
    open_nodes, mains, parts = [root], [False], []
    elements, open_elements = [], [Element("html", False, 0)]
    depths: dict[str, list[int]] = {}  # where the open elements of each name are

    def close(depth: int) -> None:
        for element in reversed(open_elements[depth:]):
            element.end = len(blocks)
            depths[element.tag].pop()
        del open_nodes[depth:], mains[depth:], open_elements[depth:]

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            open_nodes[-1].blocks.append(len(blocks))
            blocks.append(Block(text, False, mains[-1]))

    at = 0
    for token in TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if token["end"]:
            if depths.get(tag):
                close(depths[tag][-1])
            continue
        while len(open_nodes) > 1 and open_nodes[-1].tag in CLOSES.get(tag, ()):
            close(len(open_nodes) - 1)
        if tag in VOID:
            continue
        node = Node(tag)
        elements.append(Element(tag, _is_aside(tag, token["attributes"], mains[-1]), len(blocks)))
        open_elements.append(elements[-1])
        depths.setdefault(tag, []).append(len(open_nodes))
        open_nodes[min(len(open_nodes), MAX_DEPTH - 1) - 1].children.append(node)
        open_nodes.append(node)
        mains.append(mains[-1] or tag in MAIN_TAGS)
    parts.append(page[at:])
    flush()
    close(1)
    _set_apart(blocks, elements)
    return root, blocks


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest order-preserving match of two trees, as its size and its pairs."""
    if a.tag != b.tag:
        return 0, []
    # Like children at both ends are matched directly; the table covers what is between.
    results = {}

    def matched(i: int, j: int) -> tuple[int, list]:
        if (i, j) not in results:
            results[i, j] = align(a.children[i], b.children[j])
        return results[i, j]

    rows, columns = len(a.children), len(b.children)
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    for i in range(1, rows + 1):
        for j in range(1, columns + 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + matched(i - 1, j - 1)[0])
    pairs, i, j = [(a, b)], rows, columns
    while i and j:
        size, below = matched(i - 1, j - 1)
        if size and best[i][j] == best[i - 1][j - 1] + size:
            pairs += below
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return best[rows][columns] + 1, pairs


def main_blocks(blocks: list[Block], template: set[int]) -> Iterator[str]:
    """The texts that are neither set apart by the markup nor part of the site's template."""
    has_main = any(block.main and not block.aside for block in blocks)
    for block in blocks:
        if not block.aside and (block.main or not has_main) and (not template or block.key not in template):
            yield block.text
