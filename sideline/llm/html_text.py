"""The main text of web pages by boosted trees over the nodes of the page.

Every element is described by its tag, the words in its class, id and role, those
of its ancestors, the text and link density of its subtree, its depth and its place
among its siblings. Gradient-boosted trees give the chance that it belongs to the
main text. Decoding then picks the likeliest choice for the whole page in which
nothing is kept below an element that is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sideline.llm.layouts import labelled_pages

TRAINING_PAGES = 400
TREES = 20
DEPTH = 4
BATCH_NODES = 20_000

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NEVER = set("head script style noscript template iframe object svg canvas select textarea button title".split())
_KINDS = [{"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "dialog", "fieldset"}, {"article", "main"}, {"section"}, {"div"}, {"ul", "ol", "dl"}, {"p", "blockquote", "pre", "figure", "table"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, _INLINE, {"html", "body"}]
_MAIN_TOKENS = set("article body content entry main post story text".split())
_OTHER_TOKENS = set(
    "ad ads advert advertisement alert author banner bar bio breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer form gdpr header login masthead menu meta modal nav navbar navigation newsletter notice outbrain pager pagination popup promo "
    "promoted recommended related reply respond search share sharing sidebar signup social sponsor sponsored subscribe taboola tags toolbar "
    "topbar widget widgets".split()
)
_TOKEN = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Node:
    """An element: its children and pieces of text in page order."""

    __slots__ = ("children", "depth", "main", "other", "parent", "parts", "tag", "truth")

    def __init__(self, tag: str, attributes: list, parent: Node | None):
        words = " ".join(value for name, value in attributes if name in ("class", "id", "role") and value)
        tokens = set(_TOKEN.findall(_CAMEL.sub(" ", words).lower())) if words else set()
        self.tag, self.parent, self.parts, self.children = tag, parent, [], []
        self.depth = parent.depth + 1 if parent else 0
        self.main, self.other = len(tokens & _MAIN_TOKENS), len(tokens & _OTHER_TOKENS)
        self.truth = next((value for name, value in attributes if name == "data-keep"), None)


class _Builder(HTMLParser):
    """Builds the tree, closing what pages leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = self.at = Node("html", [], None)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in _CLOSES_PARAGRAPH:
            self._close({"p"}, _CLOSES_PARAGRAPH - {"p"})
        if tag in _SAME_LEVEL:
            self._close(_SAME_LEVEL[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in _VOID:
            # Of the tags without content, only these break a word.
            self.at.parts.append(" " if tag in ("br", "hr") else "")
            return
        node = Node(tag, attrs, self.at)
        self.at.children.append(node)
        self.at.parts.append(node)
        self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close({tag}, set() if tag in _CLOSES_PARAGRAPH else {"article", "main", "section", "div", "td", "th"})

    def handle_data(self, data):
        self.at.parts.append(data)

    def _close(self, tags: set, walls: set) -> None:
        """Close the nearest open element of ``tags``, unless a wall is nearer."""
        node = self.at
        while node is not self.top and node.tag not in walls:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent


def parse(html: str | None) -> Node:
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.top


def nodes_of(top: Node) -> list[Node]:
    """All elements that may hold main text, parents first."""
    found, at = [top], 0
    while at < len(found):
        found.extend(child for child in found[at].children if child.tag not in _NEVER)
        at += 1
    return found


def describe(nodes: list[Node]) -> np.ndarray:
    """Features of the nodes of one page, one row each."""
    place = {id(node): i for i, node in enumerate(nodes)}
    text, links, tags = np.zeros(len(nodes)), np.zeros(len(nodes)), np.ones(len(nodes))
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        text[i] += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.tag == "a":
            links[i] = text[i]
        if node.parent:
            up = place[id(node.parent)]
            text[up] += text[i]
            links[up] += links[i]
            tags[up] += tags[i]
    above = np.zeros((len(nodes), 3))
    rows = []
    for i, node in enumerate(nodes):
        count, share = 1, 1.0
        if node.parent:
            up, siblings = place[id(node.parent)], node.parent.children
            count, share = len(siblings), text[i] / max(1.0, text[up])
            above[i] = above[up] + (node.parent.main, node.parent.other, node.parent.tag in ("nav", "aside", "footer", "header", "form"))
        rows.append([node.main, node.other, node.depth, count, share, np.log1p(text[i]), links[i] / max(1.0, text[i]), text[i] / tags[i], *(node.tag in kind for kind in _KINDS), *above[i]])
    return np.array(rows, dtype=np.float64)


class Trees:
    """Boosted trees as flat arrays, to be evaluated for many nodes at once."""

    def __init__(self, model: GBTClassificationModel):
        self._feature, self._limit, self._next, self._value, self._roots = [], [], [], [], []
        for tree, weight in zip(model._call_java("trees"), model.treeWeights, strict=True):
            self._roots.append(self._add(tree.rootNode(), weight))
        self._feature, self._limit, self._next, self._value = map(np.array, (self._feature, self._limit, self._next, self._value))

    def _add(self, node, weight: float) -> int:
        at = len(self._feature)
        leaf = node.subtreeDepth() == 0
        self._feature.append(0 if leaf else node.split().featureIndex())
        self._limit.append(0.0 if leaf else node.split().threshold())
        self._value.append(weight * node.prediction())
        self._next.append((at, at))
        if not leaf:
            self._next[at] = (self._add(node.leftChild(), weight), self._add(node.rightChild(), weight))
        return at

    def chance(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self._roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = self._next[at, (rows[every, self._feature[at]] > self._limit[at]).astype(int)]
            total += self._value[at]
        return 1 / (1 + np.exp(-2 * total))


def decode(nodes: list[Node], chance: np.ndarray) -> set[int]:
    """The nodes to keep: the likeliest choice in which the top is kept and no node
    is kept below a dropped one."""
    place = {id(node): i for i, node in enumerate(nodes)}
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chance), np.log(1 - chance)
    for i in range(len(nodes) - 1, 0, -1):
        up = place[id(nodes[i].parent)]
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = {id(nodes[0])}
    for i, node in enumerate(nodes[1:], 1):
        if keep[i] >= drop[i] and id(node.parent) in kept:
            kept.add(id(node))
    return kept


def text_of(top: Node, kept: set[int]) -> str:
    """The text of the kept nodes in page order: white space within a block is one
    space, and so is the gap between blocks."""
    out, todo = [], [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif id(part) in kept:
            gap = [] if part.tag in _INLINE else [" "]
            todo.extend([*gap, *reversed(part.parts), *gap])
        elif part.tag not in _INLINE:
            out.append(" ")
    return " ".join("".join(out).split())


def fit_extractor(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Fit the trees on the nodes of ``pages`` labelled layouts."""
    rows = []
    for html in labelled_pages(pages):
        nodes = nodes_of(parse(html))
        truth = {}
        for node in nodes:
            truth[id(node)] = node.truth != "no" and (node.parent is None or truth[id(node.parent)])
        rows += [(x.tolist(), float(truth[id(node)])) for x, node in zip(describe(nodes), nodes, strict=True)]
    frame = spark.createDataFrame(pd.DataFrame(rows, columns=["x", "label"]), "x array<double>, label double")
    frame = frame.select(array_to_vector("x").alias("features"), "label").coalesce(1)
    return Trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5).fit(frame))


def main_text(html: Column, trees: Trees) -> Column:
    """The main text of a page. Null, empty and text-free pages give an empty text."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            out, held, size = [], [], 0
            for at, html in enumerate(pages):
                top = parse(html)
                held.append((top, nodes_of(top)))
                size += len(held[-1][1])
                if size >= BATCH_NODES or at == len(pages) - 1:
                    chance = trees.chance(np.concatenate([describe(nodes) for _, nodes in held]))
                    cuts = np.cumsum([len(nodes) for _, nodes in held])[:-1]
                    out += [text_of(top, decode(nodes, part)) for (top, nodes), part in zip(held, np.split(chance, cuts), strict=True)]
                    held, size = [], 0
            yield pd.Series(out, dtype=object)

    return run(html)
