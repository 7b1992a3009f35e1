"""Main text of web pages, cut from its surroundings by minimum cut.

A page becomes a row of text blocks.  What the page says about a block (its
elements and class names) and what a classifier makes of its text add up to the
cost of calling it content or boilerplate, the capacities to the two terminals.
Blocks that follow each other or share a parent are tied by smoothness edges, the
stronger the nearer they are in the document tree.  The minimum cut is the
cheapest labelling.

The classifier is fitted on a sample of the pages themselves: blocks inside
``article`` or ``main`` against blocks inside ``nav``, ``footer`` and their like.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages, and their longest source, that the classifier is fitted on.
SAMPLE_PAGES, SAMPLE_CHARS = 1000, 50_000

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content is no text of the page.
_HIDDEN = frozenset("script style template noscript iframe svg math object textarea select title canvas audio video".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
# Elements and names that mark boilerplate, whatever they stand in or hold.
_ASIDE = frozenset("nav footer aside form dialog menu button".split())
_REMARKS = frozenset("comment comments disqus reply replies respond".split())
# Names that mark boilerplate unless an article or main element lies within.
_AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs cookie cookies consent copyright footer gdpr login menu modal "
    "nav navbar navigation newsletter notice notices pagination popup promo promotion related share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
# Names of adverts, which are no part of an article that they stand in, whatever they say.
_ADVERTS = frozenset("ad ads advert adverts advertisement advertisements advertising sponsor sponsored".split())
# A name such as "has-sidebar" tells what an element holds, not what it is.
_HOLDS = frozenset("container has layout page with wrapper".split())
_WITHIN = frozenset("article content entry main post story".split())
# What a role adds to the cost of the other label.  Elements (-2 and 2) settle it; names
# are chosen freely, so a block's text and its neighbours can outweigh them.
_PULL = {-2: -8.0, -1: -2.0, 0: 0.0, 1: 2.0, 2: 8.0}


@dataclass
class Block:
    """A block's text, how much of it is linked, what its elements say (a key of ``_PULL``), and where it stands in the tree."""

    text: str
    linked: int
    role: int
    parent: int
    depth: int


def _role(tag: str, attributes: str, role: int) -> int:
    """An element's role from its parent's; -2 is boilerplate for good."""
    if role == -2 or tag in _ASIDE:
        return -2
    names = set()
    if attributes and tag not in ("body", "html"):
        for value in _NAMES.findall(attributes):
            names.update(x.lower() for x in _PARTS.findall(value))
    if names & _REMARKS:
        return -2
    if tag in ("article", "main"):
        return 2
    if names & _ADVERTS and role == 2 and not names & _HOLDS:
        return -2
    if names & _AROUND and not names & _HOLDS:
        return 0 if role == 2 else -1  # within an article, its text decides
    if tag == "header" and role < 1:
        return -1
    return 1 if names & _WITHIN and role == 0 else role


def blocks(source: str) -> list[Block]:
    """The page's text in blocks, in page order, white space turned into single blanks."""
    found: list[Block] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, role, number
    text: list[str] = []
    linked = number = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                found.append(Block(joined, linked, stack[-1][1], stack[-1][2], len(stack)))
            text.clear()
        linked = 0

    while match := _MARKUP.search(source, at):
        if match.start() > at:
            text.append(source[at : match.start()])
            linked += (match.start() - at) * in_link
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        ends, attributes = match[1] or match[4], match[3] or match[6] or ""
        if tag in _INLINE:
            if tag == "a":
                in_link = not ends
            continue
        if tag == "br":
            text.append(" ")
            continue
        if ends:
            if any(x[0] == tag for x in stack):
                close()
                while stack.pop()[0] != tag:
                    pass
                in_link = False
            continue
        if tag in _HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        close()
        if stack[-1][0] == "p" or tag == stack[-1][0] and tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            stack.pop()  # its end tag may be left out
        if tag not in _VOID and not attributes.endswith("/"):
            number += 1
            stack.append((tag, _role(tag, attributes, stack[-1][1]), number))
    text.append(source[at:])
    close()
    return found


def text_features(found: list[Block]) -> np.ndarray:
    """What a block's own text looks like: length, links, sentence marks, a row for each block."""
    rows = [(len(b.text), b.linked, b.text.count(" "), b.text.count(".") + b.text.count(","), b.text[-1] in ".!?") for b in found]
    x = np.array(rows, float).reshape(-1, 5)
    size = np.maximum(x[:, 0], 1)
    return np.column_stack([np.log(size), np.minimum(x[:, 1] / size, 1), np.log1p(x[:, 2]), x[:, 3] / (x[:, 2] + 1), x[:, 4], np.ones(len(x))])


def fit(pages: list[str]) -> np.ndarray:
    """Weights of a logistic classifier for the text of blocks whose elements tell what they are."""
    known = [b for page in pages for b in blocks(page) if b.role]
    x, y = text_features(known), np.array([b.role > 0 for b in known], bool)
    theta = np.zeros(6)
    if y.all() or not y.any():
        return np.array([0.5, -4.0, 0.0, 0.0, 0.5, -2.0])  # long unlinked text
    weight = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum())
    for _ in range(25):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = (weight * (y - p)) @ x - 1e-3 * theta
        theta += np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(6), slope), -3, 3)
    return theta


def minimum_cut(pull: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source.

    ``pull`` is a node's capacity from the source (positive) or to the sink
    (negative).  A node pulled harder than all its undecided edges could pull is
    settled at once and passes its edges on as pull; flow is pushed along
    shortest paths through the nodes that remain.
    """
    n = len(pull)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, c in edges:
        near[a][b] = near[a].get(b, 0.0) + c
        near[b][a] = near[b].get(a, 0.0) + c
    pull, side = list(pull), [0] * n
    waiting = deque(range(n))
    while waiting:
        k = waiting.popleft()
        if side[k] == 0 and abs(pull[k]) > sum(c for j, c in near[k].items() if side[j] == 0):
            side[k] = 1 if pull[k] > 0 else -1
            for j, c in near[k].items():
                if side[j] == 0:
                    pull[j] += side[k] * c
                    waiting.append(j)
    open_ = [k for k in range(n) if side[k] == 0]
    rest = {k: {j: c for j, c in near[k].items() if side[j] == 0} for k in open_}
    while True:
        before = {k: -1 for k in open_ if pull[k] > 1e-9}
        queue, end = deque(before), -1
        while queue and end < 0:
            k = queue.popleft()
            for j, c in rest[k].items():
                if c > 1e-9 and j not in before:
                    before[j] = k
                    queue.append(j)
                    if pull[j] < -1e-9:
                        end = j
                        break
        if end < 0:
            return [side[k] > 0 or k in before for k in range(n)]
        path = [end]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        flow = min(-pull[end], pull[path[-1]], *(rest[b][a] for a, b in zip(path, path[1:], strict=False)))
        pull[end] += flow
        pull[path[-1]] -= flow
        for a, b in zip(path, path[1:], strict=False):
            rest[b][a] -= flow
            rest[a][b] += flow


def main_text(source: str, weights: np.ndarray) -> str:
    """The page's content blocks, joined by line breaks."""
    found = blocks(source)
    if not found:
        return ""
    pull = [float(z) + _PULL[b.role] for z, b in zip(np.clip(text_features(found) @ weights, -3, 3), found, strict=True)]
    edges, last = [], {}
    for k, b in enumerate(found):
        if k:
            apart = abs(b.depth - found[k - 1].depth) + (b.parent != found[k - 1].parent)
            edges.append((k - 1, k, 1 / (1 + apart)))
        if last.get(b.parent, k - 1) < k - 1:
            edges.append((last[b.parent], k, 0.5))
        last[b.parent] = k
    return "\n".join(b.text for b, stays in zip(found, minimum_cut(pull, edges), strict=True) if stays)


def extract_main_text(pages: DataFrame, sample: int = SAMPLE_PAGES, most_chars: int = SAMPLE_CHARS) -> DataFrame:
    """Each row's ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null or empty pages, and pages of boilerplate alone, have an empty text.
    The classifier learns from at most ``sample`` pages of up to ``most_chars``.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    drawn = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).distinct()
    known = pages.filter(F.length("html") <= most_chars).join(F.broadcast(drawn), "page_id").select("page_id", "html").orderBy("page_id").limit(sample)
    weights = fit([row.html for row in known.collect()])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), weights) for x in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    rows = pages.mapInArrow(extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
