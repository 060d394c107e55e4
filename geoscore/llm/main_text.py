"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text between block-level tags. A linear
classifier gives each block a cost for either label, from the tags, names and
attributes around it, its length and its links. These costs become the
capacities to the two terminals of a flow network. Blocks that follow each
other or share a parent in the page are tied by smoothness edges. The minimum
cut then separates content from boilerplate as cheaply as possible, so a short
line inside an article follows its neighbours.

Character references are decoded and white space inside a block becomes one
space; the kept blocks are joined by one space in page order. A null or empty
page, and one without content, has the empty text. Unclosed and cut-off tags
are read as far as they go.
"""

from __future__ import annotations

import html
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geoscore.llm.common import map_texts, read

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|select|object)\b[^>]*>.*?(?:</(?P=raw)[^>]*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S | re.I)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr img".split())
_VOID = set("br hr img input meta link area base col embed source track wbr".split())
_OWN_CLOSE = set("p li td th tr dt dd option".split())
_ASIDE = set("nav footer aside form menu dialog button".split())
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_BAD_NAME = re.compile(
    r"(?<![a-z])(?!(?:has|with|no)[-_])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav|navbar|navigation|side-?bar|footer|"
    r"site-?header|page-?header|masthead|breadcrumbs?|cookies?|consent|notices?|alert|pop-?up|modal|overlay|subscribe|"
    r"newsletter|sign-?up|login|search|share|sharing|social|related|recommended|comments?|respond|replies|disqus|widget|"
    r"pagination|pager|copyright|legal|toolbar|complementary|contentinfo)(?![a-z])", re.I)
_GOOD_NAME = re.compile(r"(?<![a-z])(?:article|content|entry|post|story|main|body|text)(?![a-z])", re.I)
_NOTICE = re.compile(r"^\s*(?:©|\(c\)\s|copyright\b)|all rights reserved", re.I)
STRONG = 8.0
NEXT_TO, SIBLING = 0.3, 0.7


class Block:
    __slots__ = ("text", "parent", "score")

    def __init__(self, text: str, parent: int, score: float):
        self.text, self.parent, self.score = text, parent, score


def _surroundings(name: str, attrs: str, outer: tuple[int, bool, bool]) -> tuple[bool, bool]:
    """Whether an element lies in boilerplate, and whether in an article, given the element around it."""
    _, aside, article = outer
    found = " ".join(a or b or c for a, b, c in _NAMES.findall(attrs)) if attrs else ""
    named = name not in ("html", "body", "main", "article") and bool(_BAD_NAME.search(found))
    aside = aside or name in _ASIDE or (name == "header" and not article) or named or bool(attrs and _HIDDEN.search(attrs))
    return aside, article or (not aside and (name in ("article", "main") or bool(_GOOD_NAME.search(found))))


def blocks(page: str) -> list[Block]:
    """The page's blocks of text with their classifier scores: above 0 speaks for content."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[int, bool, bool]]] = [("", (0, False, False))]
    parts: list[str] = []
    linked, in_link, made, at = 0, False, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            (name, (parent, aside, article)) = stack[-1]
            words = text.count(" ") + 1
            score = -0.5 + min(words, 40) / 16 - 3 * min(1.0, linked / len(text)) + (name in ("p", "h1", "h2", "blockquote"))
            score += (3 if article else 0) - (STRONG if aside else 0) - (3 if _NOTICE.search(text) else 0)
            # paragraphs of one element are siblings: their own element does not tell them apart
            found.append(Block(text, stack[-2][1][0] if name in _OWN_CLOSE and len(stack) > 1 else parent, score))
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            text = html.unescape(page[at:tag.start()])
            parts.append(text)
            linked += len(text) if in_link else 0
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            in_link = not tag["close"] if name == "a" else in_link
            continue
        flush()
        if name in _VOID:
            continue
        if tag["close"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), None)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] == "p" or (name in _OWN_CLOSE and stack[-1][0] == name):
            stack.pop()
        made += 1
        stack.append((name, (made, *_surroundings(name, tag["attrs"], stack[-1][1]))))
    parts.append(html.unescape(page[at:]))
    flush()
    return found


def content_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut of the blocks: True on the content side.

    Blocks are nodes 0..n-1; their scores are capacities from the source (above
    0) or to the sink (below 0). Flow is pushed along shortest paths, level by
    level, until none is left.
    """
    n = len(scores)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    edges: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for k, s in enumerate(scores):
        if s > 0:
            connect(source, k, s, 0.0)
        elif s < 0:
            connect(k, sink, -s, 0.0)
    for a, b, w in ties:
        connect(a, b, w, w)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in edges[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[k] >= 0 for k in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                path.clear()
                a = source
            while tried[a] < len(edges[a]):
                e = edges[a][tried[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    break
                tried[a] += 1
            if tried[a] < len(edges[a]):
                path.append(edges[a][tried[a]])
                a = to[path[-1]]
            elif a == source:
                break
            else:
                a = to[path.pop() ^ 1]
                tried[a] += 1


def main_text(page: str | None) -> str:
    """The content of one page."""
    found = blocks(page or "")
    ties, last = [], {}
    for k, block in enumerate(found):
        if k:
            ties.append((k - 1, k, NEXT_TO))
        if block.parent in last:
            ties.append((last[block.parent], k, SIBLING))
        last[block.parent] = k
    kept = content_side([b.score for b in found], ties)
    return " ".join(b.text for b, keep in zip(found, kept) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``[id_col, url, text, n_chars]`` of every page."""
    source = pages.select(pages[id_col].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                          pages[html_col].cast("string").alias("text"))

    def work(piece: pa.RecordBatch) -> dict:
        found = [main_text(page) for page in piece["text"].to_pylist()]
        return {"page_id": piece["page_id"], "url": piece["url"], "text": found, "n_chars": [len(t) for t in found]}

    return map_texts(source, work, pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read(spark, root, "pages"))
