"""Main text of web pages by a minimum cut over their text blocks.

A page is cut into blocks at its block-level tags. Each block gets a score
from a naive Bayes classifier over what surrounds it (tags, class and id
words), its length and its links. The score becomes the block's capacity to
the content or to the boilerplate terminal; blocks that follow each other or
share a parent are tied by smoothness edges. The minimum cut labels the
whole page at once, so a short line inside an article stays with it. The
classifier learns from blocks whose containers tell what they are, on a
bounded sample of pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.sources.shipping import ship_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
UNREAD = frozenset("script style head title noscript template select option button textarea svg iframe object form".split())
# Tags that leave an open head open; any other tag starts the body.
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noscript script style template title".split())
# Words in tag names, classes and ids that tell article text from the rest of a page.
CONTENT_WORDS = frozenset("article main content post story entry".split())
OTHER_WORDS = frozenset(
    "nav menu header footer aside sidebar ad ads advert advertisement sponsored promo banner cookie cookies consent notice "
    "comment comments reply replies disqus share social related recommended newsletter subscribe breadcrumb breadcrumbs "
    "pagination widget popup modal copyright login signup".split()
)

# What follows one of these in a name is beside the point, as in "no-sidebar" or "post-with-ad".
ASIDE = re.compile("(^|[^a-z])(no|has|with|without)([^a-z].*|$)")

SAMPLE_PAGES = 1000
ADJACENT, SIBLING = 2.0, 1.0

#: What a container's tag and its class, id and role say: 1 content, -1 not, 0 nothing, and for the names 2 both.
Sides = tuple[int, int]
Block = tuple[str, int, tuple[Sides, ...], int]


def side(words: set[str]) -> int:
    """What one name says by its words; a word for other things outweighs one for content, as in "article-comments"."""
    return -1 if words & OTHER_WORDS else int(bool(words & CONTENT_WORDS))


def names_side(names: str) -> int:
    """What several names say together, 2 when some speak for content and some against."""
    apart = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()  # articleBody is article-body
    told = {side(set(re.findall("[a-z]+", ASIDE.sub("", name)))) for name in apart.split()} - {0}
    return 2 if len(told) > 1 else sum(told)


class _Blocks(HTMLParser):
    """Collects (text, linked characters, sides of its telling containers, parent number) for each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, Sides, int]] = [("", (0, 0), 0)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.opened = self.unread = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(sides for _, sides, _ in self.stack if any(sides))
            parent = next(number for tag, _, number in reversed(self.stack) if tag not in INLINE)
            self.blocks.append((text, self.linked, path, parent))
        self.parts, self.linked = [], 0

    def close_head(self) -> None:
        while any(tag == "head" for tag, _, _ in self.stack):
            self._pop()

    def read_forms(self) -> None:
        """Read on in the open forms: one that holds an article is wrapped around the page, not there to be filled in."""
        for at, (tag, sides, number) in enumerate(self.stack):
            if tag == "form":
                self.stack[at] = ("div", sides, number)
                self.unread -= 1

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.stack[-1][0] == "head" and tag not in HEAD_TAGS:
            self.close_head()
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and self.stack[-1][0] == tag:
            self._pop()
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        # The names of the body tell about the page, not about its text.
        sides = (side({tag}), 0 if tag in ("html", "body") else names_side(named))
        if 1 in sides and -1 not in sides:
            self.read_forms()
        self.opened += 1
        self.stack.append((tag, sides, self.opened))
        self.unread += tag in UNREAD
        self.links += tag == "a"

    def _pop(self) -> None:
        tag = self.stack.pop()[0]
        self.unread -= tag in UNREAD
        self.links -= tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        if any(tag == open_tag for open_tag, _, _ in self.stack[1:]):
            while self.stack[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data):
        if self.stack[-1][0] == "head" and data.strip():
            self.close_head()
        if not self.unread:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def telling(path: tuple[Sides, ...]) -> int:
    """1 when all that the innermost telling container says is content, -1 when all is not, 0 when mixed or without one."""
    told = set(path[-1]) - {0} if path else set()
    return told.pop() if told in ({1}, {-1}) else 0


def features(block: Block) -> list[str]:
    text, linked, path, _ = block
    tag, names = path[-1] if path else (0, 0)
    return [
        f"tag={tag}",
        f"names={names}",
        f"around={telling(path[:-1])}",
        f"length={min(10, len(text).bit_length())}",
        f"linked={round(4 * linked / len(text))}",
        f"stops={min(3, len(re.findall('[.!?]', text)))}",
    ]


def block_scores(blocks: list, weights: dict[str, float]) -> list[float]:
    return [sum([weights.get(f, 0.0) for f in features(block)]) for block in blocks]


def _cut_by_flow(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side: shortest augmenting paths until none is left."""
    n = len(scores)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for node, score in enumerate(scores):
        a, b = (source, node) if score > 0 else (node, sink)
        room[a][b], room[b][a] = abs(score), 0.0
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            node = queue.popleft()
            for other, left in room[node].items():
                if left > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink not in came:
            return [node in came for node in range(n)]
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves on the content side.

    A node whose score exceeds all its edges together goes by its score in
    every minimum cut, and from then on pulls its neighbours to its side. What
    no score decides falls apart into small groups, each cut by maximum flow.
    """
    pull = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    content: list[bool | None] = [None] * len(scores)
    waiting = list(range(len(scores)))
    while waiting:
        node = waiting.pop()
        if content[node] is None and abs(pull[node]) > sum(near[node].values()):
            content[node] = pull[node] > 0
            for other, weight in near[node].items():
                del near[other][node]
                pull[other] += weight if content[node] else -weight
                waiting.append(other)
    for first in range(len(scores)):
        if content[first] is not None:
            continue
        group, nodes = {first: 0}, [first]
        for node in nodes:  # grows while it is read
            for other in near[node]:
                if other not in group:
                    group[other] = len(nodes)
                    nodes.append(other)
        inner = [(group[a], group[b], weight) for a in nodes for b, weight in near[a].items() if a < b]
        signs = {pull[node] > 0 for node in nodes}
        kept = _cut_by_flow([pull[node] for node in nodes], inner) if len(signs) > 1 else [signs.pop()] * len(nodes)
        for node, side_of in zip(nodes, kept):
            content[node] = side_of
    return [bool(side_of) for side_of in content]


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The content blocks of a page, joined by one space."""
    blocks = page_blocks(html)
    scores = block_scores(blocks, weights)
    edges = [(i - 1, i, ADJACENT) for i in range(1, len(blocks)) if telling(blocks[i - 1][2]) == telling(blocks[i][2])]
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block[3] in latest:
            edges.append((latest[block[3]], i, SIBLING))
        latest[block[3]] = i
    # Without any pull to one side the cut is trivial.
    if all(s > 0 for s in scores) or all(s <= 0 for s in scores):
        content = [s > 0 for s in scores]
    else:
        content = minimum_cut(scores, edges)
    return " ".join([block[0] for block, kept in zip(blocks, content) if kept])


def learn_weights(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Log odds of each feature, from blocks in containers with telling names.

    At most about ``sample_pages`` pages are read, chosen by a hash of their
    text. The features are a fixed few dozen, so their counts are small.
    """
    share = min(1.0, sample_pages / max(1, pages.count()))
    sample = pages.where(F.pmod(F.xxhash64(html_col), F.lit(1_000_000)) < int(share * 1_000_000)).select(html_col)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for html in frame.iloc[:, 0]:
                for block in page_blocks(html):
                    side = telling(block[2])
                    seen.update([(f, side) for f in features(block) if side])
        yield pd.DataFrame([(f, side, n) for (f, side), n in seen.items()], columns=["feature", "side", "n"])

    rows = sample.mapInPandas(count, "feature string, side int, n long").groupBy("feature", "side").agg(F.sum("n").alias("n")).collect()
    counts = {(row["feature"], row["side"]): row["n"] for row in rows}
    totals = {side: sum(n for (f, s), n in counts.items() if s == side and f.startswith("length=")) for side in (1, -1)}
    weights = {
        f: math.log((counts.get((f, 1), 0) + 1) / (totals[1] + 2)) - math.log((counts.get((f, -1), 0) + 1) / (totals[-1] + 2))
        for f in {f for f, _ in counts}
    }
    # A tag or name decides unless the other or all around it disagrees, even where the sample is small. What is silent
    # or mixed has no say.
    for part in ("tag", "names"):
        weights |= {f"{part}=1": max(12.0, weights.get(f"{part}=1", 0)), f"{part}=-1": min(-12.0, weights.get(f"{part}=-1", 0))}
    return weights | {"tag=0": 0.0, "names=0": 0.0, "names=2": 0.0}


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, and ``n_chars``, its characters.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space. NULL, empty and
    text-free pages give an empty text. Repeated rows get equal results;
    existing columns of the two names are replaced.
    """
    ship_package(pages.sparkSession)
    weights = learn_weights(pages, html_col)

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, weights) for html in htmls], dtype=object)

    return pages.withColumn("text", extract(F.col(html_col))).withColumn("n_chars", F.length("text").cast("long"))
