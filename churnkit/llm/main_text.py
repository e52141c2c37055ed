"""Main text of web pages by a minimum cut.

A page is a row of text blocks. A linear classifier gives each block a cost
for calling it boilerplate and one for calling it content; these are the
capacities of its edges from the source and to the sink. Neighbouring blocks,
and blocks under the same parent element, are joined by smoothness edges whose
capacity is the price of labelling them differently. The minimum cut then
gives the labels of least total cost, so a doubtful block follows its
surroundings.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, tags and declarations. Each character is read once, however broken the markup: a "<" outside quotes starts anew.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^<>]*+>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose text is never shown as text.
UNSHOWN = set("script style noscript template textarea title iframe object svg math canvas head select option datalist".split())
RAW = set("script style textarea title iframe noscript template".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not part the text around them.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that end where one of these starts beside them, as in browsers; a paragraph ends at any element that is not inline.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
BOILERPLATE = set("nav footer aside form menu button dialog fieldset".split())
CONTENT = set("article main".split())
# Parts of class names, ids and roles that tell boilerplate or content.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright disqus footer form login menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_NAMES = set("article body content entry main post story text".split())

# The classifier's weights: positive for content.
BIAS = -0.2
LONG_TEXT = 0.8  # at 25 words; grows with the logarithm
LINK_SHARE = -2.5
IN_CONTENT = 3.0
IN_BOILERPLATE = -9.0
HEADING = 0.4
# Prices of labelling two blocks differently.
ADJACENT = 0.3
SAME_PARENT = 0.5


@dataclass
class Block:
    parent: int
    sense: int  # 1 inside content, -1 inside boilerplate, 0 neither
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _sense(tag: str, attributes: str, inherited: int) -> int:
    """Whether an element starts content or boilerplate; what lies inside boilerplate stays there."""
    if inherited < 0 or tag in ("html", "body"):  # their names speak of the site, not of a part of the page
        return inherited
    names = set()
    if "=" in attributes:
        for m in NAMES.finditer(attributes):
            names.update(re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()))
    if tag in BOILERPLATE or tag == "header" and not inherited or names & BOILERPLATE_NAMES and tag not in CONTENT:
        return -1
    return 1 if tag in CONTENT or names & CONTENT_NAMES else inherited


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; every element that is not inline starts a new one."""
    found: list[Block] = []
    # Open elements: tag, number, sense, shown; how often each tag is open, and the places of those that are not inline.
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, True)]
    open_tags: Counter[str] = Counter()
    outer = [0]
    number, at = 0, 0
    current: Block | None = None

    def close(place: int) -> None:
        open_tags.subtract(e[0] for e in stack[place:])
        del stack[place:]
        while outer[-1] >= place:
            outer.pop()

    def add(text: str) -> None:
        nonlocal current
        if not stack[-1][3] or not text:
            return
        if current is None:
            if text.isspace():
                return
            holder, above = stack[outer[-1]], stack[outer[-2:][0]]
            current = Block(above[1], stack[-1][2], holder[0] in ("h1", "h2", "h3", "h4", "h5", "h6"))
            found.append(current)
        text = unescape(text) if "&" in text else text
        current.parts.append(text)
        current.linked += len(text) if open_tags["a"] else 0

    while m := MARKUP.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            current = None
        elif tag == "br":
            add(" ")
        if m[1]:
            if open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not m[3].endswith("/"):
            if tag == "body":
                close(1)
            while tag not in INLINE and (stack[outer[-1]][0] == "p" or tag in ENDED_BY.get(stack[outer[-1]][0], ())):
                close(outer[-1])
            number += 1
            open_tags[tag] += 1
            if tag not in INLINE:
                outer.append(len(stack))
            stack.append((tag, number, _sense(tag, m[3], stack[-1][2]), stack[-1][3] and tag not in UNSHOWN))
    add(html[at:])
    return [b for b in found if b.text]


def evidence(block: Block) -> float:
    """The classifier's log odds that a block is content."""
    words = block.text.count(" ") + 1
    length = sum(map(len, block.parts))
    score = BIAS + LONG_TEXT * min(2.0, words.bit_length() / 5) + LINK_SHARE * block.linked / length + HEADING * block.heading
    return score + (IN_CONTENT if block.sense > 0 else IN_BOILERPLATE if block.sense < 0 else 0.0)


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least cost: True on the source side.

    Positive evidence is a capacity from the source, negative evidence one to
    the sink. Each round measures how far every block is from the source and
    sends all the flow that shortest paths can take, until none is left.
    """
    source, sink = len(evidence), len(evidence) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(evidence) + 2)]
    for i, x in enumerate(evidence):
        room[source][i], room[i][source] = max(x, 0.0), 0.0
        room[i][sink], room[sink][i] = max(-x, 0.0), 0.0
    for a, b, price in edges:
        room[a][b] = room[a].get(b, 0.0) + price
        room[b][a] = room[b].get(a, 0.0) + price
    while True:
        far = {source: 0}
        waiting = deque([source])
        while waiting:
            a = waiting.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in far:
                    far[b] = far[a] + 1
                    waiting.append(b)
        if sink not in far:
            return [i in far for i in range(len(evidence))]
        order = [list(r) for r in room]
        tried = [0] * len(room)
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                del path[next(i for i, (a, b) in enumerate(steps) if room[a][b] <= 1e-9) + 1 :]
                continue
            while tried[a] < len(order[a]):
                b = order[a][tried[a]]
                if room[a][b] > 1e-9 and far.get(b) == far[a] + 1:
                    path.append(b)
                    break
                tried[a] += 1
            else:
                path.pop()
                if path:
                    tried[path[-1]] += 1


def main_text(html: str | None) -> str:
    """The page's content blocks in order, one a line; empty if there is none."""
    page = blocks(html or "")
    costs = [evidence(b) for b in page]
    last: dict[int, int] = {}
    edges = []
    for i, block in enumerate(page):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    if min(costs, default=0) >= 0:  # nothing flows to the sink
        labels = [True] * len(page)
    elif max(costs) <= 0:
        labels = [False] * len(page)
    else:
        labels = minimum_cut(costs, edges)
    return "\n".join(b.text for b, content in zip(page, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length; a null page is an empty one, repeated rows stay."""

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py()) for h in html], pa.string())

    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
