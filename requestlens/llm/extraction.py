"""Extract a page's main text by a minimum cut between content and boilerplate.

A page is a tree of elements with text blocks in it. The wording gives each block
a cost for either label, and tags and names give one to their element. Whatever
lies in an element pays for differing from it, and so do short neighbours in a
list. The labelling with the least total cost is a minimum cut, found with a
maximum flow. Markup reaches the blocks only through it.
"""

from __future__ import annotations

import html as html_lib
import re
from collections import deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page. A page's head has no other text, and
#: as its end may be left out, it isn't one of them itself.
_HIDDEN = "title|script|style|template|noscript|svg|iframe|object|select|textarea|button"
_HIDDEN_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<!/)>.*?(?:</\1\s*>|\Z)",
    re.S | re.I,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr acronym big".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph, as browsers do.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
_BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
_CONTENT_TAGS = frozenset("article main".split())
_BOILERPLATE_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|"
    r"side|footer|header|masthead|comments?|commentlist|disqus|respond|reply|replies|cookies?|consent|"
    r"notice|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|"
    r"recommended|widget|pagination|pager|toolbar|legal|copyright|search|form)"
)
#: Words that say where or in what shape something is, not what it is.
_PLACE_WORD = (
    r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|upper|lower|inner|outer|bar|box|"
    r"list|links?|items?|buttons?|icons?|area|section|block|container|wrapper|wrap|inline|slot|unit|"
    r"posts|articles|stories|post|article|entry|\d+)"
)
#: A whole name made of such words: 'site-footer', but not 'has-sidebar' or 'category-legal'.
_BOILERPLATE_NAME = re.compile(
    rf"(?:{_PLACE_WORD}[_-]+)*{_BOILERPLATE_WORD}(?:[_-]+(?:{_BOILERPLATE_WORD}|{_PLACE_WORD}))*", re.I
)
_CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:article\w*|main|content|post|entry|story|body|text)(?=$|[\s_-])", re.I
)
_NOTICE = re.compile(r"^\s*(?:©|\(c\)|copyright\b|all rights reserved)", re.I)

#: Costs in units of a weak sign.
_STRONG, _CLEAR, _WEAK = 40.0, 8.0, 1.0
_LISTED = 2.0
#: Texts up to this length are short.
_SHORT = 80


@dataclass(slots=True)
class Region:
    """An element whose markup says what is in it, and the number of the region around it."""

    evidence: float
    around: int | None


@dataclass(slots=True)
class Block:
    """One block of text, with what its wording says.

    As for a region, positive evidence speaks for content and negative for boilerplate.
    """

    text: str
    evidence: float
    region: int | None
    #: The number of the list that the block is an item of.
    listed: int | None


def _markup_evidence(tag: str, attributes: str, inside_article: bool, holds_content: bool) -> float:
    """What an element says about all text inside it.

    An element that holds the page's articles or main part is never boilerplate.
    """
    if tag in _CONTENT_TAGS:
        return _CLEAR
    names: list[str] = []
    for kind, value in _NAMES.findall(attributes) if attributes else ():
        words = value.strip("\"'").split()
        # A label is one name of several words.
        names += ["-".join(words)] if kind.lower() == "aria-label" else words
    if not holds_content and tag not in ("body", "html"):
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not inside_article):
            return -_STRONG
        if any(map(_BOILERPLATE_NAME.fullmatch, names)):
            return -_STRONG
    return _CLEAR / 2 if _CONTENT_NAMES.search(" ".join(names)) else 0.0


def _content_holders(page: str) -> set[int]:
    """Where the elements start that hold the page's content, whatever else they look like.

    They hold a main element or, without one, all articles of the page. Without
    either, they are forms around most of the page's text.
    """
    wanted = next((tag for tag in ("main", "article", "form") if re.search(rf"<{tag}\b", page, re.I)), None)
    if not wanted:
        return set()
    # Each open element: tag, start, length of the text before it.
    stack: list[tuple[str, int, int]] = []
    holders: set[int] | None = None
    forms: dict[int, int] = {}
    at = length = 0

    def close(depth: int) -> None:
        forms.update({start: length - before for tag, start, before in stack[depth:] if tag == "form"})
        del stack[depth:]

    for m in _TAG.finditer(page):
        length += len(page[at : m.start()].strip())
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag in _INLINE or tag in _EMPTY:
            continue
        if m[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag == wanted:
            around = {start for _, start, _ in stack}
            holders = around if holders is None else holders & around
        stack.append((tag, m.start(), length))
    length += len(page[at:].strip())
    close(0)
    if wanted == "form":
        return {start for start, inside in forms.items() if 2 * inside > length}
    return holders or set()


def page_blocks(page: str) -> tuple[list[Block], list[Region]]:
    """The text blocks of a page in order, and the regions they lie in.

    White space is joined and references are decoded. A region comes after the one around it.
    """
    page = _HIDDEN_PART.sub(" ", page)
    holders = _content_holders(page)
    blocks: list[Block] = []
    regions: list[Region] = []
    # Each open element: tag, region, number of the list it is or is an item of, whether an article is open.
    stack: list[tuple[str, int | None, int | None, bool]] = [("", None, None, False)]
    pieces: list[str] = []
    linked = lists = 0
    links = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html_lib.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, region, listed, article = stack[-1]
            # Without any sign, a block is content unless its surroundings say otherwise.
            evidence = _WEAK / 10
            if linked * 2 > len(text):
                evidence -= _CLEAR / 2
            elif len(text) > _SHORT or listed is not None:
                evidence += 2 * _WEAK
            if _NOTICE.match(text) and not article:
                evidence -= _CLEAR
            blocks.append(Block(text, evidence, region, listed))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            if links:
                linked += len(text.strip())

    at = 0
    for m in _TAG.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag == "a":
            links = 0 if closing else 1
        if tag in ("br", "img"):
            pieces.append(" ")
        elif tag not in _INLINE:
            close_block()
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in _EMPTY:
                if tag in _ENDS_PARAGRAPH and stack[-1][0] == "p":
                    stack.pop()
                _, region, listed, article = stack[-1]
                own = _markup_evidence(tag, m[3], article, m.start() in holders)
                if own:
                    regions.append(Region(own, region))
                    region = len(regions) - 1
                if tag in ("ul", "ol"):
                    lists += 1
                    listed = lists
                elif tag != "li":
                    listed = None
                stack.append((tag, region, listed, article or tag in _CONTENT_TAGS))
    add(page[at:])
    close_block()
    return blocks, regions


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that contradicted evidence plus the weight of cut edges is least.

    True stands for content. A node whose evidence outweighs all its edges keeps
    its own label in every best labelling; such nodes are settled first, and
    only the rest goes through the flow.
    """
    n = len(evidence)
    score = list(evidence)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    label: list[bool | None] = [None] * n
    queue = deque(range(n))
    while queue:
        a = queue.popleft()
        if label[a] is None and abs(score[a]) >= sum(near[a].values()):
            label[a] = score[a] > 0
            for b, weight in near[a].items():
                del near[b][a]
                score[b] += weight if label[a] else -weight
                queue.append(b)
            near[a].clear()
    rest = [a for a in range(n) if label[a] is None]
    if rest:
        source, sink = n, n + 1
        room: dict[int, dict[int, float]] = {a: dict(near[a]) for a in rest}
        room[source], room[sink] = {}, {}
        for a in rest:
            end, other = (source, a) if score[a] > 0 else (a, sink)
            room[end][other] = abs(score[a])
            room[other].setdefault(end, 0.0)
        while True:
            came = {source: source}
            paths = deque([source])
            while paths and sink not in came:
                a = paths.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came:
                        came[b] = a
                        paths.append(b)
            if sink not in came:
                break
            path, b = [], sink
            while b != source:
                path.append((came[b], b))
                b = came[b]
            flow = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= flow
                room[b][a] = room[b].get(a, 0.0) + flow
        for a in rest:
            label[a] = a in came
    return [bool(x) for x in label]


def main_text(page: str | None) -> str:
    """The main text of one page: its content blocks, joined by an empty line."""
    blocks, regions = page_blocks(page or "")
    first = len(blocks)
    # What an element says counts once for every block inside it, and so does the tie to the region around it.
    inside = [0] * len(regions)
    for block in blocks:
        if block.region is not None:
            inside[block.region] += 1
    for k in reversed(range(len(regions))):
        if regions[k].around is not None:
            inside[regions[k].around] += inside[k]
    evidence = [b.evidence for b in blocks] + [r.evidence * n for r, n in zip(regions, inside)]
    held = [(k, b.region, 1) for k, b in enumerate(blocks)]
    held += [(first + k, r.around, n) for k, (r, n) in enumerate(zip(regions, inside))]
    edges = [(k, first + around, abs(regions[around].evidence) * n) for k, around, n in held if around is not None]
    # A menu's entry for the open page has no link, and an item among plain ones may have one.
    edges += [
        (k, k + 1, _LISTED)
        for k, (a, b) in enumerate(zip(blocks, blocks[1:]))
        if a.listed is not None and a.listed == b.listed and max(len(a.text), len(b.text)) <= _SHORT
    ]
    labels = minimum_cut(evidence, edges)
    return "\n\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments are left out;
    nothing is shortened. A null or empty page, or one without any content, has
    the empty text. Each row stands alone, so ids may be null or repeated; other
    columns are ignored.
    """

    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in column], dtype=object)

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
