"""Extract the main text of web pages by a minimum cut between text blocks.

A page is cut into blocks of text.  A classifier scores each block by the
elements it stands in, their class names, its length and its share of links.
Scores become capacities from a source (content) or to a sink (boilerplate).
Blocks that follow each other, or share an enclosing element, are joined by
edges that cost something to cut.  The minimum cut then labels all blocks at
once: a short line inside an article stays with it, a long advert does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from retailflow.llm.rows import map_rows

_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*\Z)"  # comments
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
# Elements left out with all they hold.  Those of the first kind hold no tags, so one without an end runs to the page's.
_RAW = frozenset("script style title textarea".split())
_LEFT_OUT = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in [*_RAW, "noscript", "template", "svg", "iframe", "object", "select", "button"]
}
# Elements that stay inside a block; any other tag ends it.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where a sibling of the same kind, or any block, begins.
_CLOSES_ITSELF = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}

# Evidence for content (positive) or boilerplate (negative) from an element.
_TAG_SCORES = {
    "article": 3.0, "main": 2.0, "nav": -6.0, "aside": -6.0, "footer": -6.0, "form": -6.0, "header": -4.0, "menu": -6.0,
    "dialog": -6.0, "blockquote": 0.5,
}
_CONTENT_NAMES = re.compile(r"\b(?:article|content|entry|post|story|main|body|text)\b", re.IGNORECASE)
_OTHER_NAMES = re.compile(
    r"\b(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|notification|alert|popup|modal|overlay"
    r"|comments?|commentlist|replies|reply|disqus|respond|subscribe|newsletter|signup|login|form)\b",
    re.IGNORECASE,
)
# Names of parts of the layout.  Page-wide wrappers carry them too, to say that the page has such a part.
_LAYOUT_NAMES = re.compile(
    r"\b(?:nav\w*|menu|breadcrumbs?|pagination|pager|toolbar|sidebar|aside|widget|related|recommended|footer|masthead|copyright"
    r"|share|sharing|social|search)\b",
    re.IGNORECASE,
)
_NAME_VALUES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# What a name or a form tag counts against the text in it, and the lengths from
# which a block is taken for prose, anywhere and inside a form.
AGAINST, PROSE, SENTENCE = 6.0, 80, 60
NEXT_BLOCK, SAME_ELEMENT = 0.4, 0.4


class Block(NamedTuple):
    text: str
    element: int
    score: float


@lru_cache(maxsize=4096)
def _element_score(tag: str, attributes: str) -> tuple[float, float]:
    """The element's score, and how much of it a layout name or a form tag took away."""
    against = AGAINST * (tag == "form")
    score = _TAG_SCORES.get(tag, 0.0)
    names = re.sub(r"[_-]", " ", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(_NAME_VALUES.findall(attributes))))
    if _OTHER_NAMES.search(names):
        return score - AGAINST, 0.0
    if _LAYOUT_NAMES.search(names):
        return score - AGAINST, against + AGAINST
    return score + (1.0 if _CONTENT_NAMES.search(names) else 0.0), against


def _text_score(text: str, linked: int) -> float:
    """Evidence from the words themselves: prose is long and hardly linked."""
    score = 0.1 + min(2.0, len(text) / 80)
    if 2 * linked > len(text):
        score -= 2.5
    return score - 2.0 * text.startswith(("©", "Copyright "))


def _markup(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of each tag; no name where text is left out."""
    at, unclosed = 0, set()
    while found := _MARKUP.search(html, at):
        at, slash, tag, attributes = found.end(), found[1], (found[2] or "").lower(), found[3]
        if tag in _LEFT_OUT:
            if not slash and tag not in unclosed and not (tag == "svg" and attributes.endswith("/")):
                if end := _LEFT_OUT[tag].search(html, at):
                    at = end.end()
                elif tag in _RAW:
                    at = len(html)
                else:
                    unclosed.add(tag)
            tag = ""
        yield found.start(), at, slash, tag, attributes


def _forgive_wrappers(found: list[Block], wrappers: list[list]) -> list[Block]:
    """The blocks, scored without what layout names and form tags say of the whole page.

    ``wrappers`` has the first block, the end, the score to give back and the
    tag of elements, outer ones first.  One that holds most of the text is
    forgiven, unless prose outside of it shows that the content is elsewhere; a
    form only if there is prose in it.  Comments, notices and the like never are.
    """
    lengths = [0, *accumulate(len(b.text) for b in found)]
    low, high, back, out = 0, len(found), 0.0, list(found)
    for first, end, against, tag in wrappers:
        if 2 * (lengths[end] - lengths[first]) <= lengths[-1]:
            continue
        if tag == "form" and not any(b.score + back + against > 0 and len(b.text) >= SENTENCE for b in found[first:end]):
            continue
        around = [*range(low, first), *range(end, high)]
        for i in around:
            out[i] = found[i]._replace(score=found[i].score + back)
        low, high = first, end
        if any(out[i].score > 0 and len(out[i].text) >= PROSE for i in around):
            break
        back += against
    for i in range(low, high):
        out[i] = found[i]._replace(score=found[i].score + back)
    return out


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with the element that encloses each."""
    wrappers: list[list] = []
    found = list(_scored_blocks(html, wrappers))
    for wrapper in wrappers:
        wrapper[1] = len(found) if wrapper[1] is None else wrapper[1]
    return _forgive_wrappers(found, wrappers)


def _scored_blocks(html: str, wrappers: list[list]) -> Iterator[Block]:
    """Blocks as they end; notes the range of blocks in each element whose name or form tag counts against it."""
    # Open elements: tag, score of it and all around it, number, note in ``wrappers``.
    stack: list[tuple[str, float, int, list | None]] = [("", 0.0, 0, None)]
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked = number = done = n_blocks = 0

    def close(tag: str, unless: tuple = ()) -> None:
        if open_tags.get(tag):
            if unless:
                for name, *_ in reversed(stack):
                    if name in unless:
                        return
                    if name == tag:
                        break
            while True:
                name, _, _, wrapper = stack.pop()
                if wrapper:
                    wrapper[1] = n_blocks
                open_tags[name] -= 1
                if name == tag:
                    return

    def flush() -> Iterator[Block]:
        nonlocal linked, n_blocks
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            at = len(stack) - 1
            while stack[at][0] in _INLINE or stack[at][0] == "p":
                at -= 1
            n_blocks += 1
            yield Block(text, stack[at][2], stack[-1][1] + _text_score(text, linked))
        linked = 0

    for start, end, slash, tag, attributes in _markup(html):
        if start > done:
            parts.append(html[done:start])
            if open_tags.get("a"):
                linked += start - done
        done = end
        if not tag:
            continue
        if tag not in _INLINE:
            yield from flush()
        elif tag == "br":
            parts.append(" ")
        if slash:
            close(tag)
        elif tag not in _EMPTY:
            if tag not in _INLINE:
                close("p")
                close(tag, _CLOSES_ITSELF.get(tag, (tag,)))
            number += 1
            score, against = _element_score(tag, attributes)
            wrapper = [n_blocks, None, against, tag] if against and tag not in _INLINE else None
            if wrapper:
                wrappers.append(wrapper)
            if tag == "header" and (open_tags.get("article") or open_tags.get("main")):
                score += 4.0  # an article's own heading
            stack.append((tag, stack[-1][1] + score, number, wrapper))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    parts.append(html[done:])
    yield from flush()


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive score is capacity from the source, a negative one capacity to
    the sink.  Flow reaches one sink-side node at a time over shortest paths
    searched backwards from it.  Nodes from which a search found no supply
    never get any later, so no search enters them again.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left, dry = list(scores), [False] * len(scores)
    for sink in range(len(scores)):
        while left[sink] < -1e-9 and not dry[sink]:
            towards, queue, supply = {sink: sink}, [sink], -1
            for node in queue:
                if left[node] > 1e-9:
                    supply = node
                    break
                for other in room[node]:
                    if other not in towards and not dry[other] and room[other][node] > 1e-9:
                        towards[other] = node
                        queue.append(other)
            if supply < 0:
                for node in queue:
                    dry[node] = True
                break
            path = [supply]
            while path[-1] != sink:
                path.append(towards[path[-1]])
            steps = list(zip(path, path[1:], strict=False))
            flow = min(left[supply], -left[sink], *(room[a][b] for a, b in steps))
            left[supply] -= flow
            left[sink] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    reached = [x > 1e-9 for x in left]
    queue = [i for i, r in enumerate(reached) if r]
    for node in queue:
        for other, capacity in room[node].items():
            if capacity > 1e-9 and not reached[other]:
                reached[other] = True
                queue.append(other)
    return reached


def main_text(html: str | None) -> str:
    """The page's content blocks, one per line; empty if there are none."""
    found = blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK))
        if block.element in last:
            edges.append((last[block.element], i, SAME_ELEMENT))
        last[block.element] = i
    content = minimum_cut([b.score for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, content, strict=True) if keep)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` for every row; a null or empty page has an empty text."""

    def run(ids: list, urls: list, bodies: list) -> list:
        texts = [main_text(b) for b in bodies]
        return [ids, urls, texts, [len(t) for t in texts]]

    kinds = dict(pages.dtypes)
    schema = f"`{id_column}` {kinds[id_column]}, `{url_column}` {kinds[url_column]}, text string, n_chars long"
    return map_rows(pages, [id_column, url_column, html_column], schema, run)
