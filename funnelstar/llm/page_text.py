"""Main text of web pages by the text ratios of their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelstar.llm.text_map import map_texts

_RAW = "script|style|noscript|template|textarea|iframe|svg|select|object|title"
PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^<>]*+>.*?(?:</\1\b[^<>]*+>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^"'<>]++|"[^"<]*+"|'[^'<]*+')*+)>|<[/!?a-zA-Z][^<>]*+(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold main text; a page header is one only outside an article.
OUTSIDE = frozenset("nav footer aside button dialog menu head".split())
# Words in class, id and role that say the same, unless the element holds most of the page's text.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disqus footer menu modal nav navbar navigation newsletter notice notices"
    " pagination popup promo promotion recommended related replies reply search share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in a name: a site-footer is a footer, but search-algorithms is no search.
PLACES = frozenset(
    "area bar block bottom box container content global header inner item items left link links list main outer page post"
    " primary right row section secondary site text top wrap wrapper".split()
)
MAIN = frozenset(("article", "main"))
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Elements that are a part of a text, never all of it.
PARTS = PARAGRAPHS | frozenset("ul ol li dl dt dd blockquote pre figure figcaption".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


@dataclass
class Block:
    path: tuple[str, ...]
    doubts: tuple[int, ...] = ()
    parts: list[str] = field(default_factory=list)
    text: str = ""


@dataclass
class Element:
    tag: str
    label: str
    outside: bool
    main: bool
    doubts: tuple[int, ...]  # elements around that look like a form, menu or advert, and itself if it does


def _says_outside(name: str) -> bool:
    words = {*filter(None, re.split(r"[_-]+", name))}
    return not OUTSIDE_NAMES.isdisjoint(words) and words <= OUTSIDE_NAMES | PLACES


def _element(tag: str, attributes: str, parent: Element | None, number: int) -> Element:
    names, hidden = [], False
    for key, value in NAMES.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key in ("class", "id", "role"):
            names += value.split()
        else:
            hidden |= key == "hidden" or (value == "true" if key == "aria-hidden" else "display:none" in value.replace(" ", ""))
    main = bool(parent and parent.main) or tag in MAIN or "main" in names and tag == "div"
    outside = bool(parent and parent.outside) or hidden or tag in OUTSIDE or (tag == "header" and not main)
    doubts = parent.doubts if parent else ()
    if tag == "form" or tag not in (*MAIN, "body", "html") and any(map(_says_outside, names)):
        doubts = (*doubts, number)
    return Element(tag, ".".join([tag, *names[:2]]), outside, main, doubts)


def blocks(html: str) -> list[Block]:
    """Blocks of text that may belong to the main text, with their tag paths.

    A form, or an element with a name like that of a menu or advert, counts only if it holds at least half
    of the text, 200 characters or more, and no article stands elsewhere.
    """
    stack: list[Element] = []
    out: list[Block] = []
    new, at = True, 0

    def add(text: str) -> None:
        nonlocal new
        top = stack[-1] if stack else None
        if not text or (top and top.outside):
            return
        if new:
            if text.isspace():
                return
            out.append(Block(tuple(e.label for e in stack if e.tag not in INLINE), top.doubts if top else ()))
            new = False
        out[-1].parts.append(text)

    for piece in PIECE.finditer(html):
        add(html[at:piece.start()])
        at = piece.end()
        closing, tag, attributes = piece.group(2), (piece.group(3) or "").lower(), piece.group(4)
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        new |= tag not in INLINE
        if closing:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag not in VOID and not attributes.endswith("/"):
            ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
            if tag not in INLINE:  # a paragraph ends where the next block starts, with what it left open
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag == "p" or stack[i].tag in ends.get(tag, ()):
                        del stack[i:]
                        break
                    if stack[i].tag not in INLINE:
                        break
            stack.append(_element(tag, attributes, stack[-1] if stack else None, at))
    add(html[at:])
    for block in out:
        block.text = " ".join(unescape("".join(block.parts)).split())
    articles = [b for b in out if any(map(_marks_main, b.path))] or out
    held: Counter[int] = Counter()
    for block in articles:
        held.update(dict.fromkeys(block.doubts, len(block.text)))
    least = max(200, sum(len(b.text) for b in articles) / 2)
    return [b for b in out if b.text and all(held[number] >= least for number in b.doubts)]


def _marks_main(label: str) -> bool:
    return not MAIN.isdisjoint(label.split("."))


def _tag(label: str) -> str:
    return label.split(".")[0]


def content_paths(found: list[Block], factor: float = 0.5, trust: float = 8.0) -> set[tuple[str, ...]]:
    """The tag paths of the main text.

    Text length and punctuation are summed for each tag path and divided by its number of blocks. Both
    ratios are smoothed over neighbouring paths in page order and multiplied; paths below an element
    that claims to be the article count ``trust`` times. Paths over ``factor`` times the standard
    deviation are content, and so is all else in the deepest element that holds them, but no deeper
    than such an article. Without one, that element also holds the title of the page and the headings
    and paragraphs that stand around it; of the page's body only these themselves are added.
    """
    paths = list(dict.fromkeys(b.path for b in found))
    at = {path: i for i, path in enumerate(paths)}
    length, marks, count = np.zeros(len(paths)), np.zeros(len(paths)), np.zeros(len(paths))
    for block in found:
        i = at[block.path]
        length[i] += len(block.text)
        marks[i] += len(PUNCTUATION.findall(block.text))
        count[i] += 1
    kernel = np.array([0.1, 0.8, 0.1])
    by_length, by_marks = (np.convolve(np.pad(x / count, 1, mode="edge"), kernel, "valid") for x in (length, marks + 0.1))
    claim = np.array([trust if any(map(_marks_main, path)) else 1.0 for path in paths])
    fused = by_length * by_marks * claim
    least, holders = factor * fused.std(), []
    for path, value in zip(paths, fused):
        if value >= least:
            article = next((i for i, label in enumerate(path, 1) if _marks_main(label)), None)
            holders.append(path[: article or len(path) - 1])
    root = commonprefix(holders)
    while root and _tag(root[-1]) in PARTS:
        root = root[:-1]
    beside: list[tuple[str, ...]] = []
    if not any(map(_marks_main, root)):
        for path in filter(None, paths):  # text outside all elements has none
            if _tag(path[-1]) == "h1" or _tag(path[-1]) in PARAGRAPHS and path[:-1] == root[: len(path) - 1]:
                beside.append(path)
        around = [commonprefix([root, path[:-1]]) for path in beside]
        root = min((a for a in around if a and _tag(a[-1]) not in ("html", "body")), key=len, default=root)
    return {path for path in paths if path[: len(root)] == root}.union(beside)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, an empty line between them.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments don't count, unless
    one that only looks so by its name holds most of the text. Of the rest, all that stands in the element around the tag paths rich in text does, short lines too.
    """
    found = blocks(html or "")
    kept = content_paths(found) if found else set()
    return "\n\n".join(b.text for b in found if b.path in kept)


def extract_text(pages: DataFrame, carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``carry`` and the main text of each page's ``html`` as ``text``, empty if there is none."""

    def extract(column: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(html) for html in column.to_pylist()], pa.string())]

    return map_texts(pages, "text string", extract, list(carry), column="html")
