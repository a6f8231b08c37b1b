"""Main text of web pages: flat blocks of text, kept or dropped by a small decision tree.

A page is read once, tag by tag, into blocks. What tells main text from the rest is how long a block and its
neighbours are, how much of them is links, and which part of the page they stand in. The tree learns this from the labelled blocks in
``page_blocks.txt``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.tokens import map_texts

OPEN, STORY, ASIDE = "open", "story", "aside"
#: Comments; elements whose content is no text; tags (closing mark, name, attributes); declarations.
_MARKUP = re.compile(r"""<!--(?:>|->|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|title|textarea|iframe|noframes|xmp|template|svg|math|select|object|canvas)(?=[\s/>])(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?:>|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|href|style|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?(?=[\s/"'>]|\Z)""", re.I)
#: Elements within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks and whose end tags count.
HOLDERS = frozenset("html body main article section div nav aside header footer form fieldset ul ol dl table figure details dialog menu search noscript center blockquote".split())
ASIDE_ELEMENTS = frozenset("nav aside footer form dialog menu search noscript button".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
#: Names that pages give to parts which are no main text, and to main parts.
ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices
    notification alert popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead
    toolbar comment comments commentlist reply replies respond discussion disqus share sharing social related recommended widget pagination pager copyright disclaimer""".split())
STORY_NAMES = frozenset("article content entry main post story text".split())
#: In a compound name, these say that a part stands next to or lacks the thing named.
_NOT_ITSELF = frozenset("has no with without show hide open closed page site".split())


@dataclass
class Block:
    place: str
    heading: bool
    text: str
    words: int
    linked: float


def _attributes(rest: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(rest)} if rest and not rest.isspace() else {}


def _named(attributes: dict[str, str], names: frozenset[str]) -> bool:
    """Whether a class or the id is one of the names or a compound that begins or ends with one."""
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if parts and (parts[0] in names or parts[-1] in names) and _NOT_ITSELF.isdisjoint(parts):
            return True
    return False


def _place(name: str, attributes: dict[str, str], around: str) -> str:
    """Which part of the page the inside of an element belongs to."""
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", ""))
    if around == ASIDE or hidden or name in ASIDE_ELEMENTS or attributes.get("role", "").lower() in ASIDE_ROLES:
        return ASIDE
    if name not in ("html", "body", "main") and _named(attributes, ASIDE_NAMES):
        return ASIDE
    if around == STORY:
        return STORY
    if name == "header" or _named(attributes, frozenset(["header"])):
        return ASIDE
    return STORY if name in ("article", "main") or attributes.get("role") == "main" or (name in HOLDERS and name not in ("html", "body") and _named(attributes, STORY_NAMES)) else around


def page_blocks(html: str) -> list[Block]:
    """The page's text between block elements, in order, with white space as single blanks and references decoded."""
    out, parts, linked = [], [], []
    holders, opened = [("", OPEN)], {}
    place, heading, in_link, at = OPEN, False, False, 0

    def close() -> None:
        nonlocal parts, linked
        words = "".join(parts).split()
        if words:
            n = len("".join(linked).split())
            out.append(Block(place, heading, " ".join(words), len(words), min(1.0, n / len(words))))
        parts, linked = [], []

    def text(part: str) -> None:
        if part:
            part = unescape(part)
            parts.append(part)
            if in_link:
                linked.append(part + " ")

    for m in _MARKUP.finditer(html):
        text(html[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not m["end"] and "href" in _attributes(m["rest"])
            elif name == "br":
                parts.append(" ")
            continue
        close()
        heading = not m["end"] and name in ("h1", "h2", "h3", "h4", "h5", "h6")
        if m["end"]:
            if opened.get(name):
                in_link = False
                while True:
                    last = holders.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            place = holders[-1][1]
            continue
        place = _place(name, _attributes(m["rest"]), holders[-1][1])
        if name in HOLDERS:
            holders.append((name, place))
            opened[name] = opened.get(name, 0) + 1
    text(html[at:])
    close()
    return out


def features(pages: list[list[tuple[str, bool, int, float]]]) -> np.ndarray:
    """Of each block (place, heading, words, share in links): its own and its neighbours' length and links, and its place."""
    rows = []
    for page in pages:
        around = [(0, 0.0), *((words, linked) for _, _, words, linked in page), (0, 0.0)]
        rows += [(place == ASIDE, place == STORY, heading, words, linked, *around[i], *around[i + 2]) for i, (place, heading, words, linked) in enumerate(page)]
    return np.array(rows, np.float64).reshape(-1, 9)


@dataclass
class Tree:
    """A binary decision tree: rows go left if their feature is at most the border."""

    label: bool
    feature: int = -1
    border: float = 0.0
    sides: list[Tree] = field(default_factory=list)

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
        """Splits where the Gini impurity falls most; the first such feature wins."""
        out = cls(bool(labels.mean() >= 0.5) if len(labels) else True)
        best = len(labels) * 2 * labels.mean() * (1 - labels.mean()) - 1e-9 if len(labels) else 0.0
        for i in range(rows.shape[1] if depth and best > 0 else 0):
            values = np.unique(rows[:, i])
            for border in (values[:-1] + values[1:]) / 2:
                left = rows[:, i] <= border
                rest = sum(len(y) * 2 * y.mean() * (1 - y.mean()) for y in (labels[left], labels[~left]))
                if rest < best - 1e-9:
                    best, out.feature, out.border = rest, i, float(border)
        if out.feature >= 0:
            left = rows[:, out.feature] <= out.border
            out.sides = [cls.fit(rows[part], labels[part], depth - 1) for part in (left, ~left)]
        return out

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if not self.sides:
            return np.full(len(rows), self.label)
        left, out = rows[:, self.feature] <= self.border, np.empty(len(rows), bool)
        for part, side in zip((left, ~left), self.sides, strict=True):
            out[part] = side.predict(rows[part])
        return out


def labelled_blocks(table: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels from the text of a table of labelled blocks."""
    pages, labels = [[]], []
    for line in table.splitlines():
        if not line.strip():
            pages.append([])
        elif not line.startswith("#"):
            place, heading, words, linked, label = line.split()
            pages[-1].append((place, heading == "1", int(words), float(linked)))
            labels.append(label == "1")
    return features(pages), np.array(labels, bool)


@cache
def default_tree() -> Tree:
    return Tree.fit(*labelled_blocks(Path(__file__).with_name("page_blocks.txt").read_text()))


def main_texts(pages: list[str], tree: Tree) -> list[str]:
    """Main text of each page: its blocks that the tree keeps, joined by single blanks."""
    found = [page_blocks(p) for p in pages]
    kept = iter(tree.predict(features([[(b.place, b.heading, b.words, b.linked) for b in page] for page in found])).tolist())
    return [" ".join(b.text for b in page if next(kept)) for page in found]


def extract_main_text(pages: DataFrame, html: str = "html", tree: Tree | None = None) -> DataFrame:
    """Add ``main_text`` to every page. NULL, empty and textless pages have an empty one; an input column of that name is replaced.

    Whole pages are read, whatever their length, in time proportional to it. Broken markup is read on as far as it goes.
    """
    tree = tree or default_tree()
    return map_texts(pages, html, "main_text string", lambda: lambda texts: [main_texts(texts, tree)])
