"""The main text of web pages, as their maximum-scoring stretch.

A page is a row of words and tags. Words score for it where they stand like the main text of labelled pages, and
against it where they stand like menus or adverts; tags score against it, by how often they lie between main text. One linear scan
finds the stretch with the highest sum. Elements that labelled pages use for asides, such as an advert between two
paragraphs, are then left out of the stretch.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")
OPENING, CLOSING = "{{", "}}"  # stand around main text in labelled pages

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL
)
NAMING = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content is not text of the page.
SILENT = frozenset("script style title textarea iframe noscript noembed noframes template svg canvas object select button audio video".split())
# Elements that end a block of text where they start and where they end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WHOLE = frozenset("html body main article".split())  # their names say nothing about asides: a page may be called "with-sidebar"
# The header of a page is an aside, but not that of one of its parts.
HEADERS, HEADED = frozenset(("header", ".header")), frozenset("article main section .article .content .entry .post .story".split())
# An element with one of these names ends where the next such one starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BARRIERS = frozenset("ul ol dl table article aside section nav footer header main div body".split())


class Element(NamedTuple):
    name: str
    marks: frozenset[str]
    parent: int


class Run(NamedTuple):
    """A tag, or the text between two tags."""

    tag: str
    text: str
    element: int
    block: int
    linked: bool


@lru_cache(maxsize=10_000)
def marks_of(name: str, attributes: str) -> frozenset[str]:
    """What an element is called: its tag and role, and the words of its class and id, each after a dot."""
    marks = {name}
    if not attributes:
        return frozenset(marks)
    for key, value in NAMING.findall(attributes) if name not in WHOLE else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "role":
            marks.update(value.lower().split())
        elif key in ("class", "id"):
            for part in value.split():
                words = [w.lower() for w in NAME_WORD.findall(part)]
                marks |= {"." + w for w in words} if words[:1] not in (["has"], ["no"], ["with"]) else set()
        elif key == "hidden" or (key == "aria-hidden" and value == "true") or re.search(r"display\s*:\s*none", value):
            marks.add("hidden")
    return frozenset(marks)


def read_page(page: str) -> tuple[list[Element], list[Run]]:
    """A page's elements and its runs of tags and text, in order. Elements left open end with their parent."""
    elements, runs = [Element("", frozenset(), -1)], []
    stack, block, linked, place, end = [0], 0, 0, 0, len(page)
    while place < end:
        found = MARKUP.search(page, place)
        start = found.start() if found else end
        if start > place:
            text = page[place:start]
            runs.append(Run("", html.unescape(text) if "&" in text else text, stack[-1], block, linked > 0))
        if not found:
            break
        place = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in SILENT and not found[1]:
            closing = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, place)
            place = closing.end() if closing else (end if name in ("script", "style") else place)
            continue
        if name in BLOCKS:
            block += 1
        elif name in ("br", "td", "th"):
            runs.append(Run("", " ", stack[-1], block, False))
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].name == name), 0)
            if depth:
                del stack[depth:]
        elif name not in VOID:
            ending = {"p"} if name in BLOCKS else set()
            ending |= SIBLINGS.get(name, set())
            for i in range(len(stack) - 1, 0, -1):
                open_name = elements[stack[i]].name
                if open_name in ending:
                    del stack[i:]
                    break
                if open_name in BARRIERS:
                    break
            marks = marks_of(name, found[3])
            if not HEADERS.isdisjoint(marks) and any(not HEADED.isdisjoint(elements[i].marks) for i in stack):
                marks -= HEADERS
            elements.append(Element(name, marks, stack[-1]))
            stack.append(len(elements) - 1)
        if name == "a" or linked:
            linked = sum(elements[i].name == "a" for i in stack)
        runs.append(Run(name, "", stack[-1], block, linked > 0))
    return elements, runs


def weigh(for_it: float, against: float) -> float:
    return math.log((for_it + 0.5) / (against + 0.5))


@dataclass
class Layout:
    """What labelled pages teach: names of asides, scores of words by their place, and of tags."""

    asides: frozenset[str] = frozenset()
    words: dict[tuple[str, bool], float] = field(default_factory=dict)
    tags: dict[tuple[str, str], float] = field(default_factory=dict)

    def score(self, run: Run, place: str) -> float:
        """What a run adds to a stretch of the page. Insets are stepped over."""
        if place == "inset":
            return 0.0
        return self.tags.get((place, run.tag), -0.1) if run.tag else len(run.text.split()) * self.words.get((place, run.linked), 0.0)

    def hidden(self, elements: list[Element], runs: list[Run]) -> list[bool]:
        """Whether each element is an aside or in one. If all text is, elements with most of it are none."""
        own = [not self.asides.isdisjoint(e.marks) and e.name not in WHOLE for e in elements]
        hidden = inherit(elements, own)
        if all(hidden[r.element] for r in runs if r.text.strip()):
            inside = [0] * len(elements)
            for r in runs:
                inside[r.element] += len(r.text)
            for i in range(len(elements) - 1, 0, -1):
                inside[elements[i].parent] += inside[i]
            hidden = inherit(elements, [o and 2 * n <= inside[0] for o, n in zip(own, inside)])
        return hidden


def inherit(elements: list[Element], own: list[bool]) -> list[bool]:
    """Whether each element or one around it has the property; elements come after those around them."""
    out = []
    for element, mine in zip(elements, own):
        out.append(mine or (element.parent >= 0 and out[element.parent]))
    return out


def places(elements: list[Element], runs: list[Run], hidden: list[bool]) -> list[str]:
    """Where each element stands: in an aside, in the page's article (else its main part), beside it, or on a page without.

    An aside within the article, or on a page without one an aside among paragraphs, is an inset.
    """
    for name in ("article", "main"):
        inside = inherit(elements, [name in e.marks and not h for e, h in zip(elements, hidden)])
        if any(inside[r.element] and not hidden[r.element] and r.text.strip() for r in runs):
            return [("inset" if h else "inside") if i else ("aside" if h else "beside") for h, i in zip(hidden, inside)]
    spoken = {r.element for r in runs if r.text.strip() and not hidden[r.element]}
    among = spoken | {elements[i].parent for i in spoken if elements[i].name == "p"}
    inset = inherit(elements, [h and e.parent in among for e, h in zip(elements, hidden)])
    return ["inset" if i else "aside" if h else "open" for i, h in zip(inset, hidden)]


def fit_layout(pages: Iterable[str]) -> Layout:
    """Learn from pages whose main text stands in double braces."""
    aside, held, texts = Counter(), Counter(), []
    for page in pages:
        elements, runs = read_page(page)
        wanted, depth = [], 0
        for r in runs:
            wanted.append(bool(depth) or OPENING in r.text)
            depth += r.text.count(OPENING) - r.text.count(CLOSING)
        full, spoken = [False] * len(elements), [False] * len(elements)
        for r, w in zip(runs, wanted):
            if r.text.strip():
                full[r.element] |= w
                spoken[r.element] = True
        for i in range(len(elements) - 1, 0, -1):
            full[elements[i].parent] |= full[i]
            spoken[elements[i].parent] |= spoken[i]
        for i, e in enumerate(elements[1:], 1):
            if full[i]:
                held.update(e.marks)
            elif spoken[i] and full[e.parent]:
                aside.update(e.marks)
        texts.append((elements, runs, wanted))
    layout = Layout(frozenset(m for m in aside if not held[m]))
    words, tags = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for elements, runs, wanted in texts:
        place = places(elements, runs, layout.hidden(elements, runs))
        main = [i for i, w in enumerate(wanted) if w]
        for i, r in enumerate(runs):
            if r.tag:
                tags[place[r.element], r.tag][main[0] < i < main[-1]] += 1
            else:
                words[place[r.element], r.linked][wanted[i]] += len(r.text.split())
    layout.words = {k: weigh(yes, no) for k, (no, yes) in words.items()}
    layout.tags = {k: -max(weigh(no, yes), 0.0) - 0.01 for k, (no, yes) in tags.items()}
    return layout


def best_stretch(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the stretch with the highest sum above 0, the first of equals; (0, 0) if there is none."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, layout: Layout) -> str:
    """The main text of a page: its blocks in page order, with an empty line between them."""
    elements, runs = read_page(page)
    hidden = layout.hidden(elements, runs)
    place = places(elements, runs, hidden)
    start, end = best_stretch(layout.score(r, place[r.element]) for r in runs)
    if start == end:
        return ""
    first, last, blocks = runs[start].block, runs[end - 1].block, defaultdict(list)
    for r in runs:
        if first <= r.block <= last and r.text and place[r.element] in ("inside", "open"):
            blocks[r.block].append(r.text)
    return "\n\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def extract_main_text(pages: DataFrame, layout: Layout | None = None) -> DataFrame:
    """(page_id, url, text) of every row of a table (page_id, url, html).

    Without a ``layout``, the library's own labelled pages teach it. Character references are decoded, white space
    within a block becomes one space, and blocks are parted by an empty line. NULL and empty pages, and pages without main text, have
    an empty text. Repeated rows and NULL ids are kept; other columns are ignored; a page is read whole.
    """
    layout = layout or fit_layout(LABELLED_PAGES.read_text(encoding="utf-8").split("\n\n"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(page.as_py() or "", layout) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(text, pa.string())], ["page_id", "url", "text"])

    plain = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return plain.mapInArrow(extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
