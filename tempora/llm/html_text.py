"""Visible text of HTML pages, laid out as a reader would see it.

A small tree builder closes elements that authors leave open and drops what is
not shown. The text is then written block by block: paragraphs apart, list items
with their marks, table cells in aligned columns, preformatted text as it is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Element classes of the HTML standard.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "iframe", "object", "audio", "video", "canvas"}
# Of drawings (svg) and formulas (math): what is not shown, what holds HTML again, and the HTML tags that end them.
FOREIGN_UNSEEN = {"defs", "symbol", "desc", "metadata", "clippath", "mask", "marker", "pattern", "annotation", "annotation-xml"}
FOREIGN_HTML = {"foreignobject", "desc", "title", "mi", "mo", "mn", "ms", "mtext", "annotation-xml"}
FOREIGN_ENDS = {
    "b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2", "h3", "h4", "h5", "h6",
    "head", "hr", "i", "img", "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small", "span", "strike", "strong",
    "sub", "sup", "table", "tt", "u", "ul", "var",
}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "caption", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer",
    "form", "header", "html", "legend", "li", "main", "nav", "option", "section", "summary", "tbody", "tfoot", "thead", "tr",
}
# A start tag ends the open elements named first, unless one of the second lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
# What may stand in a head; anything else ends it.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
NOT_DISPLAYED = re.compile(r"(?i)(?:^|;)\s*display\s*:\s*none")
VISIBILITY = re.compile(r"(?i)(?:^|;)\s*visibility\s*:\s*(visible|initial|hidden|collapse)")
BLANKS = re.compile(r"[ \t\n\r\f]+")
# Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
SPACE = r" \t\n\r\f"
ATTRIBUTE = rf"""([^{SPACE}/>][^{SPACE}/>=]*+)(?:[{SPACE}]*+=[{SPACE}]*+("[^"]*+"|'[^']*+'|[^{SPACE}>"'][^{SPACE}>]*+))?+"""
ATTRIBUTES = re.compile(ATTRIBUTE)
# Group 1 is the slash of an end tag, 2 the name, 3 the attributes.
TAG = re.compile(rf"<(/?)([A-Za-z][^{SPACE}/>]*+)((?:[{SPACE}/]*+(?:{ATTRIBUTE}))*+)[{SPACE}/]*+>")
COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
DECLARATION = re.compile(r"<[^>]*+>")
# Group 1 is the first letter of a tag's name.
MARKUP = re.compile(r"<(?:/?([A-Za-z])|[!?]|/.)", re.DOTALL)
MAX_DEPTH = 200
MAX_COLUMN = 40
# Rows or columns that a cell may span; beyond that only its alignment suffers.
MAX_SPAN = 100


class Element:
    """``shown`` is false if nothing in it is displayed; ``seen`` if its own text is visible, which its children inherit."""

    __slots__ = ("tag", "foreign", "shown", "seen", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str], foreign: bool = False, seen: bool = True):
        self.tag, self.foreign, self.attributes, self.children = tag, foreign, attributes, []
        style = attributes.get("style", "")
        self.shown = tag not in UNSEEN and not (foreign and tag in FOREIGN_UNSEEN) and "hidden" not in attributes and not NOT_DISPLAYED.search(style)
        said = VISIBILITY.findall(style) if style else []
        self.seen = said[-1].lower() in {"visible", "initial"} if said else seen


class TreeBuilder:
    """Builds the element tree; nesting beyond MAX_DEPTH is flattened, but what is hidden stays so.

    Markup that never ends, such as an open comment, takes the rest of the page
    with it, as in a browser. So each character is looked at a bounded number
    of times, however broken the page.
    """

    def __init__(self, html: str):
        self.root = Element("html", {})
        self.open = [self.root]
        # Where in ``open`` the elements of each tag stand.
        self.places: dict[str, list[int]] = {}
        place = 0
        while markup := MARKUP.search(html, place):
            start = markup.start()
            self._text(unescape(html[place:start]))
            kind = COMMENT if html.startswith("<!--", start) else TAG if markup[1] else DECLARATION
            token = kind.match(html, start)
            if not token:
                return
            place = token.end()
            if kind is TAG:
                slash, tag, attributes = token[1], token[2].lower(), token[3]
                if slash:
                    self._close({tag}, {"table"} if tag != "table" else set())
                    continue
                # A slash within an unquoted value belongs to the value.
                element, closed = self._start(tag, attributes, html.endswith("/>", token.end(3), place))
                if tag in RAW and not closed:
                    end = re.compile(f"(?i)</{tag}(?=[{SPACE}/>])|\\Z").search(html, place).start()
                    if element.seen:
                        element.children.append(unescape(html[place:end]) if tag in {"textarea", "title"} else html[place:end])
                    place = end
        self._text(unescape(html[place:]))

    def _close(self, tags: set[str], barriers: set[str]) -> None:
        place, barrier = (max((self.places[tag][-1] for tag in some if self.places.get(tag)), default=0) for some in (tags, barriers))
        if place > barrier:
            self._cut(place)

    def _cut(self, place: int) -> None:
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def _start(self, tag: str, attributes: str, slash: bool) -> tuple[Element, bool]:
        """The new element, and whether it is closed already."""
        if tag in FOREIGN_ENDS:
            while self.open[-1].foreign and self.open[-1].tag not in FOREIGN_HTML:
                self._cut(len(self.open) - 1)
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close({"head"}, set())
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "button"})
        values: dict[str, str] = {}
        for name, value in ATTRIBUTES.findall(attributes):
            values.setdefault(name.lower(), unescape(value[1:-1] if value[:1] in {'"', "'"} else value))
        parent = self.open[-1]
        element = Element(tag, values, tag in {"svg", "math"} or parent.foreign and parent.tag not in FOREIGN_HTML, parent.seen)
        parent.children.append(element)
        if tag in VOID or slash and element.foreign:
            return element, True
        inner = element
        # The cells of a row are never flattened into it.
        if element.shown and tag not in RAW and len(self.open) >= MAX_DEPTH + (tag in {"td", "th"}):
            inner = Element(tag, {}, element.foreign, element.seen)
            inner.children = parent.children
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(inner)
        return element, False

    def _text(self, text: str) -> None:
        if self.open[-1].tag == "head" and BLANKS.sub("", text):
            self._close({"head"}, set())
        if text and self.open[-1].seen:
            self.open[-1].children.append(text)


class Page:
    """Text under construction: words flow until a block asks for a new line."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.gap, self.prefix = 0, False, ""

    def line(self, breaks: int = 1) -> None:
        if self.parts:
            self.breaks = max(self.breaks, breaks)
        self.gap = False

    def write(self, text: str, indent: int = 0, keep: bool = False) -> None:
        if keep:
            body, before, after = text, False, False
        else:
            body = BLANKS.sub(" ", text)
            before, after, body = body[:1] == " ", body[-1:] == " ", body.strip(" ")
        if not body:
            self.gap |= before
            return
        if self.breaks or not self.parts:
            self.parts.append("\n" * self.breaks + (self.prefix or " " * indent))
            self.breaks, self.prefix = 0, ""
        elif self.gap or before:
            self.parts.append(" ")
        self.parts.append(body.replace("\n", "\n" + " " * indent) if keep else body)
        self.gap = after

    def text(self) -> str:
        return "".join(self.parts).rstrip()


def render(element: Element, page: Page, indent: int = 0, keep: bool = False) -> None:
    number = int(start) if (start := element.attributes.get("start", "")).isdecimal() and len(start) < 10 else 1
    for child in element.children:
        if isinstance(child, str):
            page.write(child, indent, keep)
            continue
        tag = child.tag
        if not child.shown:
            continue
        if tag == "br":
            page.breaks, page.gap = page.breaks + bool(page.parts), False
        elif tag == "img":
            page.write(child.attributes.get("alt", "") if child.seen else "", indent)
        elif tag == "table":
            page.line(2)
            page.write("\n".join(table_lines(child)), indent, keep=True)
            page.line(2)
        elif tag in BLOCKS or child.foreign and tag == "text":
            space = 2 if tag in SPACED and not (tag in {"ul", "ol"} and element.tag == "li") else 1
            page.line(space)
            inner = indent
            if tag == "li":
                mark = f"{number}. " if element.tag == "ol" else "- "
                page.prefix, inner, number = " " * indent + mark, indent + len(mark), number + 1
            elif tag in {"dd", "blockquote"}:
                inner = indent + 2
            render(child, page, inner, keep or tag == "pre")
            page.line(space)
            page.prefix = ""
        else:
            render(child, page, indent, keep)


class Cell(NamedTuple):
    text: str
    columns: int = 1
    rows: int = 1


def _span(cell: Element, name: str) -> int:
    value = cell.attributes.get(name, "").strip()
    return max(1, min(int(value[:9]), MAX_SPAN)) if value.isdecimal() else 1


def table_rows(element: Element) -> Iterator[list[Cell]]:
    """The cells, row by row; what stands outside cells is a row of its own."""
    for child in element.children:
        if isinstance(child, str):
            if child.strip():
                yield [Cell(BLANKS.sub(" ", child).strip())]
        elif child.shown and child.tag in {"thead", "tbody", "tfoot"}:
            yield from table_rows(child)
        elif child.shown and child.tag != "tr":
            yield [Cell(cell_text(child))]
        elif child.shown:
            cells = [cell for cell in child.children if (cell.strip() if isinstance(cell, str) else cell.shown)]
            yield [
                Cell(BLANKS.sub(" ", cell).strip()) if isinstance(cell, str) else Cell(cell_text(cell), _span(cell, "colspan"), _span(cell, "rowspan"))
                for cell in cells
            ]


def placed_rows(table: Element) -> list[list[tuple[int, Cell]]]:
    """Every row's cells with their columns, past those that cells of earlier rows reach into."""
    out, reaching = [], []
    for row in table_rows(table):
        taken, column, placed = sorted(reaching), 0, []
        for cell in row:
            while taken and taken[0][0] < column + cell.columns:
                column = max(column, taken.pop(0)[1])
            placed.append((column, cell))
            column += cell.columns
        reaching = [(start, stop, left - 1) for start, stop, left in reaching if left > 1]
        reaching += [(start, start + cell.columns, cell.rows - 1) for start, cell in placed if cell.rows > 1]
        out.append(placed)
    return out


def cell_text(cell: Element) -> str:
    page = Page()
    render(cell, page)
    return BLANKS.sub(" ", page.text())


def table_lines(table: Element) -> list[str]:
    """Cells padded to the width of their columns, up to MAX_COLUMN."""
    rows = [row for row in placed_rows(table) if any(cell.text for _, cell in row)]
    # Columns in which no cell starts take no room.
    number = {column: place for place, column in enumerate(sorted({column for row in rows for column, _ in row}))}
    starts = sorted(number)
    rows = [[(number[column], bisect_left(starts, column + cell.columns), cell.text) for column, cell in row] for row in rows]
    widths = [0] * len(starts)
    for wide in (False, True):
        for row in rows:
            for start, stop, text in row[:-1]:
                if (stop - start > 1) == wide:
                    room = sum(widths[start : stop - 1]) + 2 * (stop - start - 1)
                    widths[stop - 1] = max(widths[stop - 1], min(len(text), MAX_COLUMN) - room)
    places = list(accumulate(widths, lambda place, width: place + width + 2, initial=0))
    lines = []
    for row in rows:
        line, behind = "", 0
        for start, _, text in row:
            # After a cell that is too long, the rest of its row moves right.
            line = line.ljust(places[start] + behind)
            behind = len(line) - places[start]
            line += text + "  "
            behind = max(behind, 0)
        lines.append(line.rstrip())
    return lines


def visible_text(html: str) -> str:
    """The text a reader sees, in reading order."""
    page = Page()
    render(TreeBuilder(html).root, page)
    return page.text()


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and ``text``, the visible text of each whole page.

    A null page has a null text, a page that shows nothing an empty one. There
    is one result row per input row; other columns are not read.
    """

    @F.pandas_udf("string")
    def extract(whole: pd.Series) -> pd.Series:
        return whole.map(visible_text, na_action="ignore")

    return pages.select(key, extract(F.col(html)).alias("text"))
