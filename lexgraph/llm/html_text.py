"""Visible text of web pages, laid out as a browser would show it.

A page is read tag by tag into a stack of open elements.  Start tags that imply the end of an
open element, such as a list item or table cell, close it first, and cells without a row get
one.  Hidden elements are followed but emit nothing.  Blocks start new lines, paragraphs and
their like keep a blank line around them, list items get their mark, and the cells of a table
are aligned in columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from lexgraph.llm.columns import arrow_function

WIDEST = 40  # cells are padded up to so many characters; longer ones push the rest of their row

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?/][^>]*>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style template noscript title svg math iframe object audio video canvas datalist".split())
_RAW = frozenset("script style title textarea iframe noscript".split())
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
_BLOCK = _SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form "
    "header html legend li main menu nav option section summary tbody tfoot thead tr".split()
)
# A start tag closes open elements of the second group, but looks no further than the third.
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("tbody", "thead", "tfoot"))
_IMPLIED = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu", "table"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "td": (_CELLS, frozenset(("table",))),
    "th": (_CELLS, frozenset(("table",))),
    "tr": (_CELLS | {"tr", "caption"}, frozenset(("table",))),
    **{tag: (_CELLS | _ROWS | {"tr", "caption"}, frozenset(("table",))) for tag in _ROWS},
    "option": (frozenset(("option",)), frozenset(("select",))),
    "body": (frozenset(("head",)), frozenset()),
}
_PARAGRAPH = (frozenset(("p",)), frozenset(("table", "td", "th", "caption", "button", "object")))


@dataclass(slots=True)
class Flow:
    """Lines of text under construction."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    blank: bool = False
    indent: str = ""
    mark: str = ""

    def text(self, text: str, exact: bool) -> None:
        if exact:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self._add(first)
            for line in rest:
                self.end_line(keep=True)
                self._add(line)
            return
        text = _SPACE.sub(" ", text)
        if text.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        self._add(text)

    def _add(self, text: str) -> None:
        if text:
            self.line.append(text)

    def end_line(self, keep: bool = False) -> None:
        line = "".join(self.line).rstrip()
        self.line = []
        if line or keep:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.lines.append((self.indent + self.mark + line).rstrip())
            self.mark = " " * len(self.mark)

    def space(self) -> None:
        self.end_line()
        self.blank = True

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


@dataclass(slots=True)
class Element:
    tag: str
    hidden: bool
    exact: bool
    number: int = 0  # of the last item, in a list
    flow: Flow | None = None  # the flow that its text goes to, if it has one of its own
    rows: list[list[list[str]]] | None = None  # of a table
    outer: tuple[str, str] = ("", "")


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Lines in which the cells of a column start at the same place."""
    widths: dict[int, int] = {}
    for row in rows:
        for column, cell in enumerate(row):
            widths[column] = max(widths.get(column, 0), *(min(len(line), WIDEST) for line in cell or [""]))
    out = []
    for row in rows:
        for at in range(max((len(cell) for cell in row), default=0)):
            cells = [(cell[at] if at < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)]
            out.append("  ".join(cells).rstrip())
    return out


class _Page:
    def __init__(self) -> None:
        self.flow = Flow()
        self.stack = [Element("", False, False)]

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK:
            self._imply(*_PARAGRAPH)
        if tag in _IMPLIED:
            self._imply(*_IMPLIED[tag])
        above = self.stack[-1]
        hidden = above.hidden or tag in _UNSEEN or (bool(attributes) and self._hides(tag, attributes))
        if tag == "br" and not hidden:
            self.flow.end_line(keep=bool(self.flow.line))
        if tag in _VOID:
            if not hidden and tag == "hr":
                self.flow.space()
            return
        element = Element(tag, hidden, above.exact or tag in ("pre", "textarea"))
        self.stack.append(element)
        if hidden:
            return
        if tag in _SPACED and not (tag in ("ul", "ol") and self._inside("li")):
            self.flow.space()
        elif tag in _BLOCK:
            self.flow.end_line()
        if tag == "li":
            self._item(element)
        elif tag == "table":
            element.rows = []
        elif tag in _CELLS:
            table = self._inside("table")
            if table is not None and table.rows is not None:
                if not self._inside("tr", "table") or not table.rows:
                    # A cell outside any row implies one.
                    if not table.rows or self.stack[-2].tag != "table":
                        table.rows.append([])
                element.flow, self.flow = self.flow, Flow()
        elif tag == "tr":
            table = self._inside("table")
            if table is not None and table.rows is not None:
                table.rows.append([])

    @staticmethod
    def _hides(tag: str, attributes: str) -> bool:
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or (name == "style" and _HIDING.search(unescape(value))):
                return True
        return False

    def _inside(self, tag: str, stop: str = "") -> Element | None:
        for element in reversed(self.stack[:-1]):
            if element.tag == tag:
                return element
            if element.tag == stop or (tag != "table" and element.tag in _CELLS):
                return None
        return None

    def _item(self, element: Element) -> None:
        parent = next((x for x in reversed(self.stack[:-1]) if x.tag in ("ul", "ol", "menu")), None)
        mark = "- "
        if parent is not None and parent.tag == "ol":
            parent.number += 1
            mark = f"{parent.number}. "
        element.outer = (self.flow.indent, self.flow.mark)
        self.flow.indent, self.flow.mark = self.flow.indent + " " * len(self.flow.mark), mark

    def _imply(self, closed: frozenset, scope: frozenset) -> None:
        for place in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[place].tag
            if tag in closed:
                self._close_to(place)
                # One row end may imply that of its section too.
                if len(closed) < 3:
                    return
            elif tag in scope:
                return

    def close(self, tag: str) -> None:
        for place in range(len(self.stack) - 1, 0, -1):
            found = self.stack[place].tag
            if found == tag:
                self._close_to(place)
                return
            if found in _CELLS and tag not in ("table", "tr", *_ROWS):
                return

    def _close_to(self, place: int) -> None:
        while len(self.stack) > place:
            self._end(self.stack.pop())

    def _end(self, element: Element) -> None:
        if element.hidden:
            return
        tag = element.tag
        if element.flow is not None:
            lines = self.flow.finish()
            self.flow = element.flow
            table = next(x for x in reversed(self.stack) if x.rows is not None)
            table.rows[-1].append(lines)
        elif tag == "table":
            for line in _aligned(element.rows or []):
                self.flow.text(line, True)
                self.flow.end_line()
            self.flow.space()
        elif tag == "li":
            self.flow.end_line()
            self.flow.indent, self.flow.mark = element.outer
        elif tag in _SPACED and not (tag in ("ul", "ol") and any(x.tag == "li" for x in self.stack)):
            self.flow.space()
        elif tag in _BLOCK:
            self.flow.end_line()

    def text(self, text: str) -> None:
        top = self.stack[-1]
        if text and not top.hidden:
            self.flow.text(unescape(text) if "&" in text else text, top.exact)

    def finish(self) -> str:
        self._close_to(1)
        return "\n".join(self.flow.finish())


def visible_text(html: str) -> str:
    """The text that a page shows, with its lines, lists and tables."""
    page, at = _Page(), 0
    while True:
        match = _TAG.search(html, at)
        if match is None:
            page.text(html[at:])
            return page.finish()
        page.text(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            page.close(tag)
            continue
        page.open(tag, match[3])
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            stop = end.start() if end else len(html)
            page.text(html[at:stop])
            at = stop


@arrow_function("string")
def _render(pages: pa.Array) -> pa.Array:
    return pa.array([visible_text(html.as_py() or "") for html in pages], pa.string())


def with_visible_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Add ``name``, the visible text of ``html``, to every row of ``pages``.

    A null or empty page has an empty text, and text without tags is kept with its white space
    folded.  Broken markup is read as far as it goes.  All rows and other columns are kept.
    """
    return pages.withColumn(name, _render("html"))
