"""Renders the visible text of web pages the way a text browser lays it out."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.llm.html_tree import (
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_html,
)
from jobquarry.llm.words import slice_batches

# Cap indent and column padding so pathological markup cannot bloat the output with whitespace.
# Text past the limit is kept but not aligned.
MAX_PADDING = 200

COLUMN_GAP = 2

_TO_SPACES = re.compile(r"[\t\n\r\f]")
_SPACES = re.compile("  +")

# CSS white-space values that preserve consecutive whitespace.
_PRESERVE_WHITESPACE_MODES = ("pre", "pre-wrap", "break-spaces")

_ROMAN_NUMERALS = {
    1000: "m",
    900: "cm",
    500: "d",
    400: "cd",
    100: "c",
    90: "xc",
    50: "l",
    40: "xl",
    10: "x",
    9: "ix",
    5: "v",
    4: "iv",
    1: "i",
}


def render_pages(pages: DataFrame) -> DataFrame:
    """Extract the visible text of each page's ``html`` as ``page_id, text``, without a shuffle.

    Block elements start a new line and paragraphs are separated by a blank line. List items get
    indented bullets, numbers or letters, table cells are aligned in columns, and ``pre`` preserves
    whitespace. The head, scripts, comments, soft hyphens and content hidden by attributes or the
    page's own CSS are dropped; external stylesheets are not fetched. Visible boilerplate such as
    menus and footers is kept.

    Produces one row per input row, regardless of id. Null HTML yields null, and a page with no
    visible text yields an empty string. Malformed markup and arbitrary nesting are supported.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [html and render_html(html) for html in batch["html"].to_pylist()]
            yield batch.select(["page_id"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    utf8_pages = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("html").alias("html")
    )
    return utf8_pages.mapInArrow(render_batches, "page_id bigint, text string")


def render_html(html: str) -> str:
    """Render one page's visible text, using a stack of generators to avoid recursion."""
    flow = _TextFlow()
    stack = [_lay_out(parse_html(html), flow)]
    while stack:
        child = next(stack[-1], None)
        if child:
            stack.append(_lay_out(*child))
        else:
            stack.pop()
    return "\n".join(flow.finish())


class _Cell(NamedTuple):
    lines: list[str]
    n_columns: int
    n_rows: int
    align: str


@dataclass
class _ListCounter:
    """Numbering state of an ordered list. ``kind`` is its ``type`` attribute: 1, a, A, i or I."""

    number: int
    step: int
    kind: str


class _TextFlow:
    """Line buffer for a page or table cell that also tracks its open lists and tables."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.wants_blank = False
        self.indent = 0
        self.marker = ""
        self.numbers: list[_ListCounter | None] = []
        self.tables: list[list[list[_Cell]]] = []

    def write(self, text: str) -> None:
        text = _SPACES.sub(" ", _TO_SPACES.sub(" ", text))
        self.put(
            text.lstrip(" ") if not self.line or self.line[-1].endswith(" ") else text
        )

    def write_lines(self, text: str, preserve_whitespace: bool = True) -> None:
        write = self.put if preserve_whitespace else self.write
        *complete_lines, last_line = text.split("\n")
        for line in complete_lines:
            write(line)
            self.end_line()
        write(last_line)

    def put(self, text: str) -> None:
        if not text:
            return
        if not self.line:
            if self.wants_blank and self.lines and self.lines[-1]:
                self.lines.append("")
            self.line.append(self.marker.rjust(min(self.indent, MAX_PADDING)))
            self.wants_blank, self.marker = False, ""
        self.line.append(text)

    def end_line(self) -> None:
        line = "".join(self.line).replace("\xa0", " ").rstrip(" ")
        if line or self.lines:
            self.lines.append(line)
        self.line = []

    def end_block(self, needs_blank_line: bool) -> None:
        if self.line:
            self.end_line()
        self.wants_blank |= needs_blank_line

    def finish(self) -> list[str]:
        self.end_block(False)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _lay_out(element: Element, flow: _TextFlow) -> Iterator[tuple[Element, _TextFlow]]:
    """Write an element to ``flow``, yielding each child element with its target flow."""
    tag, child_flow, indent = element.tag, flow, 0
    needs_blank_line = tag in PARAGRAPH_TAGS and not (tag in LIST_TAGS and flow.numbers)
    if element.is_block or tag == "option":
        flow.end_block(needs_blank_line)
    if tag == "br":
        flow.end_line()
    elif tag in LIST_TAGS:
        flow.numbers.append(_build_list_counter(element) if tag == "ol" else None)
    elif tag == "li":
        marker = _next_list_marker(element, flow.numbers)
        flow.marker, indent = flow.marker + marker, len(marker)
    elif tag in ("blockquote", "dd"):
        indent = 2
    elif tag == "table":
        flow.tables.append([])
        element.children.sort(key=lambda child: _has_tag(child, "tfoot"))
    elif tag == "tr":
        flow.tables[-1].append([])
    elif tag in CELL_TAGS:
        child_flow = _TextFlow()

    flow.indent += indent
    for index, child in enumerate(element.children):
        if not isinstance(child, str):
            yield child, child_flow
            continue
        text = child.replace("\N{SOFT HYPHEN}", "")
        if index == 0 and tag in ("pre", "textarea"):
            text = text.removeprefix("\n")
        if (
            element.white_space in _PRESERVE_WHITESPACE_MODES
            or element.white_space == "pre-line"
        ):
            child_flow.write_lines(
                text, element.white_space in _PRESERVE_WHITESPACE_MODES
            )
        else:
            child_flow.write(text)
    flow.indent -= indent

    if tag in LIST_TAGS:
        flow.numbers.pop()
    elif tag == "li":
        flow.marker = flow.marker[:-indent]
    elif tag in CELL_TAGS:
        spans = (
            max(_get_int_attribute(element, name, 1), 1)
            for name in ("colspan", "rowspan")
        )
        align = (element.attributes.get("align") or "").lower()
        flow.tables[-1][-1].append(_Cell(child_flow.finish(), *spans, align))
    elif tag == "table":
        flow.end_block(False)
        flow.write_lines("\n".join(_render_table(flow.tables.pop())))
    if element.is_block or tag == "option":
        flow.end_block(needs_blank_line)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _has_tag(child: Element | str, tag: str) -> bool:
    return not isinstance(child, str) and child.tag == tag


def _build_list_counter(element: Element) -> _ListCounter:
    is_reversed = "reversed" in element.attributes
    default_start = (
        sum(_has_tag(child, "li") for child in element.children) if is_reversed else 1
    )
    kind = element.attributes.get("type") or "1"
    return _ListCounter(
        _get_int_attribute(element, "start", default_start),
        -1 if is_reversed else 1,
        kind,
    )


def _next_list_marker(item: Element, counters: list[_ListCounter | None]) -> str:
    if not counters or counters[-1] is None:
        return "- "
    counter = counters[-1]
    number = _get_int_attribute(item, "value", counter.number)
    counter.number = number + counter.step
    label = _format_list_number(number, counter.kind.lower())
    return f"{label.upper() if counter.kind.isupper() else label}. "


def _format_list_number(number: int, kind: str) -> str:
    """Format a list number as letters or Roman numerals, falling back to decimal digits."""
    label = ""
    if kind == "a":
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            label = string.ascii_lowercase[letter_index] + label
    elif kind == "i" and 0 < number < 4000:
        for value, numeral in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            label += numeral * count
    return label or str(number)


def _render_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the rendered lines of a table. Cells are left-aligned by default."""
    grid = list(_assign_columns(rows))
    cells = sorted(
        (entry for row in grid for entry in row), key=lambda e: e[1].n_columns
    )
    widths = [0] * max((column + cell.n_columns for column, cell in cells), default=0)
    for column, cell in cells:
        required_width = (
            max(map(_display_width, cell.lines), default=-COLUMN_GAP) + COLUMN_GAP
        )
        end = column + cell.n_columns
        widths[end - 1] += max(0, required_width - sum(widths[column:end]))
    offsets = [min(offset, MAX_PADDING) for offset in accumulate(widths, initial=0)]

    for row in grid:
        height = max((len(cell.lines) for _, cell in row), default=0)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, cell in row:
            cell_width = offsets[column + cell.n_columns] - offsets[column] - COLUMN_GAP
            for i, text in enumerate(cell.lines):
                free_space = max(cell_width - _display_width(text), 0)
                start = offsets[column] + {
                    "right": free_space,
                    "center": free_space // 2,
                }.get(cell.align, 0)
                padding = max(
                    start - line_widths[i], COLUMN_GAP if line_widths[i] else 0
                )
                lines[i] += [" " * padding, text]
                line_widths[i] += padding + _display_width(text)
        yield from map("".join, lines)


def _assign_columns(rows: list[list[_Cell]]) -> Iterator[list[tuple[int, _Cell]]]:
    """Yield each row's ``(start_column, cell)`` pairs, skipping columns occupied by a rowspan."""
    occupied_until: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        positioned_cells, column = [], 0
        for cell in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            end = column + min(cell.n_columns, MAX_PADDING)
            positioned_cells.append((column, cell._replace(n_columns=end - column)))
            occupied_until.update(
                dict.fromkeys(range(column, end), row_index + cell.n_rows)
            )
            column = end
        yield positioned_cells


def _display_width(text: str) -> int:
    """Return the width of ``text`` in terminal columns."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )
