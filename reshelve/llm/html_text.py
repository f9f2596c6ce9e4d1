"""Render web pages as plain text, preserving their layout.

All visible text is emitted, including navigation and footers. Blocks start on new lines, paragraphs
are separated by a blank line, list items get markers and hanging indents, and table cells are
padded into columns. Pages are independent, so the job runs in a single pass without a shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reshelve.llm.batches import map_rows, encode_utf8, with_struct_fields
from reshelve.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_visible_tree,
)

PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"optgroup", "option", "textarea"}
INDENTED_TAGS = frozenset({"blockquote", "dd"})
INDENT = "  "
COLUMN_GAP = 2

# Cap padding at these widths so one huge cell cannot inflate every row. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER_PATTERN = re.compile(r"\s*([-+]?[0-9]{1,9})")


def extract_text(pages: DataFrame, html_col: Column | str = "html") -> DataFrame:
    """Add a `text` column containing the visible text of each page.

    Pages are never rejected or truncated, however long, deeply nested or malformed. Null pages and
    pages with no visible text yield an empty string. Visibility is determined by tags, attributes
    and inline styles; stylesheets and scripts are not evaluated. Each input row, including
    duplicates, produces one output row. Any existing `text` column is replaced.
    """

    def render_batch(batch: pa.Array) -> dict:
        return {
            "text": [
                render(page.decode(errors="replace")) for page in batch.to_pylist()
            ]
        }

    return with_struct_fields(
        pages, map_rows(encode_utf8(html_col), render_batch, "text string")
    )


def render(page: str) -> str:
    page = (
        page.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    return "\n".join(_lines(parse_visible_tree(page)))


class _Cell(NamedTuple):
    column: int
    end_column: int
    lines: list[str]


class _TextBuffer:
    """Buffer of rendered text. Line breaks and spaces are deferred until more text is written."""

    def __init__(self, in_list: bool):
        self._in_list = in_list
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False
        self._numbering: tuple[int, int] | None = None

    def lines(self) -> list[str]:
        text = "".join(self._parts).rstrip()
        return [line.rstrip(" ") for line in text.split("\n")] if text else []

    def add_children(self, parent: Element) -> None:
        for child in parent.children:
            if isinstance(child, Element):
                self._add_element(child)
            elif parent.keeps_spaces:
                self._write(child.rstrip("\n"))
                self._breaks += len(child) - len(child.rstrip("\n"))
            else:
                collapsed = _WHITESPACE_PATTERN.sub(" ", child)
                self._space |= collapsed.startswith(" ")
                self._write(collapsed.strip(" "))
                self._space |= collapsed.endswith(" ")

    def _write(self, text: str) -> None:
        if text:
            separator = "\n" * self._breaks or " " * self._space
            self._parts += [separator, text] if self._parts else [text]
            self._breaks, self._space = 0, False

    def _add_element(self, element: Element) -> None:
        tag, margin = element.tag, self._margin(element)
        self._breaks = max(self._breaks, margin)
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            self._write("\n".join(_render_table(element)))
        elif tag == "li":
            self._write(
                _apply_hanging_indent(
                    self._next_marker(element), _lines(element, in_list=True)
                )
            )
        elif tag in INDENTED_TAGS:
            self._write(_apply_hanging_indent(INDENT, _lines(element)))
        elif tag in LIST_TAGS:
            outer_numbering, self._numbering = self._numbering, _numbering(element)
            self.add_children(element)
            self._numbering = outer_numbering
        else:
            self.add_children(element)
        self._breaks = max(self._breaks, margin)

    def _margin(self, element: Element) -> int:
        """Return the number of line breaks required before and after an element."""
        display = element.style.get("display", "")
        if display.startswith("inline") and element.tag not in ("li", "table"):
            return 0
        if element.tag in PARAGRAPH_TAGS:
            return 1 if self._in_list and element.tag in LIST_TAGS else 2
        return int(
            element.tag in LINE_BREAK_TAGS or display in ("block", "flex", "grid")
        )

    def _next_marker(self, item: Element) -> str:
        if not self._numbering:
            return "- "
        number, step = self._numbering
        number = _get_int_attribute(item, "value", number)
        self._numbering = number + step, step
        return f"{number}. "


def _lines(element: Element, in_list: bool = False) -> list[str]:
    buffer = _TextBuffer(in_list)
    buffer.add_children(element)
    return buffer.lines()


def _apply_hanging_indent(marker: str, lines: list[str]) -> str:
    indented = "\n".join(line and " " * len(marker) + line for line in lines).lstrip(
        "\n"
    )
    return indented and marker + indented[len(marker) :]


def _numbering(element: Element) -> tuple[int, int] | None:
    """Return the start number and step of an ordered list, or None for other elements."""
    if element.tag != "ol":
        return None
    if "reversed" not in element.attributes:
        return _get_int_attribute(element, "start", 1), 1
    return (
        _get_int_attribute(
            element, "start", sum(_tag(child) == "li" for child in element.children)
        ),
        -1,
    )


def _render_table(table: Element) -> Iterator[str]:
    """Yield a table's lines. Captions and content outside any cell come first, as in browsers."""
    non_cell_content = Element("div")
    rows = list(_place_cells(_rows(table, non_cell_content)))
    yield from _lines(non_cell_content)
    offsets = _column_offsets([cell for row in rows for cell in row])
    for row in rows:
        cell_lines = [
            [(offsets[cell.column], line) for line in cell.lines] for cell in row
        ]
        for line in zip_longest(*cell_lines, fillvalue=(0, "")):
            parts, line_width = [], 0
            for offset, text in line:
                if text:
                    padding = max(offset - line_width, COLUMN_GAP if parts else 0)
                    parts += [" " * padding, text]
                    line_width += padding + _display_width(text)
            yield "".join(parts)


def _rows(parent: Element, non_cell_content: Element) -> list[list[Element]]:
    section_order = {"thead": -1, "tfoot": 1}
    rows = []
    for child in sorted(
        parent.children, key=lambda child: section_order.get(_tag(child), 0)
    ):
        if _tag(child) in ROW_GROUP_TAGS:
            rows += _rows(child, non_cell_content)
        elif _tag(child) == "tr":
            rows.append([cell for cell in child.children if _tag(cell) in CELL_TAGS])
            non_cell_content.children += [
                node for node in child.children if _tag(node) not in CELL_TAGS
            ]
        else:
            non_cell_content.children.append(child)
    return rows


def _place_cells(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign each cell to the next columns not occupied by a rowspan from an earlier row."""
    rowspans: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        placed_cells, column = [], 0
        for cell in row:
            while column in rowspans and rowspans[column][0] > row_index:
                column = rowspans[column][1]
            end_column = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            if column < MAX_TABLE_WIDTH:
                rowspans[column] = (
                    row_index + _get_int_attribute(cell, "rowspan", 1),
                    end_column,
                )
            if lines := _lines(cell):
                placed_cells.append(_Cell(column, end_column, lines))
            column = end_column
        yield placed_cells


def _column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Compute character offsets so that each column starts after all cells that end before it."""
    cells_by_end_column: dict[int, list[_Cell]] = {cell.column: [] for cell in cells}
    for cell in cells:
        cells_by_end_column.setdefault(cell.end_column, []).append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.column] + width + COLUMN_GAP)
        offsets[column] = min(offset, MAX_TABLE_WIDTH)
    return offsets


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in ("W", "F"))
        for character in base_chars
    )


def _tag(node: Element | str) -> str:
    return node.tag if isinstance(node, Element) else ""


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
