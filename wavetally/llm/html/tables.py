"""Pad table cells so that columns align in a monospace font."""

from __future__ import annotations

import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

COLUMN_GAP = 2


class Cell(NamedTuple):
    """A table cell. Spans are at least 1, except that ``n_rows=0`` spans the rest of the row group."""

    lines: list[str]
    n_columns: int = 1
    n_rows: int = 1


RowGroup = list[list[Cell]]


def display_width(text: str) -> int:
    """Return the display width, counting East Asian wide characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def align(groups: list[RowGroup], max_padding: int | None = None) -> list[str]:
    """Render a table as lines of text, sizing each row to its tallest cell and each column to its widest."""
    placed_rows = [row for group in groups for row in _place(group)]
    spans_by_stop, boundaries = defaultdict(list), {0}
    for start, stop, lines in (cell for row in placed_rows for cell in row):
        spans_by_stop[stop].append(
            (start, max(map(display_width, lines)) + COLUMN_GAP if lines else 0)
        )
        boundaries.update((start, stop))
    offsets = {0: 0}
    for previous, boundary in pairwise(sorted(boundaries)):
        offsets[boundary] = max(
            [
                offsets[previous],
                *(offsets[start] + width for start, width in spans_by_stop[boundary]),
            ]
        )

    output_lines = []
    for row in placed_rows:
        height = max((len(lines) for _, _, lines in row), default=0)
        parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for start, _, lines in row:
            for line_index, line in enumerate(lines):
                if line:
                    padding = min(
                        offsets[start] - line_widths[line_index],
                        max_padding or offsets[start],
                    )
                    parts[line_index].append(" " * padding + line)
                    line_widths[line_index] += padding + display_width(line)
        output_lines += map("".join, parts)
    return output_lines


class _OccupiedColumns:
    """Column intervals, stored as a sorted list of alternating starts and stops. Adjacent intervals are merged."""

    def __init__(self) -> None:
        self._edges: list[int] = []

    def next_free(self, column: int, width: int) -> tuple[int, int]:
        """Return the first free interval at or after ``column``, at most ``width`` columns wide."""
        index = bisect_right(self._edges, column)
        if index % 2:
            column, index = self._edges[index], index + 1
        return column, min([column + width, *self._edges[index : index + 1]])

    def flip(self, interval: tuple[int, int]) -> None:
        """Toggle a column interval between entirely free and entirely occupied."""
        for boundary in interval:
            index = bisect_left(self._edges, boundary)
            if self._edges[index : index + 1] == [boundary]:
                del self._edges[index]
            else:
                self._edges.insert(index, boundary)


def _place(rows: RowGroup) -> list[list[tuple[int, int, list[str]]]]:
    """Assign each cell a ``[start, stop)`` column range, starting past any columns occupied by earlier row spans."""
    occupied = _OccupiedColumns()
    releases_by_row = defaultdict(list)
    placed_rows = []
    for row_index, row in enumerate(rows):
        for interval in releases_by_row.pop(row_index, ()):
            occupied.flip(interval)
        stop, cells = 0, []
        for cell in row:
            interval = occupied.next_free(stop, cell.n_columns)
            if cell.n_rows != 1:
                occupied.flip(interval)
                releases_by_row[row_index + (cell.n_rows or len(rows))].append(interval)
            stop = interval[0] + cell.n_columns
            cells.append((interval[0], stop, cell.lines))
        placed_rows.append(cells)
    return placed_rows
