"""Render a page's DOM tree as lines of plain text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

from wavetally.llm.html import elements
from wavetally.llm.html.styles import Styles
from wavetally.llm.html.tables import Cell, RowGroup, align
from wavetally.llm.html.tree import Element, Page

# The maximum nesting depth in browsers, and the value the HTML standard clamps colspan to.
MAX_DOM_DEPTH = 512
MAX_COLSPAN = 1000

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_LEADING_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")
_LINE_BREAKING_TAGS = elements.BLOCK_TAGS | elements.TABLE_PART_TAGS | {"option"}


@dataclass(frozen=True)
class LayoutLimits:
    """Limits on whitespace, which can grow quadratically on adversarial pages. Text is never dropped.

    Lists, blockquotes and tables nested beyond ``max_depth`` are rendered as plain blocks; the default matches
    the browser nesting limit. ``max_padding`` caps the spaces before a table cell, even if that breaks
    column alignment. None means unlimited.
    """

    max_depth: int | None = MAX_DOM_DEPTH
    max_padding: int | None = None

    def nests(self, depth: int) -> bool:
        return self.max_depth is None or depth < self.max_depth


class _TextBuffer:
    """Accumulates completed lines and the fragments of the current line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._wants_margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if not preformatted:
            self._parts.append(text)
            return
        # Non-breaking spaces survive whitespace collapsing and are converted back to regular spaces afterwards.
        for index, line in enumerate(
            text.expandtabs().replace(" ", "\xa0").split("\n")
        ):
            if index:
                self.end_line(even_if_empty=True)
            self._parts.append(line)

    def end_line(self, even_if_empty: bool = False, margin: bool = False) -> None:
        if self._parts or even_if_empty:
            line = (
                _COLLAPSIBLE_WHITESPACE.sub(" ", "".join(self._parts))
                .lstrip(" ")
                .replace("\xa0", " ")
                .rstrip(" ")
            )
            self._parts.clear()
            if line or (even_if_empty and self.lines):
                self.add_lines([line])
        self._wants_margin |= margin

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._wants_margin and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self.lines += lines
            self._wants_margin = False

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


@dataclass
class _ListCounter:
    """Tracks a list's next item number, which is None for unordered lists."""

    number: int | None
    step: int = 1


@dataclass(frozen=True)
class _RenderContext:
    """The output buffer and inherited state used to render an element."""

    styles: Styles
    box: _TextBuffer
    limits: LayoutLimits
    depth: int = 0
    visible: bool = True
    preformatted: bool = False
    numbering: _ListCounter | None = None
    row_groups: list[RowGroup] | None = None

    def nested(self) -> _RenderContext:
        return replace(self, box=_TextBuffer(), depth=self.depth + 1)


# Each step yields child steps that must complete before it resumes, so an explicit stack can replace recursion.
_RenderStep = Iterator["_Step"]


def render(page: Page, limits: LayoutLimits = LayoutLimits()) -> str:
    """Render all visible content of a page as plain text."""
    buffer = _TextBuffer()
    stack = [
        _render_element(
            page.root,
            _RenderContext(Styles.of_sheets(page.style_sheets), buffer, limits),
        )
    ]
    while stack:
        if (child_step := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_step)
    return "\n".join(buffer.finish())


def _render_children(element: Element, context: _RenderContext) -> _RenderStep:
    for child in element.children:
        if not isinstance(child, str):
            yield _render_element(child, context)
        elif context.visible:
            context.box.write(child, context.preformatted)


def _render_element(element: Element, context: _RenderContext) -> _RenderStep:
    tag = element.name
    style = context.styles.of(element)
    buffer = context.box
    display = style.get("display")
    if display == "none":
        return
    if tag == "br":
        buffer.end_line(even_if_empty=True)
        return
    if (styles := context.styles.inside(element)) is not context.styles:
        context = replace(context, styles=styles)
    if tag == "details" and "open" not in element.attributes:
        element = replace(element, children=_find_children(element, "summary")[:1])
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = replace(context, visible=style["visibility"] == "visible")
    if tag in elements.PREFORMATTED_TAGS or "white-space" in style:
        context = replace(
            context,
            preformatted=style.get("white-space", "pre").startswith(("pre", "break")),
        )

    is_inline = (
        display.startswith(("inline", "contents"))
        if display
        else tag not in _LINE_BREAKING_TAGS
    )
    if is_inline and tag != "table" and tag not in elements.TABLE_PART_TAGS:
        yield _render_children(element, context)
        return
    has_margin = tag in elements.PARAGRAPH_TAGS and not (
        tag in elements.LIST_TAGS and context.numbering
    )
    buffer.end_line(margin=has_margin)
    yield (
        _RENDERERS_BY_TAG.get(tag, _render_children)
        if context.limits.nests(context.depth)
        else _render_children
    )(element, context)
    buffer.end_line(margin=has_margin)


def _find_children(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.name == tag
    ]


def _number(element: Element, attribute: str, default: int) -> int:
    match = _LEADING_INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_list(element: Element, context: _RenderContext) -> _RenderStep:
    if element.name != "ol":
        counter = _ListCounter(None)
    elif "reversed" in element.attributes:
        n_displayed = sum(
            context.styles.of(item).get("display") != "none"
            for item in _find_children(element, "li")
        )
        counter = _ListCounter(_number(element, "start", n_displayed), -1)
    else:
        counter = _ListCounter(_number(element, "start", 1))
    return _render_children(element, replace(context, numbering=counter))


def _render_list_item(element: Element, context: _RenderContext) -> _RenderStep:
    counter = context.numbering
    if counter is None or counter.number is None:
        return _render_indented(element, context, "- ")
    number = _number(element, "value", counter.number)
    counter.number = number + counter.step
    return _render_indented(element, context, f"{number}. ")


def _render_indented(
    element: Element, context: _RenderContext, marker: str = "  "
) -> _RenderStep:
    child_context = context.nested()
    yield _render_children(element, child_context)
    indent = " " * len(marker)
    lines = child_context.box.finish()
    context.box.add_lines(
        [
            line and (indent if index else marker) + line
            for index, line in enumerate(lines)
        ]
    )


def _table(element: Element, context: _RenderContext) -> _RenderStep:
    """Render a table, placing the caption and any text outside the cells above the rows."""
    row_groups: list[RowGroup] = [[]]
    yield _render_children(element, replace(context, row_groups=row_groups))
    context.box.end_line()
    context.box.add_lines(align(row_groups, context.limits.max_padding))


def _render_row_group(element: Element, context: _RenderContext) -> _RenderStep:
    context.row_groups.append([])
    return _render_children(element, context)


def _render_row(element: Element, context: _RenderContext) -> _RenderStep:
    context.row_groups[-1].append([])
    return _render_children(element, context)


def _render_cell(element: Element, context: _RenderContext) -> _RenderStep:
    child_context = context.nested()
    yield _render_children(element, child_context)
    colspan = min(_number(element, "colspan", 1), MAX_COLSPAN)
    rowspan = _number(element, "rowspan", 1)
    context.row_groups[-1][-1].append(
        Cell(
            child_context.box.finish(), max(colspan, 1), rowspan if rowspan >= 0 else 1
        )
    )


_RENDERERS_BY_TAG = {
    "li": _render_list_item,
    "dd": _render_indented,
    "blockquote": _render_indented,
    "table": _table,
    "tr": _render_row,
    **dict.fromkeys(elements.ROW_GROUP_TAGS, _render_row_group),
    **dict.fromkeys(elements.CELL_TAGS, _render_cell),
    **dict.fromkeys(elements.LIST_TAGS, _render_list),
}
