"""Parse real-world HTML into an element tree, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from wavetally.llm.html import elements
from wavetally.llm.html.media import matches_screen

# Matches a tag, comment or declaration, any of which may be truncated at the end of the input.
_MARKUP = re.compile(
    r"""<(?: (?P<closing>/?) (?P<name>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
         | !--(?: -?> | .*?(?:--!?>|\Z) )
         | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)
    for name in elements.RAW_TEXT_TAGS
}
# These tags never open an element: they are always implied, and head content is hidden wherever it appears.
_WRAPPER_TAGS = frozenset({"html", "head", "body", "colgroup"})
_PARAGRAPH_SCOPE_TAGS = elements.SCOPE_TAGS | {"button"}
_STRUCTURAL_TAGS = (
    elements.BLOCK_TAGS
    | elements.TABLE_PART_TAGS
    | elements.UNRENDERED_TAGS
    | _PARAGRAPH_SCOPE_TAGS
)


@dataclass(eq=False)
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


@dataclass
class Page:
    root: Element
    title: str | None = None
    style_sheets: list[str] = field(default_factory=list)


def parse(html: str) -> Page:
    """Parse an HTML page into a tree in linear time."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(_unescape_char_references(html[position : markup.start()]))
        position = markup.end()
        name = (markup["name"] or "").lower()
        if not name or name in _WRAPPER_TAGS:
            if name in builder.frame and not markup["closing"]:
                builder.add_attributes(name, markup["attributes"])
        elif markup["closing"]:
            builder.end(name)
        elif name in elements.RAW_TEXT_TAGS:
            end = (
                match.start()
                if (match := _RAW_TEXT_END_PATTERNS[name].search(html, position))
                else len(html)
            )
            builder.add_raw(name, markup["attributes"], html[position:end])
            position = end
        else:
            builder.start(name, markup["attributes"])
    builder.add_text(_unescape_char_references(html[position:]))
    return builder.page


def _unescape_char_references(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight already exceed the Unicode range.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element("body")]
        self.page = Page(Element("html", children=[*self._open]))
        self.frame = {"html": self.page.root, "body": self._open[0]}
        # Track the positions of each tag name and of blocks in ``_open`` to avoid scanning the stack per tag.
        self._depths: dict[str, list[int]] = {}
        self._block_depths = [0]
        self._overdue: set[Element] = set()

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def add_attributes(self, name: str, attributes: str) -> None:
        """Merge in the attributes of an ``html`` or ``body`` start tag at any position, keeping existing values."""
        if "template" not in self._depths:
            for attribute, value in _parse_attributes(attributes).items():
                self.frame[name].attributes.setdefault(attribute, value)

    def add_raw(self, name: str, attributes: str, content: str) -> None:
        if "template" in self._depths:
            return
        if name == "style":
            parsed_attrs = _parse_attributes(attributes)
            if matches_screen(parsed_attrs.get("media", "")) and parsed_attrs.get(
                "type", ""
            ).lower() in ("", "text/css"):
                self.page.style_sheets.append(content)
        elif name != "title":
            text = _unescape_char_references(content) if name == "textarea" else content
            self._open[-1].children.append(
                Element(name, _parse_attributes(attributes), [text])
            )
        elif self.page.title is None and "svg" not in self._depths:
            self.page.title = " ".join(_unescape_char_references(content).split())

    def start(self, name: str, attributes: str = "") -> None:
        if name in elements.TABLE_PART_TAGS and "table" not in self._depths:
            return
        if name in elements.IMPLIED_END_TAGS:
            self._close(*elements.IMPLIED_END_TAGS[name])
        if name in elements.BLOCK_TAGS:
            self._close(("p",), _PARAGRAPH_SCOPE_TAGS)
        parent = self._open[-1].name
        if name in elements.HEADING_TAGS and parent in elements.HEADING_TAGS:
            self._pop_to(len(self._open) - 1)
        elif name in elements.CELL_TAGS and parent != "tr":
            self.start("tr")
        elif name == "tr" and parent == "table":
            self.start("tbody")

        element = Element(name, _parse_attributes(attributes) if attributes else {})
        self._open[-1].children.append(element)
        is_self_closing = attributes.endswith("/") and any(
            tag == name or tag in self._depths for tag in ("svg", "math")
        )
        if name not in elements.VOID_TAGS and not is_self_closing:
            self._depths.setdefault(name, []).append(len(self._open))
            if name in _STRUCTURAL_TAGS:
                self._block_depths.append(len(self._open))
            self._open.append(element)

    def end(self, name: str) -> None:
        if name == "br":
            self.start(name)
        elif name == "p":
            if not self._close((name,), _PARAGRAPH_SCOPE_TAGS):
                self._open[-1].children.append(Element(name))
        elif name in elements.HEADING_TAGS:
            self._close(elements.HEADING_TAGS, elements.SCOPE_TAGS)
        elif name == "table" or name in elements.TABLE_PART_TAGS:
            self._close((name,), elements.TABLE_SCOPE_TAGS)
        elif name == "li":
            self._close(*elements.IMPLIED_END_TAGS[name])
        elif name in _STRUCTURAL_TAGS:
            self._close((name,), () if name == "template" else elements.SCOPE_TAGS)
        elif name in self._depths:
            # An inline end tag cannot close a nested block, so it is deferred until that block ends.
            if (depth := self._depths[name][-1]) > self._block_depths[-1]:
                self._pop_to(depth)
            else:
                self._overdue.add(self._open[depth])

    def _close(self, names: Collection[str], scopes: Collection[str]) -> bool:
        """Close the named elements within the innermost of ``scopes``, and return whether any were closed."""
        matching_depths = [
            self._depths[name][-1] for name in names if name in self._depths
        ]
        if matching_depths:
            scope_depth = max(
                (self._depths[name][-1] for name in scopes if name in self._depths),
                default=0,
            )
            matching_depths = [
                depth for depth in matching_depths if depth >= scope_depth
            ]
        if matching_depths:
            self._pop_to(min(matching_depths))
        return bool(matching_depths)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] in self._overdue:
            name = self._open.pop().name
            self._depths[name].pop()
            if not self._depths[name]:
                del self._depths[name]
            if name in _STRUCTURAL_TAGS:
                self._block_depths.pop()
