"""Resolve the subset of CSS that controls the visibility and layout of an element's text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from wavetally.llm.html import elements
from wavetally.llm.html.media import matches_screen
from wavetally.llm.html.selectors import (
    CompoundSelector,
    Selector,
    get_simple_selectors,
    parse_selectors,
)
from wavetally.llm.html.tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)


class _Declaration(NamedTuple):
    """A CSS declaration. For the same property, the declaration that compares greater takes precedence."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    order: tuple[int, int]
    property: str
    value: str


def _parse_declarations(
    block: str, specificity: tuple[int, ...] = (), rule_index: int = 0
) -> Iterator[_Declaration]:
    """Parse the declarations of a style sheet rule, or of an inline style if ``specificity`` is empty."""
    for position, (name, value, important) in enumerate(
        _DECLARATION.findall(block.lower())
    ):
        yield _Declaration(
            bool(important),
            not specificity,
            specificity,
            (rule_index, position),
            name,
            value,
        )


def _is_active_at_rule(prelude: str) -> bool:
    """Return whether a block is a conditional at-rule that applies on screen. Assumes all features are supported."""
    normalized = " ".join(prelude.lower().split())
    if normalized.startswith("@media"):
        return matches_screen(normalized.removeprefix("@media"))
    return normalized.startswith("@supports") and not normalized.startswith(
        "@supports not"
    )


def _iter_applicable_rules(sheets: Iterable[str]) -> Iterator[tuple[Selector, str]]:
    """Yield ``(selector, block)`` pairs for the rules that apply on screen and affect text layout."""
    for sheet in sheets:
        parts = re.split("([{}])", _COMMENT.sub("", sheet))
        block_stack = []
        applies = True
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                block_stack.append((prelude := text.rpartition(";")[2], applies))
                applies = applies and _is_active_at_rule(prelude)
            elif block_stack:
                prelude, applies = block_stack.pop()
                if applies and _DECLARATION.search(text.lower()):
                    yield from (
                        (selector, text) for selector in parse_selectors(prelude)
                    )


@dataclass(eq=False)
class _SelectorNode:
    """A trie node holding a selector's declarations and its edges for child and descendant combinators.

    Edges are indexed by one required simple selector, preferably an id or class, and then by the full compound.
    """

    declarations: list[_Declaration] = field(default_factory=list)
    children: dict[str, dict[CompoundSelector, _SelectorNode]] = field(
        default_factory=dict
    )
    descendants: dict[str, dict[CompoundSelector, _SelectorNode]] = field(
        default_factory=dict
    )

    def add_rule(self, selector: Selector, block: str, rule_index: int) -> None:
        node = self
        for is_child, compound in selector.steps:
            edges = node.children if is_child else node.descendants
            node = edges.setdefault(min(compound.needed), {}).setdefault(
                compound, _SelectorNode()
            )
        declarations = _parse_declarations(block, selector.specificity, rule_index)
        node.declarations = _resolve_cascade([*node.declarations, *declarations])


@dataclass(frozen=True)
class Styles:
    """The style context at one position in the tree: the selectors matched by its ancestors and its parent.

    Rules cascade as in a browser: by ``!important``, then by specificity, then by source order.
    """

    of_ancestors: frozenset[_SelectorNode] = frozenset()
    of_parent: frozenset[_SelectorNode] = frozenset()
    has_combinators: bool = True

    @classmethod
    def of_sheets(cls, sheets: Iterable[str]) -> Styles:
        """Build the root element's style context from style sheets."""
        root = _SelectorNode()
        for rule_index, (selector, block) in enumerate(_iter_applicable_rules(sheets)):
            root.add_rule(selector, block, rule_index)
        top_level_nodes = [
            node for bucket in root.descendants.values() for node in bucket.values()
        ]
        has_combinators = any(
            node.children or node.descendants for node in top_level_nodes
        )
        return cls(
            frozenset([root] if top_level_nodes else []),
            has_combinators=has_combinators,
        )

    def inside(self, element: Element) -> Styles:
        """Return the style context for an element's children. Propagating matches avoids rescanning ancestors."""
        matched_nodes = self._fitting(element) if self.has_combinators else []
        if not matched_nodes and not self.of_parent:
            return self
        new_ancestor_nodes = {
            node for node in matched_nodes if node.descendants
        } - self.of_ancestors
        ancestor_nodes = (
            self.of_ancestors | new_ancestor_nodes
            if new_ancestor_nodes
            else self.of_ancestors
        )
        return Styles(
            ancestor_nodes, frozenset(node for node in matched_nodes if node.children)
        )

    def of(self, element: Element) -> dict[str, str]:
        """Return the ``display``, ``visibility`` and ``white-space`` values set on the element itself, if any."""
        name = element.name
        attributes = element.attributes
        if name in elements.UNRENDERED_TAGS:
            return {"display": "none"}
        is_hidden = "hidden" in attributes or (
            name == "dialog" and "open" not in attributes
        )
        style = {"display": "none"} if is_hidden else {}
        declarations = [
            declaration
            for node in self._fitting(element)
            for declaration in node.declarations
        ]
        if "style" in attributes:
            declarations += _parse_declarations(attributes["style"])
        if declarations:
            style.update(
                (declaration.property, declaration.value)
                for declaration in _resolve_cascade(declarations)
            )
        return style

    def _fitting(self, element: Element) -> list[_SelectorNode]:
        if not self.of_ancestors:
            return []
        simple_selectors = get_simple_selectors(element)
        edge_maps = [
            *(node.descendants for node in self.of_ancestors),
            *(node.children for node in self.of_parent),
        ]
        candidates = (
            entry
            for edges in edge_maps
            for key in simple_selectors
            for entry in edges.get(key, {}).items()
        )
        return [
            node
            for compound, node in candidates
            if compound.fits(simple_selectors, element.attributes)
        ]


def _resolve_cascade(declarations: Iterable[_Declaration]) -> list[_Declaration]:
    return list(
        {
            declaration.property: declaration for declaration in sorted(declarations)
        }.values()
    )
