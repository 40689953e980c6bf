"""Parse CSS type, class, id and attribute selectors with descendant and child combinators."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from wavetally.llm.html.tree import Element

UNIVERSAL_SELECTOR = "*"

_ATTRIBUTE = (
    r"""\[\s*+([\w-]++)\s*+(?:([~|^$*]?=)\s*+("[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\]"""
)
_QUALIFIER = rf"[.#][\w-]++|{_ATTRIBUTE}|:root|:not\(([.#]?[\w-]++|\[[\w-]++\])\)"
_TAG = r"\*|[a-zA-Z][\w-]*+"
_SIMPLE_SELECTOR = re.compile(f"{_TAG}|{_QUALIFIER}")
_SELECTOR_STEP = re.compile(
    rf"(?P<joint>\A|\s*+>\s*+|\s++)(?P<compound>(?:{_SIMPLE_SELECTOR.pattern})(?:{_QUALIFIER})*)"
)
_SELECTOR_LIST_ITEM = re.compile(r"(?:[^,\[(]++|\[[^\]]*+\]?|\([^)]*+\)?)++")

# Maps each attribute selector operator to a predicate on the attribute's value.
_ATTRIBUTE_OPERATORS = {
    "=": str.__eq__,
    "~=": lambda value, expected: expected in value.split(),
    "|=": lambda value, expected: f"{value}-".startswith(f"{expected}-"),
    "^=": lambda value, expected: expected and value.startswith(expected),
    "$=": lambda value, expected: expected and value.endswith(expected),
    "*=": lambda value, expected: expected and expected in value,
}


class CompoundSelector(NamedTuple):
    """Conditions on a single element: required and negated simple selectors, plus attribute value tests."""

    needed: frozenset[str]
    barred: frozenset[str]
    tests: tuple[tuple[str, str, str], ...]

    def fits(self, simple_selectors: set[str], attributes: Mapping[str, str]) -> bool:
        selectors_match = self.needed <= simple_selectors and self.barred.isdisjoint(
            simple_selectors
        )
        return selectors_match and all(
            _ATTRIBUTE_OPERATORS[operator](attributes[name], expected)
            for name, operator, expected in self.tests
        )


class Selector(NamedTuple):
    """A parsed selector: ``(is_child, compound)`` steps, and specificity as counts of ids, classes and tags."""

    steps: list[tuple[bool, CompoundSelector]]
    specificity: tuple[int, int, int]


def get_simple_selectors(element: Element) -> set[str]:
    """Return the simple selectors that match an element, such as ``p``, ``.note`` and ``[lang]``."""
    attributes = element.attributes
    selectors = {
        UNIVERSAL_SELECTOR,
        element.name,
        *(f"[{name}]" for name in attributes),
    }
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    return selectors | {f"#{attributes['id']}"} if "id" in attributes else selectors


def parse_selectors(selector_list: str) -> Iterator[Selector]:
    """Parse a comma-separated selector list, skipping selectors that use unsupported syntax."""
    for text in map(str.strip, _SELECTOR_LIST_ITEM.findall(selector_list)):
        steps, specificity_tokens, position = [], [], 0
        while step := _SELECTOR_STEP.match(text, position):
            compound, tokens = _parse_compound(step["compound"])
            steps.append((">" in step["joint"], compound))
            specificity_tokens += tokens
            position = step.end()
        if position == len(text) and steps and not steps[0][0]:
            n_ids, n_classes = (
                sum(token[0] in prefixes for token in specificity_tokens)
                for prefixes in ("#", ".[:")
            )
            yield Selector(
                steps,
                (
                    n_ids,
                    n_classes,
                    sum(token[0].isalpha() for token in specificity_tokens),
                ),
            )


def _parse_compound(text: str) -> tuple[CompoundSelector, list[str]]:
    """Return the parsed compound selector and the simple selectors used to compute its specificity."""
    required, excluded, attribute_tests = [], [], []
    for match in _SIMPLE_SELECTOR.finditer(text):
        attribute, operator, expected, negated = match.groups()
        token = negated or (f"[{attribute}]" if attribute else match[0])
        (excluded if negated else required).append(
            token if token[0] in ".#" else token.lower()
        )
        if operator:
            attribute_tests.append(
                (
                    attribute.lower(),
                    operator,
                    expected[1:-1] if expected[0] in "'\"" else expected,
                )
            )
    normalized = frozenset(
        "html" if token == ":root" else token
        for token in required or [UNIVERSAL_SELECTOR]
    )
    return (
        CompoundSelector(normalized, frozenset(excluded), tuple(attribute_tests)),
        required + excluded,
    )
