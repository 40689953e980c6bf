"""Tests for HTML-to-text rendering against hand-written expected output.

All pages are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from time import process_time

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_folder
from wavetally.llm import queries
from wavetally.llm.html import extract_text
from wavetally.llm.html.layout import LayoutLimits, render
from wavetally.llm.html.tree import parse

PAGES = {
    "<h1>Title</h1><p>One  <b>bo</b>ld\n word<p>Two<div>a</div><div>b</div>": "Title\n\nOne bold word\n\nTwo\n\na\nb",
    "<p><b>a<br><br>b<br><p>c</br>d": "a\n\nb\n\nc\nd",
    "a</p>b<hr>c</div></span>d<h1>e<h2>f</h3>g": "a\n\nb\n\ncd\n\ne\n\nf\n\ng",
    "1 < 2 &amp;&nbsp;&nbsp;&lt;b&gt; &#233; <a title='a>b'>link</a> <img alt=x> <a href='cut": "1 < 2 &  <b> é link",
    "<!DOCTYPE html><head><title>t</title><script>'</p>'</SCRIPT ><!-- <p>c -->seen<!-- cut": "seen",
    "<p>a<pre>\n  x  y\n\n\tz\n</pre>b": "a\n\n  x  y\n\n        z\n\nb",
    "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=1>e</ol><li>f</ul>g": (
        "- a\n  9. b\n  10. c\n      d\n  1. e\n- f\n\ng"
    ),
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote><p>a<p>b</blockquote>": "term\n  sense\nnext\n\n  a\n\n  b",
    "<p hidden>a<p style='DISPLAY: none'>b<p>c<template><td>d</template><dialog>e</dialog><noscript>f</noscript>": "c",
    "<div style='visibility:hidden'>a<i style='visibility: visible'>b</i></div>": "b",
    "<style>.x,#y{display:none}@media print{p{display:none}}</style><p class='w x'>a<p id=y>b<p>c": "c",
    "<style>.menu{display:block}.off{display:none}</style><p class='off menu'>a<p class='menu off'>b<p>c": "c",
    "<style>.x{display:none !important}.y{display:none}</style><p class=x style=display:block>a"
    "<p class=y style=display:block>b": "b",
    "<style><!-- #y{display:block}P.w.x,.z{display:none}.x{display:block} --></style>"
    "<p class='w x'>a<p class=x>b<p id=y class=z>c<div class='w x'>d": "b\n\nc\n\nd",
    "<style>p:hover,nav p,,p[x]{display:none}</style><p>a": "a",
    "<style>nav .sub{display:none}</style><nav>a<div><p class=sub>b</div></nav><p class=sub>c": "a\n\nc",
    "<style>.x > b,body>i{display:none}</style><p class=x><b>a</b><u><b>b</b></u><i>c</i></p><i>d</i>": "bc",
    "<style>.on .x{display:block}.x{display:none}</style><div class=on><p class=x>a</div><p class='on x'>b": "a",
    "<style>b+i,b~i,b>>i,>i,b>,i.,i#{display:none}</style><b>a<i>b</i></b><i>c</i>": "abc",
    '<style media="print">p{display:none}</style><style type=text/less>p{display:none}</style><p>a': "a",
    "<template><style>p{display:none}</style><title>t</title><body hidden></template><p>a": "a",
    "<style>.m{display:none} body.home .m{display:block}</style><body class=home><p class=m>a<body class=b>": "a",
    "<body hidden>a": "",
    "<html class=js><style>.js .n,:root>body>i{display:none}</style><p class=n>a</p><i>b</i>c": "c",
    "<style media='print, Screen'>@media only screen{@media all{b{display:none}}}@media not screen{i{display:none}}"
    "</style><b>a</b><i>b</i>": "b",
    "<style>b{display:none}@media (min-width: 48em){b{display:inline}}@media screen and (max-width:600px)"
    "{i{display:none}}@keyframes x{u{display:none}}</style><b>a</b><i>b</i><u>c</u>": "abc",
    "<style>[role=x],a[href^='#a,'],*[lang|=en],[rel~=ad],u:not(.on){display:none}</style><b role=x>a</b>"
    "<b role=xy>b</b><a href=#a,b>c</a><i lang=en-GB>d</i><i rel='x ad'>e</i><u>f</u><u class=on>g</u>": "bg",
    f"<table><tr><td>{'x' * 70}<td>a<tr><td>y<td>b</table>": f"{'x' * 70}  a\n{'y':72}b",
    f"<table><tr><td colspan=70>a<td>b<tr>{'<td>x' * 70}<td>c</table>": f"{'a':210}b\n{'x  ' * 70}c",
    "<table><tbody><tr><td rowspan=0>a<td rowspan=9>b<td>c<tr><td>d<tbody><tr><td>e": "a  b  c\n      d\ne",
    f"{'<blockquote>' * 17}<ol><li>a<li>b</ol><table><td>c<td>d": f"{'':34}1. a\n{'':34}2. b\n\n{'':34}c  d",
    "<details>a<summary>b</summary><p>c</details><details open><summary>d</summary>e</details>": "b\nd\ne",
    "<ol reversed><li>a<li hidden>b<li>c</ol><ol reversed start=9><li>d<li>e</ol>": "2. a\n1. c\n\n9. d\n8. e",
    f"<title>&#{'9' * 5_000};</title>&#{'9' * 5_000}; &#{'0' * 5_000}65; &#{'0' * 5_000};": "\ufffd A \ufffd",
    "<ol><li hidden>a<li>b</ol><b hidden><div>c</b></div>d": "1. b\n\nd",
    "a<span style='display:block'>b</span><div style='display:inline'>c</div>d": "a\nb\ncd",
    "<svg><defs/><title>tip</title><text>drawn</text></svg><td> loose": "drawn loose",
    "<table><caption>Pets<tr><th>Name<th>Legs<tr><td>Centipede<td>30<tr><td>猫<td>4</table>": (
        "Pets\nName       Legs\nCentipede  30\n猫         4"
    ),
    "<table>stray<td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<br>bb<td>c<td>y</table>": (
        "stray\na  wide cell  z\n   b   c      y\n   bb"
    ),
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
}


@pytest.mark.parametrize("html", PAGES, ids=range(len(PAGES)))
def test_layout(html):
    assert render(parse(html)) == PAGES[html]


TAGS = "p div b a li ul ol dd dl table tr td th tbody caption h1 h2 br pre blockquote button option".split()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_random_visible_tags_never_drop_or_duplicate_words(tags):
    html = "".join(f"<{slash}{name}> w{i} " for i, (slash, name) in enumerate(tags))
    words = [word for word in render(parse(html)).split() if word.startswith("w")]
    assert Counter(words) == Counter(f"w{i}" for i in range(len(tags)))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from("biu"), max_size=8),
    st.lists(
        st.tuples(st.sampled_from(" >"), st.sampled_from("biu")), min_size=1, max_size=4
    ),
)
def test_nested_selectors_hide_only_elements_with_matching_ancestors(path, steps):
    selector = "body" + "".join(map("".join, steps))
    path_pattern = re.compile(
        "".join(
            (".*" if combinator == " " else "") + name for combinator, name in steps
        )
    )
    html = f"<style>{selector}{{display:none}}</style>" + "".join(
        f"<{name}>{depth}" for depth, name in enumerate(path)
    )
    visible_depths = [
        depth
        for depth in range(len(path))
        if not path_pattern.match("".join(path[: depth + 1]))
    ]
    assert render(parse(html)) == "".join(map(str, visible_depths))


@pytest.mark.parametrize(
    "level", ["<div>x ", "<b>x </i>", "<ul><li>x ", "<table><td>x "]
)
def test_deep_nesting_avoids_stack_overflow_and_excessive_output(level):
    stylesheet = "<style>nav div, div div > nav {display:none}</style>"
    text = render(parse(stylesheet + level * 10_000), LayoutLimits(max_depth=16))
    assert text.count("x") == 10_000 and len(text) < 500_000
    assert render(parse(stylesheet + level * 1_500)).count("x") == 1_500


def test_wide_table_cells_are_aligned_unless_padding_is_limited():
    page = parse("<table><tr>" + "<td rowspan=9999>x" * 1_000 + "<tr><td>y" * 1_000)
    assert render(page).splitlines()[1:] == [" " * 3_000 + "y"] * 1_000
    text = render(page, LayoutLimits(max_padding=480))
    assert text.count("x") == text.count("y") == 1_000 and len(text) < 500_000


def test_many_rowspans_render_within_time_limit():
    page = parse(
        "<table><tr>" + "<td rowspan=0 colspan=64>" * 20_000 + "<tr><td>y" * 20_000
    )
    start_time = process_time()
    assert render(page) == "\n".join("y" * 20_000) and process_time() - start_time < 10


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(1, 3), st.integers(1, 3)), min_size=1, max_size=4
        ),
        max_size=5,
    )
)
def test_spanning_cell_positions_match_reference_grid(rows):
    occupied, lines = set(), ["  ".join("x" * 60)]
    for row_index, row in enumerate(rows):
        line, column = "", 0
        for colspan, rowspan in row:
            column = next(
                candidate
                for candidate in range(column, 60)
                if (row_index, candidate) not in occupied
            )
            slots = {
                (row_index + i, column + j)
                for i in range(rowspan)
                for j in range(colspan)
            }
            assume(occupied.isdisjoint(slots))
            occupied |= slots
            line = line.ljust(3 * column) + "y"
        lines.append(line)
    cells = (
        "".join(
            f"<td colspan={colspan} rowspan={rowspan}>y" for colspan, rowspan in row
        )
        for row in rows
    )
    assert render(parse("<tr>".join(["<table>", "<td>x" * 60, *cells]))) == "\n".join(
        lines
    )


class ReferenceTextExtractor(HTMLParser):
    """Extract visible text from well-formed HTML with the standard library parser, without applying layout."""

    def __init__(self, html):
        super().__init__()
        self.text, self._hiding = "", None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        is_hidden = "hidden" in dict(attributes) or "display:none" in (
            dict(attributes).get("style") or ""
        )
        if self._hiding is None and (
            is_hidden or tag in ("script", "style", "title", "noscript")
        ):
            self._hiding = tag
        elif self._hiding is None and tag == "li":
            self.text += "-"

    def handle_endtag(self, tag):
        self._hiding = None if tag == self._hiding else self._hiding

    def handle_data(self, data):
        self.text += "" if self._hiding else data


def test_report_matches_reference_extractor_ignoring_whitespace(spark):
    pages = collect_sorted_rows(
        queries.read_table(spark, get_sample_folder("sf0.01"), "pages"),
        "page_id",
        "html",
    )
    extracted = collect_sorted_rows(
        queries.page_texts(spark, get_sample_folder("sf0.01")), "page_id", "text"
    )
    for (_, html), (_, text) in zip(pages, extracted, strict=True):
        assert "".join(text.split()) == "".join(
            ReferenceTextExtractor(html).text.split()
        )


def test_extract_text_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    expected = [(None, None, ""), ("", None, ""), (f"<p>{long_text}", None, long_text)]
    expected += [("<title> A &amp;\n B</title>x", "A & B", "x")] * 2
    rows = collect_and_check_passthrough(
        extract_text(
            with_conflicting_columns(table(spark, expected, "html string"), "text")
        )
    )
    assert Counter((row["html"], row["title"], row["text"]) for row in rows) == Counter(
        expected
    )
