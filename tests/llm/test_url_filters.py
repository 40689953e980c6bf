"""Check that rules match the expected URLs and are indexed by their rarest token. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import (
    collect_and_check_passthrough,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wavetally.llm import columns
from wavetally.llm.queries import SITE_RULES
from wavetally.llm.url_filters import index_rules, apply_url_rules, build_url_rules

RULES_SCHEMA = "kind string, rule string, verdict string"
LONG_PATH = "/" + "x/" * 50_000
CASES = [
    (
        "https://WWW.Example.ORG/es/1?a#b",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        None,
        "block",
    ),
    (
        "http://example.org/en/17",
        "example.org",
        "/en/17",
        "example.org/en/1",
        None,
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", None, "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", None, "allow"),
    ("http://exampleXorg/es/", "examplexorg", "/es/", None, None, "unsure"),
    ("http://example.org?x=/es/", "example.org", "", None, None, "unsure"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None, "unsure"),
    (
        "x://a.net/b.com/de/?u=http://b.com/de/",
        "a.net",
        "/b.com/de/",
        None,
        None,
        "unsure",
    ),
    ("http://casino.com/fr/1", "casino.com", "/fr/1", "com/fr/", "^casino^", "allow"),
    ("http://Ä.net/?q=CASINO", "Ä.net", "/", None, "^casino^", "block"),
    ("http://casinos.net/#casino", "casinos.net", "/", None, None, "unsure"),
    ("http://a.whole.test", "a.whole.test", "", "whole.test", None, "block"),
    ("http://whole.tester/", "whole.tester", "/", None, None, "unsure"),
    (
        f"http://a.net{LONG_PATH}casino",
        "a.net",
        f"{LONG_PATH}casino",
        None,
        "^casino^",
        "block",
    ),
    *[("http://a.com/de/", "a.com", "/de/", "com/de/", None, "block")] * 2,
    *[
        (url, "", "", None, None, "unsure")
        for url in (None, "", "example.org/es/", "://")
    ],
]


def test_example_urls_get_expected_verdicts(spark):
    edge_case_rules = [
        ("site", "com/de/", "allow"),
        ("site", None, "block"),
        ("pattern", "", "block"),
        ("pattern", "a", None),
    ]
    rules_df = build_url_rules(
        spark, SITE_RULES | {"whole.test": "block"}, {"^casino^": "block"}
    )
    pages_df = with_conflicting_columns(
        table(spark, CASES, "url string"), "host", "rule", "verdict"
    )
    result_df = apply_url_rules(
        pages_df,
        rules_df.union(table(spark, edge_case_rules, RULES_SCHEMA)),
        default="unsure",
    )
    column_names = ("url", "host", "path", "rule", "pattern", "verdict")
    assert Counter(
        tuple(row[name] for name in column_names)
        for row in collect_and_check_passthrough(result_df)
    ) == Counter(CASES)
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(result_df))


def test_indexed_random_patterns_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(columns, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(5)
    parts = ["ab", "a", "b1", "cd", ".", "/", "-", "?", "+"]
    patterns = {
        "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(4, 7)))
        for _ in range(400)
    }
    addresses = {"".join(rng.choices(parts, k=8)) for _ in range(1_000)}
    wildcard_regexes = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    compiled = {
        rule: re.compile(
            "".join(wildcard_regexes.get(char, re.escape(char)) for char in rule)
        )
        for rule in patterns
    }

    pages_df = table(
        spark, [(f"x://{address}",) for address in addresses], "url string"
    )
    result_df = apply_url_rules(
        pages_df, build_url_rules(spark, patterns=dict.fromkeys(patterns, "block"))
    )
    for url, pattern in collect_sorted_rows(result_df, "url", "pattern"):
        matches = [rule for rule in patterns if compiled[rule].search(url[4:])]
        assert pattern == max(matches, key=lambda rule: (len(rule), rule), default=None)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = table(
        spark,
        [(token,) for token in "org org org example example es en en en".split()],
        "token string",
    )
    rules_df = build_url_rules(
        spark,
        {"example.org/es/": "block", "example.org/en/1": "block"},
        {"ban*ner": "block"},
    )
    expected = [
        ("ban*ner", ""),
        ("example.org/en/1", "example"),
        ("example.org/es/", "es"),
    ]
    assert (
        collect_sorted_rows(index_rules(rules_df, tokens_df), "rule", "token")
        == expected
    )


def test_empty_rule_set_returns_default_verdict(spark):
    result_df = apply_url_rules(
        table(spark, [("http://a.org/",)], "url string"), build_url_rules(spark)
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [(None, "allow")]


def test_random_site_rules_match_brute_force(spark):
    rng = random.Random(2)

    def random_site(max_labels, max_path_parts):
        host = ".".join(
            rng.choices(["a", "ba", "org", "a-b"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices(["en", "1", "/", "E", "."], k=rng.randint(0, max_path_parts))
        )

    rules = {random_site(2, 3): rng.choice(["allow", "block"]) for _ in range(120)}
    pages_df = table(
        spark,
        [("http://{}{}?x".format(*random_site(3, 4)),) for _ in range(1_000)],
        "url string",
    )
    result_df = apply_url_rules(
        pages_df,
        build_url_rules(
            spark, {"".join(rule): verdict for rule, verdict in rules.items()}
        ),
        default="none",
    )
    for host, path, *actual in collect_sorted_rows(
        result_df, "host", "path", "rule", "verdict"
    ):
        matches = [
            (
                len(domain + path_prefix),
                verdict == "block",
                domain + path_prefix,
                verdict,
            )
            for (domain, path_prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        assert tuple(actual) == max(matches, default=(0, False, None, "none"))[2:]


def test_long_urls_with_conflicting_input_column_name(spark):
    path = "/" + "ads/" * 250_000
    pages_df = table(
        spark, [(f"http://a.net{path}",), (f"http://b.net{path}track",)], "rule string"
    )
    result_df = apply_url_rules(
        pages_df,
        build_url_rules(spark, patterns={"ads*ads*track": "block"}),
        column="rule",
    )
    assert collect_sorted_rows(result_df, "host", "path", "verdict") == [
        ("a.net", path, "allow"),
        ("b.net", f"{path}track", "block"),
    ]
