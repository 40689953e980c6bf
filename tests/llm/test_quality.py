"""Tests for document quality metrics (against hand-computed values) and Bayesian host filtering."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wavetally.llm.quality import BetaPrior, apply_quality_rules, add_quality_metrics
from wavetally.llm.queries import document_quality
from wavetally.sources.scratch import pin

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def test_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0, 0),
        "é🦩\xa0x\x0b<b>\x1c#": (2, 9, 3, 1, 0, 0),
        "a\na\n\na \na\r\n\na": (5, 5, 0, 5, 2, 0),
        "a a a a a a": (6, 6, 0, 1, 0, 6),
        "x a b c d e f y a b c\nd e f A b c d e": (19, 19, 0, 2, 0, 12),
        " ".join(map(str, [*range(100_000, 300_000), *range(100_000, 100_005)])): (
            200_005,
            1_200_030,
            0,
            1,
            0,
            10,
        ),
    }
    rows = collect_and_check_passthrough(
        add_quality_metrics(
            with_conflicting_columns(table(spark, enumerate(expected)), "n_words")
        )
    )
    assert {
        row["text"]: tuple(row[name] for name in COUNT_COLUMNS) for row in rows
    } == expected


def test_rejects_host_only_with_sufficient_evidence(spark):
    # Maps each host to its (failing, passing) document counts.
    hosts = {
        "farm": (160, 40),
        "newcomer": (4, 1),
        None: (30, 2),
        **{f"fine{n}": (n % 4, 20) for n in range(30)},
    }
    rows = [
        (host, text)
        for host, (n_failing, n_passing) in hosts.items()
        for text in ["too short"] * n_failing + [generate_text(1, 30)] * n_passing
    ]
    documents = with_conflicting_columns(
        table(spark, rows, "source string, text string"), "kept", "host"
    )
    result_rows = collect_and_check_passthrough(
        apply_quality_rules(pin(add_quality_metrics(documents)), F.col("source"))
    )
    assert len(result_rows) == len(rows)
    assert all(
        row["base_failed"] == (row["text"] == "too short") for row in result_rows
    )
    kept_counts = Counter(row["source"] for row in result_rows if row["kept"])
    assert kept_counts == {
        host: n_passing for host, (_, n_passing) in hosts.items() if host != "farm"
    }
    rates = {row["source"]: row["host_failure_rate"] for row in result_rows}
    assert (
        0 < rates["fine0"] < rates["newcomer"] < 0.7 < rates["farm"] < 0.8
        and rates[None] is None
    )


def fit(failures, sizes):
    failures = np.array(failures, float)
    sizes = np.array(sizes, float)
    return BetaPrior.fit(
        len(sizes),
        sizes.sum(),
        sizes @ sizes,
        failures.sum(),
        (failures**2 / sizes).sum(),
    )


def test_fit_recovers_prior_from_simulated_hosts():
    rng = np.random.default_rng(11)
    sizes = rng.integers(1, 200, 20_000)
    prior = fit(rng.binomial(sizes, rng.beta(3, 17, len(sizes))), sizes)
    assert (prior.mean, prior.strength) == pytest.approx((0.15, 20), rel=0.05)


@pytest.mark.parametrize(
    ("failures", "sizes", "expected"),
    [
        ([], [], (0, 2)),
        ([1], [4], (0.25, 4)),
        ([0, 0], [5, 5], (0, 10)),
        ([1, 0], [1, 1], (0.5, 2)),
    ],
)
def test_fit_pools_hosts_without_overdispersion(failures, sizes, expected):
    assert fit(failures, sizes) == BetaPrior(*expected)


def reference_counts(text):
    """Return the five reported counts, whether a base rule failed, and whether any rule failed."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.split()]
    ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for offset in range(5)
        }
    )
    n_words, n_chars, n_symbols = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
    )
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = n_words < 10 or 5 * n_repeated > n_words
    extra_failed = (
        10 * n_symbols > n_words
        or 10 * n_dup_lines > 3 * len(lines)
        or not 2 <= n_chars / n_words <= 15
    )
    return (
        n_words,
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeated,
        base_failed,
        base_failed or extra_failed,
    )


def test_report_matches_reference_counts_and_beta_prior(spark, corpus_folder):
    rng, rows = random.Random(6), []
    for host, (size, low_quality_rate) in enumerate(
        [(60, 0.05), (50, 0.1), (40, 0.85), (30, 0.3), (3, 0.7), (2, 0)]
    ):
        for _ in range(size):
            text = generate_text(len(rows), 30)
            low_quality_text = rng.choice(
                [text[:20], f"{text}\n{text}", f"{text} ####"]
            )
            rows.append(
                (
                    len(rows),
                    low_quality_text if rng.random() < low_quality_rate else text,
                    "xx",
                    str(host),
                )
            )
    counts = [reference_counts(text) for _, text, _, _ in rows]
    sizes = Counter(row[3] for row in rows)
    failures = Counter(row[3] for row, metrics in zip(rows, counts) if metrics[-1])

    # Kleinman's method-of-moments estimate of the within-host (intraclass) correlation.
    mean = failures.total() / len(rows)
    dof = len(sizes) - 1
    chi_square = sum(
        size * (failures[host] / size - mean) ** 2 for host, size in sizes.items()
    ) / (mean * (1 - mean))
    strength = (sum(size * (1 - size / len(rows)) for size in sizes.values()) - dof) / (
        chi_square - dof
    ) - 1
    strength, expected = max(strength, 2), []
    for (doc_id, _, _, host), (*reported, _) in zip(rows, counts):
        rate = (failures[host] + mean * strength) / (sizes[host] + strength)
        is_host_accepted = (
            rate - 1.645 * (rate * (1 - rate) / (sizes[host] + strength + 1)) ** 0.5
            <= 0.5
        )
        expected.append(
            (
                doc_id,
                *reported,
                is_host_accepted and not reported[-1],
                pytest.approx(rate),
            )
        )
    assert any(not base_failed and not kept for *_, base_failed, kept, _ in expected)
    assert (
        collect_sorted_rows(document_quality(spark, corpus_folder(documents=rows)))
        == expected
    )
