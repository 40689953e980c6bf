"""Apply quality rules to documents, and filter hosts by the failure rate of their documents.

Raw failure rates are unreliable for hosts with few documents. They are therefore shrunk towards the
corpus-wide rate with a beta prior, whose strength is estimated from the between-host variance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.batches import map_values
from wavetally.llm.columns import join_lookup, text_or_empty
from wavetally.sources.scratch import pin

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# SQL predicates on the columns from ``add_quality_metrics``. A document that matches any of them is dropped.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
# These are weak signals for a single document, so they only count towards its host's failure rate.
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

_ANY_RULE = "any_rule"
# Lower bound on the fitted strength. A uniform prior is equivalent to two documents.
_MIN_PRIOR_STRENGTH = 2.0


def _count_repeated_words(content: bytes) -> int:
    words = content.split()
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    n_covered = 0
    covered_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW
    return n_covered


def add_quality_metrics(documents: DataFrame, column: str = "text") -> DataFrame:
    """Add the metric columns used by the quality rules. Words are split on ASCII whitespace.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words covered by a repeated 5-gram). All are 0 for null or empty text.
    Text is never truncated. Existing columns with the same names are overwritten.
    """
    text = F.make_valid_utf8(text_or_empty(column))
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": map_values(
            text.cast("binary"), _count_repeated_words, pa.int64()
        ),
    }
    return documents.withColumns(
        {name: metric.cast("long") for name, metric in metrics.items()}
    )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, given by its ``mean`` and ``strength`` (effective sample size)."""

    mean: float
    strength: float

    @staticmethod
    def moments(failures: Column, n_docs: Column) -> Column:
        """Return the aggregate over all hosts that provides the arguments to ``fit``."""
        failures, n_docs = failures.cast("double"), n_docs.cast("double")
        sums = (
            F.sum(term)
            for term in (
                n_docs,
                n_docs * n_docs,
                failures,
                failures * failures / n_docs,
            )
        )
        return F.struct(F.count("*"), *sums)

    @classmethod
    def fit(
        cls,
        n_hosts: int,
        n_docs: float,
        sum_sq_sizes: float,
        failures: float,
        weighted_sq_rates: float,
    ) -> BetaPrior:
        """Fit the prior by the method of moments, using the between-host variance net of sampling noise."""
        if not n_hosts:
            return cls(0.0, _MIN_PRIOR_STRENGTH)
        mean, strength = failures / n_docs, n_docs
        weight = n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
        if 0 < mean < 1 and weight > 0:
            overdispersion = (weighted_sq_rates - failures * mean) / (
                mean * (1 - mean)
            ) - (n_hosts - 1)
            if overdispersion > 0:
                strength = min(weight / overdispersion - 1, n_docs)
        return cls(mean, max(strength, _MIN_PRIOR_STRENGTH))

    def shrink(self, failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (n_docs + self.strength)


def compute_host_verdicts(
    metrics_df: DataFrame,
    host: Column,
    *,
    rules: Mapping[str, str] = BASE_RULES | HOST_RULES,
    max_failure_rate: float = 0.5,
    z_score: float = 1.645,
) -> DataFrame:
    """Aggregate ``metrics_df`` to one row per ``host``, with ``n_documents`` and smoothed failure rates.

    The result has a ``<rule>_rate`` for each rule, and ``any_rule_rate`` for failing at least one. A host
    is ``accepted`` unless the latter is more than ``z_score`` posterior standard deviations above
    ``max_failure_rate``. Documents with a null host are excluded.
    """
    conditions = {
        **rules,
        _ANY_RULE: " OR ".join(f"({condition})" for condition in rules.values()),
    }
    failure_counts = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    by_host = metrics_df.where(host.isNotNull()).groupBy(host.alias("host"))
    counts_df = pin(by_host.agg(F.count("*").alias("n_documents"), *failure_counts))
    n_docs = F.col("n_documents")

    moments = counts_df.agg(
        *(BetaPrior.moments(F.col(name), n_docs).alias(name) for name in conditions)
    ).first()
    priors = {name: BetaPrior.fit(*moments[name]) for name in conditions}
    rates = {name: prior.shrink(F.col(name), n_docs) for name, prior in priors.items()}
    overall_rate = rates[_ANY_RULE]
    stddev = F.sqrt(
        overall_rate * (1 - overall_rate) / (n_docs + priors[_ANY_RULE].strength + 1)
    )
    return counts_df.select(
        "host",
        n_docs,
        *(rate.alias(f"{name}_rate") for name, rate in rates.items()),
        (overall_rate - z_score * stddev <= max_failure_rate).alias("accepted"),
    )


def apply_quality_rules(
    metrics_df: DataFrame, host: Column, verdicts: DataFrame | None = None
) -> DataFrame:
    """Join the verdicts from ``compute_host_verdicts`` to the output of ``add_quality_metrics``.

    Adds ``base_failed``, ``host_failure_rate`` and ``kept`` (all base rules pass and the host is
    accepted). By default the verdicts are computed from ``metrics_df``, which is then scanned three times
    and should be materialised first. Only the base rules apply if a document's host is null or has no
    verdict. Duplicate rows are counted separately, and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    verdicts = compute_host_verdicts(metrics_df, host) if verdicts is None else verdicts
    host_lookup = verdicts.selectExpr(
        "host AS key", f"{_ANY_RULE}_rate AS host_failure_rate", "accepted AS kept"
    )
    base_failed = F.expr(" OR ".join(BASE_RULES.values()))
    joined_df = join_lookup(metrics_df, host, host_lookup, salted=True)
    return joined_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & F.coalesce("kept", F.lit(True)),
        }
    )
