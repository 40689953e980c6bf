"""Allow or block URLs using rules indexed by their rarest literal token.

Each rule is converted to a regex and indexed by a token that every matching URL must contain, choosing the
one that appears in the fewest URLs. An equi-join on URL tokens finds candidate rules, and only their regexes
are evaluated. Cost therefore scales with the number of candidate pairs rather than URLs times rules.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.frames import unique_column_name
from wavetally.llm.columns import (
    ascii_lower,
    join_lookup,
    broadcast_if_small,
    text_or_empty,
)
from wavetally.sources.scratch import pin
from wavetally.sources.small import create_small_dataframe

ALLOW, BLOCK = "allow", "block"

# Patterns for gambling, adult, pharmacy spam, advertising and link farm sites.
UNWANTED_PATTERNS = (
    *("^casino^", "^poker^", "^betting^", "^free-bets^"),
    *("^porn^", "^xxx^", "^adult-x^"),
    *("^cheap^*pills^", "^viagra^"),
    *("^ads^*track^", "^adserver^"),
    *("^spam-farm^", "^link-farm^"),
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_BOUNDARY = r"(?:\A|[^a-z0-9]|\z)"
# Only delimited tokens can be indexed. One next to a wildcard or unanchored end could be part of a longer token.
_WHOLE_TOKEN = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Fallback join key for rules with no indexable token. It is added to every URL's tokens.
_WILDCARD_TOKEN = ""


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is no ``://``."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS, 1))


def build_url_rules(
    spark: SparkSession,
    sites: Mapping[str, str] | None = None,
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a rules DataFrame for ``apply_url_rules`` from two small rule-to-verdict mappings."""
    rows = [
        {"kind": kind, "rule": rule, "verdict": verdict}
        for kind, rules in (("site", sites), ("pattern", patterns))
        for rule, verdict in (rules or {}).items()
    ]
    return create_small_dataframe(
        spark, rows, "kind string, rule string, verdict string"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Match each row's URL against ``rules`` (kind, rule, verdict), which can be arbitrarily large.

    * A ``site`` rule such as ``example.org/en/`` matches that host and its subdomains if the URL's path
      starts with the rule's path. Paths are case-sensitive.
    * A ``pattern`` matches anywhere in the host, path and query, ignoring case. ``*`` matches any text, and
      ``^`` matches the start, the end, or one character that is not an ASCII letter or digit.

    Adds ``host``, ``path``, the longest matching site ``rule`` and ``pattern`` (null if none), and
    ``verdict``, taken from the site rule, then the pattern, then ``default``. Ties in length go to the
    blocking rule, then to the rule that sorts last. These five columns overwrite input columns of the same
    name, including the URL column.

    A URL that is null or lacks ``://`` has an empty host and path. Rules that are empty or have a null
    field are ignored. Duplicate rows get the same result, and empty input returns empty output.
    Matching a rule takes time linear in the URL's length.
    """
    url = text_or_empty(column)
    host, path, query = extract_host(url), *(
        F.regexp_extract(url, _URL_PARTS, group) for group in (2, 3)
    )
    normalized_url = F.concat(host, path, query)

    distinct_urls = pin(pages.select(normalized_url.alias("key")).distinct())
    token_array = F.array_union(
        F.split(ascii_lower(F.col("key")), "[^a-z0-9]+"), F.lit([_WILDCARD_TOKEN])
    )
    url_tokens = distinct_urls.select("key", F.explode(token_array).alias("token"))
    rule_index = pin(index_rules(rules, url_tokens))
    matches = url_tokens.join(broadcast_if_small(rule_index), "token").where(
        F.regexp_like("key", "expression")
    )

    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_site, best_pattern = (
        F.max(F.when(F.col("kind") == kind, precedence)) for kind in ("site", "pattern")
    )
    verdicts = matches.groupBy("key").agg(
        best_site["rule"].alias("rule"),
        best_pattern["rule"].alias("pattern"),
        F.coalesce(best_site["verdict"], best_pattern["verdict"]).alias("verdict"),
    )
    parts_column = unique_column_name("parts", pages)
    parsed = pages.withColumn(
        parts_column,
        F.struct(
            host.alias("host"), path.alias("path"), normalized_url.alias("address")
        ),
    )
    joined = join_lookup(parsed, F.col(parts_column).address, verdicts, salted=True)
    output_columns = {
        "host": F.col(parts_column).host,
        "path": F.col(parts_column).path,
        "verdict": F.coalesce("verdict", F.lit(default)),
    }
    return joined.withColumns(output_columns).drop(parts_column)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its regex (``expression``) and its ``token`` that appears in the fewest URLs."""
    valid_rules = rules.select("kind", "rule", "verdict").dropna().where("rule != ''")
    is_site = F.col("kind") == "site"
    # A host starts and ends at a token boundary, even if no path follows.
    anchored_site = F.when(
        is_site, F.concat(F.lit("^"), F.regexp_replace("rule", "^[^/]*$", "$0^"))
    )
    whole_tokens = F.regexp_extract_all(
        ascii_lower(F.coalesce(anchored_site, "rule")), F.lit(_WHOLE_TOKEN), 0
    )
    rule_tokens = pin(
        valid_rules.withColumn("token", F.explode_outer(whole_tokens)).fillna(
            _WILDCARD_TOKEN, "token"
        )
    )

    candidate_tokens = broadcast_if_small(rule_tokens.select("token"))
    token_counts = (
        url_tokens.join(candidate_tokens, "token", "semi").groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    grouped_by_rule = rule_tokens.join(token_counts, "token", "left").groupBy(
        "kind", "rule", "verdict"
    )
    regex = F.when(is_site, _site_rule_to_regex(F.col("rule"))).otherwise(
        _pattern_rule_to_regex(F.col("rule"))
    )
    return grouped_by_rule.agg(F.min(sort_key)["token"].alias("token")).withColumn(
        "expression", regex
    )


def _site_rule_to_regex(rule: Column) -> Column:
    host, path = (F.regexp_extract(rule, "(?s)([^/]*)(.*)", group) for group in (1, 2))
    host, path = (
        F.regexp_replace(part, r"\p{Punct}", r"\\$0")
        for part in (ascii_lower(host), path)
    )
    return F.concat(F.lit(r"\A(?:[^/?]*\.)?"), host, F.lit("(?![^/?])"), path)


def _pattern_rule_to_regex(rule: Column) -> Column:
    escaped = F.regexp_replace(rule, r"[\p{Punct}&&[^*^]]", r"\\$0")
    # Atomic groups prevent backtracking. This is safe as a segment's earliest match leaves the most input for the rest.
    atomic_groups = F.concat(
        F.lit("(?>.*?"), F.regexp_replace(escaped, r"\*+", ")(?>.*?"), F.lit(")")
    )
    return F.concat(
        F.lit(r"(?is)\A"), F.replace(atomic_groups, F.lit("^"), F.lit(_BOUNDARY))
    )
