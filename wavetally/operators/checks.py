"""Key uniqueness and referential integrity checks.

Checks return their results as DataFrames; ``require_empty`` raises if there are violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wavetally.config import OVERALL
from wavetally.errors import ValidationError
from wavetally.frames import aliased_columns, stack
from wavetally.functions.sql import literal
from wavetally.sources.scratch import pin
from wavetally.sources.small import create_small_dataframe

MAX_ERROR_EXAMPLES = 5


class Relationship(NamedTuple):
    """A many-to-one foreign key from ``child`` to ``parent``. Rows matching ``exempt`` need no parent."""

    child: str
    parent: str
    keys: tuple[str, ...]
    used_for: str
    exempt: str = "false"


_TOPIC_KEY = ("category_code", "topic_code", "respondent")
_OPTION_KEY = ("indicator_id", "survey_year", "code")

# Foreign keys of the star schema. The child "micro" stands for all microdata tables combined.
RELATIONSHIPS = (
    Relationship(
        "fact_indicator_wave",
        "dim_indicator",
        ("indicator_id",),
        "A figure's question, scale and notes",
    ),
    Relationship(
        "fact_indicator_wave",
        "dim_category",
        ("category_code",),
        "The tab that shows a figure",
    ),
    Relationship(
        "fact_indicator_wave",
        "dim_topic",
        _TOPIC_KEY,
        "The topic under which an item is listed",
    ),
    Relationship(
        "fact_indicator_wave",
        "dim_region",
        ("region_code",),
        "The name of a region",
        f"region_code = {OVERALL}",
    ),
    Relationship(
        "fact_indicator_wave",
        "dim_wave",
        ("survey_year",),
        "The labels and order of the time axis",
    ),
    Relationship(
        "fact_indicator_dist",
        "dim_value_label",
        _OPTION_KEY,
        "The legend of a distribution",
    ),
    Relationship(
        "fact_topic_wave", "dim_topic", _TOPIC_KEY, "The topic that a score belongs to"
    ),
    Relationship(
        "fact_headline",
        "dim_topic",
        _TOPIC_KEY,
        "The topic that a headline card leads to",
    ),
    Relationship(
        "micro",
        "dim_indicator",
        ("indicator_id",),
        "The rules by which an answer is aggregated",
    ),
    Relationship(
        "micro",
        "dim_school",
        ("survey_year", "school_id"),
        "The kind of school behind an answer",
    ),
)
CARDINALITY = "N:1"


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``ValidationError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ValidationError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def repeated_keys(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Return duplicate keys with ``n_rows`` and ``aggregates``, treating nulls as equal."""
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(n_rows="count(*)", **aggregates))
        .where("n_rows > 1")
    )


def count_by_foreign_key(
    child: DataFrame, relationships: Sequence[Relationship]
) -> dict[Relationship, DataFrame]:
    """Count a child table's rows as ``n`` by each relationship's foreign key, in a single pass.

    Uses grouping sets, since grouping by all keys together would yield nearly as many groups as rows.
    """
    columns = sorted({key for rel in relationships for key in rel.keys})
    key_sets = [
        list(keys)
        for keys in dict.fromkeys(tuple(sorted(rel.keys)) for rel in relationships)
    ]
    counts = pin(
        child.groupingSets(key_sets, *columns).agg(
            *aliased_columns(n="count(*)", left_out="grouping_id()")
        )
    )

    def get_grouping_id(rel: Relationship) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in rel.keys
        )

    return {
        rel: counts.where(f"left_out = {get_grouping_id(rel)}").select(*rel.keys, "n")
        for rel in relationships
    }


def check_relationships(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    relationships: Sequence[Relationship] = RELATIONSHIPS,
    child_counts: Mapping[Relationship, DataFrame] | None = None,
) -> DataFrame:
    """Count the child rows, orphan rows, orphan keys and duplicate parent keys of each relationship.

    Children and parents are counted by key in one aggregation instead of being joined, so neither
    a hot key nor a duplicate parent causes fan-out. A child row with a null in its key is an orphan.
    A child table may be pre-aggregated, with its row counts in ``n``. Pass counts that are
    aggregated separately for each relationship in ``child_counts``.
    """

    def project_side(rel: Relationship, df: DataFrame, *extra_exprs: str) -> DataFrame:
        name_exprs = (
            f"{literal(rel.child)} AS child_table",
            f"{literal(rel.parent)} AS parent_table",
        )
        return df.selectExpr(*name_exprs, *rel.keys, *extra_exprs)

    sides = []
    for rel in relationships:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in rel.keys)
        child = (
            child_counts[rel]
            if child_counts and rel in child_counts
            else tables[rel.child]
        )
        weight = "n" if "n" in child.columns else "1L"
        sides.append(
            project_side(rel, child, f"{weight} AS n", f"{rel.exempt} AS is_covered")
        )
        sides.append(
            project_side(
                rel,
                tables[rel.parent],
                "true AS is_parent",
                f"{keys_not_null} AS is_covered",
            )
        )
    table_pairs = create_small_dataframe(
        spark,
        [
            {"child_table": rel.child, "parent_table": rel.parent}
            for rel in relationships
        ],
        "child_table string, parent_table string",
    )
    keys = sorted({key for rel in relationships for key in rel.keys})
    counts_by_key = (
        stack([table_pairs, *sides])
        .groupBy("child_table", "parent_table", *keys)
        .agg(
            *aliased_columns(
                n_children="coalesce(sum(n), 0)",
                n_parents="count(is_parent)",
                is_orphan="count(n) > 0 AND count_if(is_covered) = 0",
            )
        )
    )
    return counts_by_key.groupBy("child_table", "parent_table").agg(
        *aliased_columns(
            n_rows="sum(n_children)",
            n_orphans="sum(if(is_orphan, n_children, 0))",
            n_orphan_keys="count_if(is_orphan)",
            n_repeated_parent_keys="count_if(n_parents > 1)",
        )
    )
