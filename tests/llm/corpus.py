"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavetally.sources.small import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "Found",
        "record",
        "salt",
        "n_salts",
        "words",
        "length",
        "content",
        "block",
        "spans",
    ),
    *(
        "token",
        "count",
        "place",
        "number",
        "route",
        "root",
        "first",
        "toxic",
        "votes",
        "case_no",
        "a.b",
    ),
)

_SYLLABLES = (
    "ba",
    "ko",
    "mi",
    "tur",
    "sen",
    "la",
    "vö",
    "ré",
    "qui",
    "do",
    "han",
    "ul",
    "ñe",
    "zo",
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a literal column for each conflicting name, with that name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names))
    )


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that column names are unique and ``CONFLICTING_COLUMNS`` are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows
