"""Generate a delivery's documentation tables from the data that was actually written."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wavetally import schemas
from wavetally.frames import with_columns
from wavetally.operators import documentation
from wavetally.operators.checks import CARDINALITY, RELATIONSHIPS
from wavetally.operators.dimensions import category_counts
from wavetally.operators.headers import header_definitions
from wavetally.plans.microdata import micro_table_names
from wavetally.plans.star import write_tables
from wavetally.session import run_concurrently
from wavetally.sources.releases import Draft, Release, current_release
from wavetally.sources.small import fetch_rows, in_session, create_small_dataframe

DOCUMENTS = (
    "table_list",
    "column_dictionary",
    "relationships",
    "handover_summary",
    "category_counts",
)

# Maps each table name to its column profiles.
Profiles = dict[str, list[dict[str, Any]]]

_COLUMN_PROFILE_SCHEMA = """table_name string, column_name string, col_no int, data_type string,
    nullable string, example string"""


def data_table_names(delivery: Release) -> list[str]:
    """Return the names of the dimension, fact and microdata tables in a delivery."""
    star_table_names = [
        name for name in (*schemas.DIMENSIONS, *schemas.FACTS) if name in delivery
    ]
    return [*star_table_names, *micro_table_names(delivery)]


def profile_tables(delivery: Release, table_names: Sequence[str]) -> Profiles:
    """Profile the columns of the given tables, scanning each table once."""
    small_delivery = delivery.small

    def profile_table(name: str) -> list[dict[str, Any]]:
        may_be_large = (
            name == "dim_school" or documentation.get_table_type(name) == "micro"
        )
        table = (delivery if may_be_large else small_delivery).read(name)
        columns = fetch_rows(documentation.profile_columns(table), "columns")
        return [{**column, "table_name": name} for column in columns]

    profiles = run_concurrently(
        delivery.spark, [partial(profile_table, name) for name in table_names]
    )
    return dict(zip(table_names, profiles, strict=True))


def get_reusable_profiles(previous: Release, current: Release) -> Profiles:
    """Return the column profiles documented in ``previous`` for tables that are unchanged in ``current``."""
    small_delivery = previous.small
    documented_columns = small_delivery.read("column_dictionary").join(
        small_delivery.read("table_list"), "table_name"
    )
    profiles: Profiles = {}
    for column in fetch_rows(documented_columns.orderBy("col_no"), "columns"):
        name = column["table_name"]
        if current.tables.get(name) == previous.tables[name]:
            profiles.setdefault(name, []).append(column)
    return profiles


def _table_list(delivery: Release, profiles: Profiles) -> DataFrame:
    rows = [
        {
            "table_name": name,
            "kind": documentation.get_table_type(name),
            "n_rows": columns[0]["n_rows"],
            "n_columns": len(columns),
            **dict(
                zip(
                    ("title", "purpose"),
                    documentation.describe_table(name),
                    strict=True,
                )
            ),
            "location": delivery.path(name),
        }
        for name, columns in profiles.items()
    ]
    base_schema = "table_name string, kind string, n_rows bigint, n_columns int"
    return create_small_dataframe(
        delivery.spark,
        rows,
        f"{base_schema}, title string, purpose string, location string",
    )


def _relationship_list(spark: SparkSession) -> DataFrame:
    columns = ("child_table", "parent_table", "join_key", "cardinality", "used_for")
    rows = [
        dict(
            zip(
                columns,
                (
                    rel.child,
                    rel.parent,
                    " + ".join(rel.keys),
                    CARDINALITY,
                    rel.used_for,
                ),
                strict=True,
            )
        )
        for rel in RELATIONSHIPS
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(f"{column} string" for column in columns)
    )


def table_definitions(delivery: Release) -> DataFrame:
    """Return each table's documented size and purpose, repeated for each parent table it references."""
    tables = with_columns(
        delivery.read("table_list"),
        child_table="if(kind = 'micro', 'micro', table_name)",
    )
    return tables.join(delivery.read("relationships"), "child_table", "left").select(
        *("table_name", "kind", "title", "purpose", "n_rows", "n_columns"),
        *("parent_table", "join_key", "cardinality", "used_for"),
    )


def build_delivery_documents(
    delivery: Release, known: Profiles
) -> dict[str, DataFrame]:
    """Build the documentation tables, keyed by name. Skips missing tables and reuses ``known`` profiles.

    The two handover summaries are included only when all dimension and fact tables are present.
    """
    table_names = data_table_names(delivery)
    profiles = known | profile_tables(
        delivery, [name for name in table_names if name not in known]
    )
    small_delivery = delivery.small
    column_profiles = create_small_dataframe(
        small_delivery.spark,
        [entry for name in table_names for entry in profiles[name]],
        _COLUMN_PROFILE_SCHEMA,
    )
    headers = header_definitions(small_delivery.read("code_lists"))
    documents = {
        "table_list": _table_list(
            small_delivery, {name: profiles[name] for name in table_names}
        ),
        "column_dictionary": documentation.column_dictionary(column_profiles, headers),
        "relationships": _relationship_list(small_delivery.spark),
    }
    star_table_names = [*schemas.DIMENSIONS, *schemas.FACTS]
    if all(name in delivery for name in star_table_names):
        tables = {name: small_delivery.read(name) for name in star_table_names}
        micro_sizes = documents["table_list"].where("kind = 'micro'")
        documents["handover_summary"] = documentation.handover_summary(
            tables, micro_sizes
        )
        documents["category_counts"] = category_counts(
            tables["dim_category"], tables["dim_indicator"]
        )
    return documents


def write_documents(draft: Draft, known: Profiles) -> dict[str, DataFrame]:
    """Build a draft's documentation tables and write them alongside its data."""
    documents = build_delivery_documents(draft, known)
    write_tables(draft, documents)
    return documents


def publish_delivery_documents(
    spark: SparkSession, folder: str
) -> dict[str, DataFrame]:
    """Republish a folder's current delivery with regenerated documentation tables, and return those tables."""
    delivery = current_release(spark, folder, settle=True)
    draft = Draft(spark, folder)
    draft.keep(delivery, delivery.tables.keys() - set(DOCUMENTS))
    documents = write_documents(draft, {})
    draft.publish(**delivery.notes)
    return {name: in_session(df, spark) for name, df in documents.items()}
