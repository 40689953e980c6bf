"""Ingest the raw CSV files of all waves once into typed tables for downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavetally.config import ID_COLUMNS, PEOPLE, RAW_SOURCES
from wavetally.errors import SourceError
from wavetally.frames import with_columns, stack
from wavetally.functions.sql import quoted
from wavetally.operators.forms import double_array_expr
from wavetally.session import run_concurrently
from wavetally.sources.foreign_csv import ExternalCsv, naming_misfits
from wavetally.sources.inputs import RawFile, raw_csv_schema, raw_table_name
from wavetally.sources.releases import Draft, Release
from wavetally.sources.small import fetch_rows, create_small_dataframe


def ingest_raw_csv(
    spark: SparkSession,
    files: Sequence[RawFile],
    folder: str,
    table_schemas: Mapping[str, StructType] | None = None,
) -> Release:
    """Publish the five raw tables in the standard study layout, replacing any previous load.

    Each respondent type's waves are unioned by column name, with ``survey_year`` taken from ``files``.
    A table has the columns declared in ``table_schemas``, if any, plus any extra columns in its files.
    Blanks and NaN become null; all other text is preserved exactly. A missing file or a record that does
    not match the schema raises an error naming the file, and nothing is published.
    """
    if unknown_respondents := sorted(
        {file.respondent for file in files} - set(RAW_SOURCES)
    ):
        raise SourceError(
            f"Unknown kinds of raw file: {', '.join(unknown_respondents)}"
        )
    csv_sources = run_concurrently(
        spark, [partial(ExternalCsv, spark, file.location) for file in files]
    )
    draft = Draft(spark, folder)

    def load_raw_table(respondent: str) -> None:
        waves = [
            (file.survey_year, source)
            for file, source in zip(files, csv_sources)
            if file.respondent == respondent
        ]
        declared_schema = (table_schemas or {}).get(respondent) or StructType()
        column_names = ["case_no", "survey_year", ID_COLUMNS[respondent], "schid"]
        column_names += [name for _, source in waves for name in source.columns]
        extra_fields = raw_csv_schema(
            name
            for name in dict.fromkeys(column_names)
            if name not in declared_schema.names
        )
        schema = StructType([*declared_schema, *extra_fields]).toNullable()
        wave_dfs = [
            with_columns(
                source.read(spark, schema, exactly=True), survey_year=str(year)
            )
            for year, source in waves
        ]
        draft.write(
            raw_table_name(respondent),
            stack([create_small_dataframe(spark, [], schema), *wave_dfs]),
        )

    with naming_misfits():
        run_concurrently(
            spark, [partial(load_raw_table, respondent) for respondent in RAW_SOURCES]
        )
    return draft.publish()


def row_checksums(raw_release: Release, codebook: DataFrame) -> DataFrame:
    """Return each ingested row's ids and remark, plus two checksums that detect lost or shifted numeric values.

    ``n_values`` counts the non-null numeric values. ``weighted_sum`` sums their absolute values,
    each weighted by its column position in the codebook.
    """
    variables = fetch_rows(
        codebook.select("respondent", "source_var", "survey_year", "col_no"),
        "the codebook",
    )

    def build_weighted_expr(respondent: str, name: str) -> str:
        codebook_rows = [
            row
            for row in variables
            if (row["respondent"], row["source_var"]) == (respondent, name)
        ]
        cases = " ".join(
            f"WHEN {row['survey_year']} THEN {row['col_no']}" for row in codebook_rows
        )
        return (
            f"abs({quoted(name)}) * CASE survey_year {cases} END"
            if codebook_rows
            else "NULL"
        )

    def select_checksum_columns(respondent: str) -> DataFrame:
        table = raw_release.read(raw_table_name(respondent))
        numeric_columns = [name for name, dtype in table.dtypes if dtype == "double"]
        return table.selectExpr(
            f"'{respondent}' AS respondent",
            "case_no",
            "survey_year",
            f"bigint({ID_COLUMNS[respondent] if respondent in PEOPLE else 'NULL'}) AS person_id",
            "schid AS school_id",
            f"size(array_compact({double_array_expr(list(map(quoted, numeric_columns)))})) AS n_values",
            f"array_compact({double_array_expr([build_weighted_expr(respondent, name) for name in numeric_columns])}) AS weighted_sum",
            f"string({'remark' if 'remark' in table.columns else 'NULL'}) AS remark",
        )

    sum_expr = "aggregate(weighted_sum, double(NULL), (so_far, term) -> coalesce(so_far, 0D) + term)"
    return with_columns(
        stack(map(select_checksum_columns, RAW_SOURCES)), weighted_sum=sum_expr
    )
