"""Exports for users without statistical software: raw files, a codebook and microdata with localized headers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from wavetally import schemas
from wavetally.config import RAW_SOURCES
from wavetally.frames import aliased_columns
from wavetally.functions.numeric import accurate_sum
from wavetally.functions.sql import array_of, is_in, literal, quoted
from wavetally.functions.text import fits_bigint
from wavetally.operators import raw_files
from wavetally.operators.headers import alias_columns
from wavetally.operators.items import group_into_questionnaires
from wavetally.operators.raw_files import DescribedFile, Variable
from wavetally.plans.star import write_tables
from wavetally.session import run_concurrently
from wavetally.sources.codebook import VARIABLE_KEY
from wavetally.sources.csv_tables import read_csv, read_header, string_schema
from wavetally.sources.releases import Draft, Release
from wavetally.sources.scratch import pin
from wavetally.study import Study

ALIASED_TABLE = "microdata"


def describe_raw_files(study: Study) -> list[DescribedFile]:
    """Return the study's raw files that are described in the codebook."""
    readers = [
        partial(study.sources.raw_table, respondent) for respondent in RAW_SOURCES
    ]
    tables = dict(zip(RAW_SOURCES, run_concurrently(study.spark, readers), strict=True))
    return raw_files.describe_files(study.definitions.variables, tables)


def export_raw_files(
    study: Study, files: Sequence[DescribedFile], folder: str, *, labelled: bool = False
) -> Release:
    """Publish one CSV table per raw file, with codes or value labels, replacing any previous export."""
    render = raw_files.labelled if labelled else raw_files.coded
    draft = Draft(study.spark, folder)

    def write_file(file: DescribedFile) -> None:
        draft.write(file.name, render(file), "csv")

    run_concurrently(study.spark, [partial(write_file, file) for file in files])
    return draft.publish(labelled=labelled)


def _read_exported_cells(
    export: Release,
    files: Sequence[DescribedFile],
    predicate: Callable[[Variable], bool],
) -> DataFrame:
    def read_exported_file(file: DescribedFile) -> DescribedFile:
        schema = string_schema([variable.name for variable in file.variables])
        return replace(
            file, rows=read_csv(export.spark, export.folders(file.name), schema)
        )

    return raw_files.unpivot_cells(
        export.spark,
        [read_exported_file(file) for file in files],
        lambda variable: quoted(variable.name) if predicate(variable) else None,
        "string",
    )


def control_totals(export: Release, files: Sequence[DescribedFile]) -> DataFrame:
    """Read back a coded export and return each variable's output type, cell counts and control total."""
    text_slots = [
        variable.slot
        for file in files
        for variable in file.variables
        if variable.is_text
    ]
    cells = _read_exported_cells(export, files, lambda variable: True).selectExpr(
        "slot",
        "cell IS NOT NULL AS is_filled",
        f"if({is_in('slot', text_slots)}, NULL, try_cast(cell AS DOUBLE)) AS number",
        f"if({is_in('slot', text_slots)}, length(cell), NULL) AS n_chars",
    )
    totals = cells.groupBy("slot").agg(
        *aliased_columns(
            all_whole=f"bool_and({fits_bigint('number')})",
            n_filled="count_if(is_filled)",
            n_blank="count_if(NOT is_filled)",
            total=accurate_sum("number"),
            n_chars="sum(n_chars)",
        )
    )
    variables = raw_files.list_variables(export.spark, files)
    return variables.join(totals, "slot", "left").selectExpr(
        *VARIABLE_KEY,
        f"""CASE
            WHEN data_type = 'string' THEN 'text'
            WHEN {is_in('data_type', raw_files.INTEGER_TYPES)} OR all_whole THEN 'integer'
            ELSE 'real'
        END AS written_as""",
        "coalesce(n_filled, 0) AS n_filled",
        "coalesce(n_blank, 0) AS n_blank",
        "total",
        "n_chars",
    )


def label_frequencies(export: Release, files: Sequence[DescribedFile]) -> DataFrame:
    """Read back a labelled export and return the value frequencies of each labelled variable."""
    cells = _read_exported_cells(export, files, lambda variable: variable.is_labelled)
    counts = cells.groupBy("slot", *aliased_columns(cell="coalesce(cell, '')")).agg(
        *aliased_columns(n_rows="count(*)")
    )
    variables = raw_files.list_variables(export.spark, files)
    return counts.join(variables, "slot").select(*VARIABLE_KEY, "cell", "n_rows")


def publish_codebook(
    study: Study, files: Sequence[DescribedFile], folder: str
) -> DataFrame:
    """Publish a ``profile`` of all variables and an ``index`` of the files, and return the profile."""
    profile = pin(raw_files.profile_variables(study.definitions.variables, files))
    tables = {
        "profile": profile.orderBy("respondent", "survey_year", "col_no"),
        "index": profile.groupBy("respondent", "survey_year").agg(
            *aliased_columns(n_variables="count(*)")
        ),
    }
    draft = Draft(study.spark, folder)
    write_tables(draft, tables)
    draft.publish()
    return profile


def export_with_local_headers(study: Study, folder: str) -> Release:
    """Publish all microdata as one CSV table with localized headers."""
    items = study.prepare(schools=True).items()
    microdata = study.microdata(items, study.sources.spread_raw_file)
    n_rows = sum(
        run_concurrently(
            study.spark,
            [
                partial(study.count_cells, questionnaire)
                for questionnaire in group_into_questionnaires(items)
            ],
        )
    )
    draft = Draft(study.spark, folder)
    draft.write(
        ALIASED_TABLE,
        alias_columns(microdata, study.definitions.code_lists),
        "csv",
        expected_rows=n_rows,
    )
    return draft.publish()


def read_with_english_names(export: Release) -> DataFrame:
    """Read the output of ``export_with_local_headers``, restoring the original column names."""
    return export.read(ALIASED_TABLE).toDF(*schemas.MICRO.names)


def header_report(export: Release) -> DataFrame:
    """Return the CSV header and cell counts for each column written by ``export_with_local_headers``."""
    headers = read_header(export.spark, export.folders(ALIASED_TABLE)[0])
    column_stats_expr = array_of(
        f"""struct({literal(name)} AS column_name, {col_no} AS col_no, {literal(header)} AS header,
            count({name}) AS n_filled, count(*) - count({name}) AS n_blank)"""
        for col_no, (name, header) in enumerate(
            zip(schemas.MICRO.names, headers, strict=True), 1
        )
    )
    stats_df = read_with_english_names(export).selectExpr(
        f"{column_stats_expr} AS columns"
    )
    return stats_df.selectExpr("inline(columns)")
