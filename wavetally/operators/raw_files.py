"""Export and profile uncleaned raw files using codebook metadata."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from wavetally.config import RAW_SOURCES
from wavetally.frames import with_columns, aliased_columns, stack
from wavetally.functions.numeric import accurate_sum, nan_to_null, round_exact
from wavetally.functions.sql import array_of, is_in, literal, quoted
from wavetally.functions.text import DECIMAL_NUMBER, matches, number_to_text
from wavetally.sources.codebook import VARIABLE_KEY
from wavetally.sources.small import fetch_rows, create_small_dataframe

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class Variable:
    """A column of a raw file. ``slot`` is its index across the variables of all files."""

    slot: int
    name: str
    data_type: str
    labels: Mapping[float, str]

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"

    @property
    def is_labelled(self) -> bool:
        return bool(self.labels) and not self.is_text


@dataclass(frozen=True)
class DescribedFile:
    """A raw file with the variables present in both the codebook and the table, in column order."""

    respondent: str
    survey_year: int
    variables: Sequence[Variable]
    rows: DataFrame

    @property
    def name(self) -> str:
        return f"{self.respondent}_{self.survey_year}"


def describe_files(
    variables: DataFrame, tables: Mapping[str, DataFrame]
) -> list[DescribedFile]:
    """Split each respondent type's raw table into the per-year files listed in the codebook."""
    codebook_rows = fetch_rows(
        variables.where(is_in("respondent", RAW_SOURCES)), "the codebook"
    )
    column_types = {
        respondent: dict(table.dtypes) for respondent, table in tables.items()
    }
    matched_rows = sorted(
        (
            row
            for row in codebook_rows
            if row["source_var"] in column_types[row["respondent"]]
        ),
        key=lambda row: (
            row["respondent"],
            row["survey_year"],
            row["col_no"],
            row["source_var"],
        ),
    )
    files = []
    by_file = groupby(
        enumerate(matched_rows),
        lambda pair: (pair[1]["respondent"], pair[1]["survey_year"]),
    )
    for (respondent, year), indexed_rows in by_file:
        columns = [
            Variable(
                slot,
                row["source_var"],
                column_types[respondent][row["source_var"]],
                {option["code"]: option["label"] for option in row["options"]},
            )
            for slot, row in indexed_rows
        ]
        file_df = tables[respondent].where(f"survey_year = {year}")
        files.append(DescribedFile(respondent, year, columns, file_df))
    return files


def coded(file: DescribedFile) -> DataFrame:
    """Select a file's variables with their numeric codes unchanged."""
    return file.rows.selectExpr(*[quoted(variable.name) for variable in file.variables])


def labelled(file: DescribedFile) -> DataFrame:
    """Select a file's variables with codes replaced by their labels. Unlabelled values pass through."""

    def build_label_expr(variable: Variable) -> str:
        column = quoted(variable.name)
        if not variable.is_labelled:
            return column
        cases = " ".join(
            f"WHEN {literal(code)} THEN {literal(label)}"
            for code, label in variable.labels.items()
        )
        is_integer = variable.data_type in INTEGER_TYPES
        fallback_expr = f"string({column})" if is_integer else number_to_text(column)
        return f"CASE {column} {cases} ELSE {fallback_expr} END AS {column}"

    return file.rows.selectExpr(*map(build_label_expr, file.variables))


def list_variables(spark: SparkSession, files: Sequence[DescribedFile]) -> DataFrame:
    """Return one row per variable with its ``slot``, codebook key and ``data_type``."""
    rows = [
        {
            "slot": variable.slot,
            "respondent": file.respondent,
            "survey_year": file.survey_year,
            "source_var": variable.name,
            "data_type": variable.data_type,
        }
        for file in files
        for variable in file.variables
    ]
    schema = "slot int, respondent string, survey_year int, source_var string, data_type string"
    return create_small_dataframe(spark, rows, schema)


def unpivot_cells(
    spark: SparkSession,
    files: Sequence[DescribedFile],
    build_expr: Callable[[Variable], str | None],
    cell_type: str,
) -> DataFrame:
    """Unpivot files into ``(slot, cell)`` rows, skipping variables for which ``build_expr`` returns no expression."""
    dfs = [create_small_dataframe(spark, [], f"slot int, cell {cell_type}")]
    for file in files:
        exprs_by_slot = {
            variable.slot: build_expr(variable)
            for variable in file.variables
            if build_expr(variable)
        }
        if exprs_by_slot:
            long_df = file.rows.selectExpr(
                f"posexplode({array_of(exprs_by_slot.values())}) AS (place, cell)"
            )
            dfs.append(
                long_df.selectExpr(
                    f"{array_of(map(str, exprs_by_slot))}[place] AS slot", "cell"
                )
            )
    return stack(dfs)


def _to_double_expr(variable: Variable) -> str:
    """Return SQL that casts a cell to double. Non-numeric text becomes NaN so it still counts as an answer."""
    column = quoted(variable.name)
    if not variable.is_text:
        return nan_to_null(f"double({column})")
    return f"""CASE
        WHEN {matches(column, DECIMAL_NUMBER)} THEN double({column})
        WHEN {column} IS NOT NULL THEN double('NaN')
    END"""


def profile_variables(
    variables: DataFrame, files: Sequence[DescribedFile]
) -> DataFrame:
    """Build a browsable codebook with each variable's options, counts, range and mean before cleaning."""
    spark = variables.sparkSession
    numeric_value = nan_to_null("cell")
    aggregates = aliased_columns(
        n_valid="count(cell)",
        n_missing="count(*) - count(cell)",
        min_value=f"min({numeric_value})",
        max_value=f"max({numeric_value})",
        mean=f"try_divide({accurate_sum(numeric_value)}, count({numeric_value}))",
    )
    stats_df = (
        unpivot_cells(spark, files, _to_double_expr, "double")
        .groupBy("slot")
        .agg(*aggregates)
    )
    metadata_df = list_variables(spark, files).join(variables, list(VARIABLE_KEY))
    option_expr = f"concat({number_to_text('option.code')}, ')', option.label)"
    return with_columns(
        metadata_df.join(stats_df, "slot", "left"),
        kind="""CASE
            WHEN size(options) > 0 THEN 'categorical'
            WHEN min_value IS NOT NULL THEN 'continuous'
            ELSE 'text'
        END""",
        n_options="nullif(size(options), 0)",
        option_list=f"nullif(array_join(transform(options, option -> {option_expr}), ' / '), '')",
        n_valid="coalesce(n_valid, 0)",
        n_missing="coalesce(n_missing, 0)",
        mean=round_exact("mean", 3),
    ).selectExpr(
        *VARIABLE_KEY,
        *("col_no", "variable_label", "kind", "n_options", "option_list"),
        *("n_valid", "n_missing", "min_value", "max_value", "mean"),
    )
