"""Shared test helpers for running SQL statements and comparing tables."""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import os
import shutil
from collections.abc import Callable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wavetally import Release, session_builder
from wavetally.plans.star import write_tables
from wavetally.queries import statements
from wavetally.sources.releases import Draft

STATEMENTS = statements.load(statements.SQL_FOLDER)


def local_session() -> SparkSession:
    """Return the shared test session. It uses a time zone far from UTC, which must not affect results."""
    spark = (
        session_builder("wavetally-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Seoul")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_folder(name: str = "sf0.001") -> str:
    """Return the path of a sample study in ``TEST_DATA_DIR``, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def expected_rows(
    sql: str, folder: str, filters: Mapping[str, str] | None = None
) -> pa.Table:
    """Run SQL in DuckDB over a folder's Parquet tables, applying the per-table predicates in ``filters``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            condition = (filters or {}).get(path.stem, "true")
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}' WHERE {condition}")
        return conn.sql(sql).to_arrow_table()


def run_statement(
    name: str, folder: str, filters: Mapping[str, str] | None = None
) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return expected_rows(
        statements.compose_statement(name, STATEMENTS), folder, filters
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(integer_object_nulls=True)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    for field in actual.schema:
        actual_col = actual_pdf[field.name]
        expected_col = expected_pdf[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-11, atol=tolerance, equal_nan=True
            )
        else:
            matches = (actual_col == expected_col) | (
                actual_col.isna() & expected_col.isna()
            )
        assert matches.all(), (
            f"{field.name} differs in {(~matches).sum()} rows, the first being\n"
            f"{actual_pdf[~matches].iloc[0].to_dict()} instead of\n{expected_pdf[~matches].iloc[0].to_dict()}"
        )
        assert (
            actual[field.name].null_count == expected[field.name].null_count
        ), field.name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv_files(folder: str) -> tuple[list[str], list[list[str]]]:
    """Read a CSV table's header and rows without Spark. All part files need a UTF-8 BOM and the same header."""
    headers, rows = set(), []
    for path in sorted(Path(folder).glob("part-*")):
        assert path.read_bytes().startswith(codecs.BOM_UTF8)
        with path.open(encoding="utf-8-sig", newline="") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), rows


def read_gzip_files(folder: str) -> tuple[list[str], list[list[str]]]:
    """Return a CSV table's header and sorted rows. All part files must be gzip-compressed."""
    headers, rows = set(), []
    for path in Path(folder).glob("part-*"):
        content = gzip.decompress(path.read_bytes())
        assert path.suffix == ".gz" and content.startswith(codecs.BOM_UTF8)
        header, *data_rows = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline="")
        )
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), sorted(rows)


def list_table_paths(folder: str | Path) -> list[str]:
    """Recursively list the relative paths of folders that contain part files, including hidden folders."""
    return sorted(
        {str(path.parent.relative_to(folder)) for path in Path(folder).rglob("part-*")}
    )


def make_tampered_release(
    delivery: Release, **transforms: Callable[[DataFrame], DataFrame]
) -> Release:
    """Publish a new release with the given transform applied to each named table."""
    draft = Draft(delivery.spark, delivery.root)
    draft.keep(delivery, delivery.tables)
    write_tables(
        draft,
        {
            name: transform(delivery.read(name))
            for name, transform in transforms.items()
        },
    )
    return draft.publish(**delivery.notes)


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def copy_study(source: str, target: Path, **replacements: str) -> str:
    """Copy a study folder, replacing each named table with the result of a SQL query over the source tables."""
    target.mkdir(parents=True)
    for path in Path(source).glob("*.parquet"):
        if path.stem in replacements:
            pq.write_table(
                expected_rows(replacements[path.stem], source), target / path.name
            )
        else:
            shutil.copyfile(path, target / path.name)
    return str(target)
