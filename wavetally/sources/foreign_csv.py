"""Read externally produced CSV tables: a single file or a folder of part files, with columns in any order."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructField, StructType

from wavetally.errors import SourceError
from wavetally.frames import with_columns, stack
from wavetally.functions.numeric import nan_to_null
from wavetally.functions.sql import quoted
from wavetally.session import run_concurrently
from wavetally.sources.csv_records import (
    MALFORMED_RECORD_MESSAGE,
    malformed_record_error,
    read_records,
)
from wavetally.sources.csv_tables import read_csv, string_schema
from wavetally.sources.files import FileSystem
from wavetally.sources.small import create_small_dataframe

# Spark's built-in reader is faster, but uses one task per file, so it only suits files up to this size.
MAX_BYTES_PER_TASK = 256 * 2**20

_HEADER_READ_SIZES = (2**13, 2**18, 2**23)
_FIRST_RECORD_PATTERN = re.compile(r'(?:[^"\n]++|"[^"]*+")*+\n')


class ExternalCsv:
    """An external CSV table. The constructor reads only each file's header, with or without a byte order mark."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        try:
            paths = sorted(map(unquote, spark.read.text(location).inputFiles()))
        except AnalysisException as error:
            raise SourceError(f"Cannot read {location}") from error
        self._files = FileSystem(spark, location)
        self._paths: dict[tuple[str, ...], list[str]] = defaultdict(list)
        for path, header in zip(
            paths,
            run_concurrently(spark, [partial(self._header, path) for path in paths]),
        ):
            if header:
                self._paths[header].append(path)
        if not self._paths:
            raise SourceError(f"There is no CSV file with a header at {location}")
        self.columns = list(
            dict.fromkeys(name for header in self._paths for name in header)
        )
        self.has_one_header = len(self._paths) == 1

    def read(
        self, spark: SparkSession, schema: StructType, *, exactly: bool = False
    ) -> DataFrame:
        """Read the columns of ``schema`` by header name. Missing columns, blanks and NaN become null.

        A value that cannot be cast raises an error. Large files use the distributed parser, which also validates
        each record's cell count and preserves line breaks. Set ``exactly`` to use that parser for all files.
        """
        dfs = [create_small_dataframe(spark, [], schema)]
        for header, paths in self._paths.items():
            if exactly or has_large_file(self._files, paths):
                cells_df = expand_cells_to_columns(
                    read_records(spark, paths), len(header)
                )
            else:
                cells_df = read_csv(
                    spark, paths, positional_schema(len(header))
                ).selectExpr("_metadata.file_path AS file", "*")
            dfs.append(cells_df.selectExpr(*cast_cell_exprs(schema, header)))
        return stack(dfs)

    def _header(self, path: str) -> tuple[str, ...]:
        for size in _HEADER_READ_SIZES:
            head_bytes = self._files.read_start(path, size)
            text = head_bytes.decode("utf-8-sig", errors="replace")
            if (match := _FIRST_RECORD_PATTERN.match(text)) or len(head_bytes) < size:
                header = tuple(
                    next(
                        csv.reader(
                            io.StringIO(match[0] if match else text, newline="")
                        ),
                        (),
                    )
                )
                if len(set(header)) < len(header):
                    raise SourceError(f"A column is named twice in {path}")
                return header
        raise SourceError(f"The header has no end in {path}")


def has_large_file(fs: FileSystem, paths: Sequence[str]) -> bool:
    """Return whether any file is too large for a single task."""
    return any(fs.length(path) > MAX_BYTES_PER_TASK for path in paths)


def positional_schema(width: int) -> StructType:
    """Build a schema of ``width`` string columns named by position."""
    return string_schema([f"cell_{i}" for i in range(width)])


def expand_cells_to_columns(records_df: DataFrame, width: int) -> DataFrame:
    """Expand the ``cells`` array into ``positional_schema`` columns, failing if its size is not ``width``."""
    validated_df = with_columns(
        records_df,
        cells=f"if(size(cells) = {width}, cells, {malformed_record_error(f'{width} columns')})",
    )
    return with_columns(
        validated_df, **{f"cell_{i}": f"nullif(cells[{i}], '')" for i in range(width)}
    ).drop("cells")


def cast_cell_exprs(schema: StructType, header: Sequence[str]) -> list[str]:
    """Build a cast expression per ``schema`` field. Expects a ``file`` column and cells in ``header`` order."""
    return [
        f"{_cast_cell_expr(field, header)} AS {quoted(field.name)}" for field in schema
    ]


def _cast_cell_expr(field: StructField, header: Sequence[str]) -> str:
    sql_type = field.dataType.simpleString()
    if field.name not in header:
        return f"CAST(NULL AS {sql_type})"
    cell = f"cell_{header.index(field.name)}"
    if sql_type == "string":
        return cell
    casts = [f"try_cast({cell} AS {sql_type})"]
    if isinstance(field.dataType, IntegralType):
        # Some tools export an integer column with decimal points if any of its values is missing.
        casts.append(f"try_cast(regexp_replace({cell}, '[.]0*$', '') AS {sql_type})")
    expr = f"if({cell} IS NULL, NULL, coalesce({', '.join(casts)}, {malformed_record_error(f'the type of {field.name}')}))"
    return nan_to_null(expr) if sql_type == "double" else expr


@contextmanager
def naming_misfits() -> Iterator[None]:
    """Re-raise malformed-record job failures as a ``SourceError`` containing only the reason and the file."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if reason := re.search(
            rf"{MALFORMED_RECORD_MESSAGE} .*?(?= SQLSTATE|$)", str(error), re.MULTILINE
        ):
            raise SourceError(reason[0]) from error
        raise
