"""Read and write spreadsheet-compatible CSV: UTF-8 with a byte order mark, a header, and blanks for null.

A table is a folder of part files, each with its own header and small enough to open in a
spreadsheet. Strings round-trip unchanged, except that empty strings are read back as null.

Long-format microdata is about forty times the size of its source forms, so the part files of
large tables are gzip-compressed. The CSV content is identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wavetally.functions.sql import array_of, literal
from wavetally.functions.text import number_to_text

BYTE_ORDER_MARK = "\ufeff"

# A spreadsheet holds 2^20 rows, one of which is the header.
ROWS_PER_FILE = 2**20 - 1

# Cells may contain line breaks, so each part file is read by a single task. Wide tables get fewer rows per file.
CELLS_PER_FILE = 10_000_000

# Compress tables with more cells than this (about 100 MB of microdata). The config key overrides the default.
MAX_UNCOMPRESSED_CELLS = 20_000_000
MAX_UNCOMPRESSED_CELLS_SETTING = "spark.wavetally.csv.maxPlainCells"

# Level 4 is the fastest zlib level with lazy matching, which suits these highly repetitive lines.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

_DIALECT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Each file's line ending is detected from its header, so files saved on any system can be read.
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "mode": "FAILFAST",
    **_DIALECT_OPTIONS,
}

_CHARS_REQUIRING_QUOTES = frozenset(',"\r\n')


def write_csv(
    df: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    *,
    expected_rows: int = 0,
) -> None:
    """Write a DataFrame as CSV to a new folder."""
    csv_writer(df, rows_per_file, expected_rows=expected_rows).save(folder)


def csv_writer(
    df: DataFrame, rows_per_file: int = ROWS_PER_FILE, *, expected_rows: int = 0
) -> DataFrameWriter:
    """Return a writer configured for this CSV dialect. Whole numbers are written without a decimal point.

    ``expected_rows`` may be an estimate. It only determines whether the part files are compressed.
    """
    rows_per_file = min(rows_per_file, max(CELLS_PER_FILE // len(df.columns), 1))
    # Headers may contain any character, so expressions refer to columns by position.
    positional_df = df.toDF(*(f"cell_{i}" for i in range(len(df.columns))))
    formatted_df = positional_df.selectExpr(
        *[
            number_to_text(name) if dtype == "double" else name
            for name, dtype in positional_df.dtypes
        ]
    )
    first_column, *other_columns = df.columns
    if other_columns and not _CHARS_REQUIRING_QUOTES.intersection(first_column):
        writer = formatted_df.toDF(
            BYTE_ORDER_MARK + first_column, *other_columns
        ).write.format("csv")
        writer = writer.options(
            header=True, emptyValue="", lineSep="\n", **_DIALECT_OPTIONS
        )
    else:
        writer = _quoted_lines(formatted_df, df.columns, rows_per_file).write.format(
            "text"
        )
    max_uncompressed_cells = int(
        df.sparkSession.conf.get(
            MAX_UNCOMPRESSED_CELLS_SETTING, str(MAX_UNCOMPRESSED_CELLS)
        )
    )
    if expected_rows * len(df.columns) > max_uncompressed_cells:
        writer = writer.options(**_GZIP_OPTIONS)
    return writer.option("maxRecordsPerFile", rows_per_file)


def _quoted_lines(
    df: DataFrame, headers: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Format rows as fully quoted CSV lines to work around two problems with Spark's CSV writer.

    It puts the byte order mark inside the quotes when the first header needs quoting, and it
    drops blank rows from single-column tables.
    """
    column_names = [f"cell_{i}" for i in range(len(headers))]

    def build_line_expr(cell_exprs: Sequence[str]) -> str:
        escaped = [
            f"""replace(coalesce(string({expr}), ''), '"', '""')"""
            for expr in cell_exprs
        ]
        return f"""concat('"', concat_ws('","', {', '.join(escaped)}), '"')"""

    header_expr = f"concat('{BYTE_ORDER_MARK}', {build_line_expr([literal(name) for name in headers])})"
    if df.isEmpty():
        return df.sparkSession.range(1, numPartitions=1).selectExpr(header_expr)
    partition_row_index = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    is_first_in_file = f"({partition_row_index}) % {rows_per_file} = 0"
    # This coalesce merges no partitions, but stops the optimizer from assigning IDs to literal rows at planning time.
    coalesced_df = df.toDF(*column_names).coalesce(2**31 - 1)
    return coalesced_df.selectExpr(
        f"concat_ws('\\n', if({is_first_in_file}, {header_expr}, NULL), {build_line_expr(column_names)})"
    )


def read_rows_as_cells(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """Read a small CSV file with ragged rows as a 1-based ``row_no`` and the first ``n_columns`` ``cells``."""
    column_names = [f"cell_{i}" for i in range(n_columns)]
    # A multiline file is never split, so the generated IDs are consecutive and in file order.
    rows = spark.read.schema(string_schema(column_names)).csv(
        path, multiLine=True, escape='"'
    )
    return rows.selectExpr(
        "int(monotonically_increasing_id()) + 1 AS row_no",
        f"{array_of(column_names)} AS cells",
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**READ_OPTIONS)


def read_csv(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV tables that share a schema into one DataFrame.

    Columns are matched by position, and malformed rows raise an error. If ``line_breaks`` is true, cells may
    span lines and each file is read by a single task. Otherwise, files are split by size.
    """
    return _reader(spark).schema(schema).csv(list(folders), multiLine=line_breaks)


def string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema that reads every column as a raw string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_header(spark: SparkSession, folder: str) -> list[str]:
    """Read the column names from a table's files, stripping the byte order mark."""
    return [
        name.removeprefix(BYTE_ORDER_MARK)
        for name in _reader(spark).csv(folder).columns
    ]
