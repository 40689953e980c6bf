"""Read multiline CSV files in parallel, with multiple tasks per file.

Spark reads a multiline file in a single task, because a task that starts mid-file cannot tell whether it is
inside quotes. However, quotes within a cell are escaped by doubling, so a line ends inside a cell if and only if
the cumulative quote count is odd. The first pass counts the lines that toggle the quote state in each split. A
running sum over the splits gives each one's initial state, and a second pass reassembles multiline records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.errors import SourceError
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.sql import literal
from wavetally.functions.text import matches
from wavetally.sources.scratch import pin

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_COMPLETE_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"

# Error message prefix for malformed records. The full message ends with the file path.
MALFORMED_RECORD_MESSAGE = "A record does not fit"


def malformed_record_error(constraint: str) -> str:
    """Build a SQL expression that fails the job, reporting the violated constraint and the ``file`` column."""
    return f"raise_error(concat({literal(f'{MALFORMED_RECORD_MESSAGE} {constraint} in ')}, file))"


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``file`` and string ``cells`` of each record, skipping headers and blank lines.

    Lines may end in LF or CRLF. Quoted content is preserved verbatim. Stray quotes raise an error.
    ``line_id`` is the record's first line number, counted across all files, and ``modified_at`` is its
    file's modification time.
    """
    lines = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
    )
    file_window = "PARTITION BY file ORDER BY split"
    split_counts = lines.groupBy("file", "split").agg(
        *aliased_columns(n_flips="sum(flips)", n_lines="count(*)")
    )
    split_offsets = with_columns(
        split_counts, first_id="sum(n_lines) OVER (ORDER BY file, split) - n_lines"
    )
    splits = pin(
        with_columns(
            split_offsets, n_earlier=f"sum(n_flips) OVER ({file_window}) - n_flips"
        )
    )
    if (
        unclosed := splits.groupBy("file")
        .agg(*aliased_columns(n="sum(n_flips)"))
        .where("n % 2 = 1")
        .first()
    ):
        raise SourceError(f"A quote is never closed in {unclosed.file}")

    split_window = "PARTITION BY file, split ORDER BY line_no ROWS UNBOUNDED PRECEDING"
    indexed_lines = with_columns(
        lines.join(splits, ["file", "split"]),
        n_before=f"n_earlier + sum(flips) OVER ({split_window}) - flips",
        line_no=f"row_number() OVER ({split_window})",
    )
    is_header = "split = 0 AND line_no = 1"
    is_single_line = "flips = 0 AND n_before % 2 = 0"
    # Fail on a stray quote before it merges every line up to the next quote into a single record.
    validated_line = f"if(n_before % 2 = 1 OR {matches('line', _UNCLOSED_QUOTE_PATTERN)}, line, {malformed_record_error('its quotes')})"
    sorted_lines = f"sort_array(collect_list(struct(split, line_no, {validated_line} AS line))).line"
    lines_by_record = indexed_lines.where(f"NOT ({is_single_line})").groupBy(
        "file", "modified_at", *aliased_columns(record_no="n_before div 2")
    )
    line_id = "first_id + line_no"
    record_text = f"array_join({sorted_lines}, '\\n')"
    multiline_records = lines_by_record.agg(
        *aliased_columns(
            line_id=f"min({line_id})",
            line=record_text,
            is_header=f"bool_or({is_header})",
        )
    )
    single_line_records = indexed_lines.where(is_single_line).select(
        "file",
        "modified_at",
        "line",
        *aliased_columns(line_id=line_id, is_header=is_header),
    )
    return _parse_cells(
        single_line_records.unionByName(multiline_records.drop("record_no")).where(
            "NOT is_header AND line NOT IN ('', '\\r')"
        )
    )


def _parse_cells(records: DataFrame) -> DataFrame:
    trimmed = with_columns(
        records, line="if(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    )
    unquote_expr = """if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    cells_expr = f"""CASE
        WHEN NOT contains(line, '"') THEN split(line, ',')
        WHEN {matches('line', _COMPLETE_RECORD_PATTERN)}
            THEN transform(regexp_extract_all(concat(',', line), {literal(f',({_CELL_PATTERN})')}), cell -> {unquote_expr})
        ELSE {malformed_record_error('its quotes')}
    END"""
    return trimmed.select(
        "file", "modified_at", "line_id", *aliased_columns(cells=cells_expr)
    )
