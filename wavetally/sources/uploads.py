"""Read uploads that arrive as plain microdata files, without line ids or timestamps."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wavetally import schemas
from wavetally.errors import SourceError
from wavetally.frames import with_columns
from wavetally.sources.csv_records import read_records
from wavetally.sources.csv_tables import read_csv
from wavetally.sources.files import FileSystem
from wavetally.sources.foreign_csv import (
    positional_schema,
    expand_cells_to_columns,
    has_large_file,
    naming_misfits,
    cast_cell_exprs,
)
from wavetally.sources.scratch import pin


def read_uploaded_csv(
    spark: SparkSession, location: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read upload lines from CSV files in the delivered microdata layout, ignoring header names.

    Each file is one upload, versioned by its modification time. Within a file, later rows supersede
    earlier ones. Large files are parsed once, in parallel; this is faster with ``line_breaks=False``,
    which requires single-line values. A value that cannot be cast to its column type raises an error.
    """
    width = len(schemas.MICRO)
    try:
        raw_df = read_csv(
            spark, [location], positional_schema(width), line_breaks=line_breaks
        )
    except AnalysisException as error:
        raise SourceError(f"Cannot read uploads at {location}") from error
    cells_df = raw_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_id",
        "*",
    )
    paths = list(map(unquote, raw_df.inputFiles()))
    if not line_breaks:
        # File splits are assigned to tasks in arbitrary order, so reassign line ids after a global sort.
        cells_df = with_columns(
            cells_df.orderBy("file", "split", "line_id"),
            line_id="monotonically_increasing_id()",
        )
    elif has_large_file(FileSystem(spark, location), paths):
        cells_df = expand_cells_to_columns(read_records(spark, paths), width)
    else:
        return _to_upload_lines(cells_df)
    with naming_misfits():
        return pin(_to_upload_lines(cells_df))


def _to_upload_lines(cells_df: DataFrame) -> DataFrame:
    return cells_df.selectExpr(
        *(
            "line_id",
            "xxhash64(file) AS upload_id",
            "modified_at AS exported_at",
            "modified_at AS received_at",
        ),
        *cast_cell_exprs(schemas.MICRO, schemas.MICRO.names),
    )
