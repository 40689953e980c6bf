"""Locate and read a study's input tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wavetally import schemas
from wavetally.config import (
    FORM_WAVES,
    ID_COLUMNS,
    RAW_SOURCES,
    REGISTRY,
    Wave,
    waves_of,
)
from wavetally.errors import SourceError
from wavetally.frames import with_columns, stack
from wavetally.session import small_split_session
from wavetally.sources.csv_tables import read_csv
from wavetally.sources.files import FileSystem
from wavetally.sources.foreign_csv import ExternalCsv, naming_misfits
from wavetally.sources.scratch import create_process_scratch_folder
from wavetally.sources.sheets import read_exported_workbook
from wavetally.sources.small import in_session

# A Parquet table path. The workbook also accepts a mapping of sheet name to CSV path.
Location = str | Mapping[str, str]

# Types of the non-answer columns. All other raw CSV columns are read as doubles.
_CSV_TYPES = {
    "case_no": LongType(),
    "survey_year": IntegerType(),
    "remark": StringType(),
    **{column: LongType() for column in ID_COLUMNS.values()},
}

# Approximate compressed input size per task when unpivoting a raw file, and
# the size below which Spark does not split files.
_BYTES_PER_TASK = 2**20
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class RawFile:
    """A wide-format file for one respondent type, or the registry, in one wave.

    Waves that share a location are distinguished by its ``survey_year`` column. A CSV file is read
    in place if it is all numeric, or if ``line_breaks=False`` declares its remarks to be single-line.
    Other CSV files are parsed in parallel on first use and staged as Parquet in the shared folder.
    """

    respondent: str
    survey_year: int
    location: str
    format: str = "parquet"
    line_breaks: bool = True


def raw_table_name(respondent: str) -> str:
    """Return the name of the input table that holds all waves for a respondent type."""
    return "school_registry" if respondent == REGISTRY else f"{respondent}_answers"


def raw_csv_schema(header: Iterable[str]) -> StructType:
    """Build the schema of a raw CSV file from its header."""
    return StructType(
        [StructField(name, _CSV_TYPES.get(name, DoubleType())) for name in header]
    )


class Sources:
    """A study's raw files and other input tables, opened lazily."""

    def __init__(
        self,
        spark: SparkSession,
        raw_files: Iterable[RawFile],
        tables: Mapping[str, Location],
    ) -> None:
        self.spark = spark
        self._raw_files = {
            (file.respondent, file.survey_year): file for file in raw_files
        }
        self._tables = dict(tables)
        self._opened: dict[str, DataFrame] = {}
        self._column_types: dict[str, dict[str, str]] = {}
        self.waves = waves_of(year for _, year in self._raw_files)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, waves: Sequence[Wave] = FORM_WAVES
    ) -> Sources:
        """Create sources from the standard layout: one ``<table>.parquet`` per table, holding all waves."""
        raw_files = [
            RawFile(
                respondent, wave.year, f"{folder}/{raw_table_name(respondent)}.parquet"
            )
            for respondent in RAW_SOURCES
            for wave in waves
        ]
        return cls(
            spark,
            raw_files,
            {name: f"{folder}/{name}.parquet" for name in schemas.INPUTS},
        )

    @classmethod
    def from_manifest(cls, spark: SparkSession, path: str) -> Sources:
        """Load a custom layout from a JSON manifest with a ``raw_files`` list and a ``tables`` mapping."""
        manifest = json.loads(FileSystem(spark, path).read_text(path))
        return cls(
            spark,
            [RawFile(**file) for file in manifest["raw_files"]],
            manifest["tables"],
        )

    def in_session(self, spark: SparkSession) -> Sources:
        """Return a copy of these sources bound to another session."""
        return Sources(spark, self._raw_files.values(), self._tables)

    def location(self, name: str) -> Location:
        """Return the location of a table in ``schemas.INPUTS``."""
        if name not in self._tables:
            raise SourceError(f"No location is listed for {name}")
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        """Read a table in ``schemas.INPUTS`` with its declared schema."""
        if name not in self._opened:
            try:
                self._opened[name] = self._read_table(name, self.location(name))
            except AnalysisException as error:
                raise SourceError(
                    f"Cannot read {name} at {self.location(name)}"
                ) from error
        return self._opened[name]

    def listed(self, respondent: str, year: int) -> RawFile:
        """Look up the raw file entry for a respondent type and year."""
        if (respondent, year) not in self._raw_files:
            raise SourceError(
                f"No location is listed for the {respondent} file of {year}"
            )
        return self._raw_files[respondent, year]

    def column_types(self, respondent: str, year: int) -> dict[str, str]:
        """Return a raw file's column types, keyed by exact column name."""
        file = self.listed(respondent, year)
        if file.location not in self._column_types:
            self._column_types[file.location] = dict(self._open(file).dtypes)
        return self._column_types[file.location]

    def raw_file(self, respondent: str, year: int) -> DataFrame:
        """Read the raw rows for a respondent type and year."""
        return self._rows(self.listed(respondent, year)).where(f"survey_year = {year}")

    def size(self, file_keys: Iterable[tuple[str, int]]) -> int:
        """Return the total bytes at the distinct locations of the given ``(respondent, year)`` files."""
        locations = {self.listed(*key).location for key in file_keys}
        return sum(
            FileSystem(self.spark, location).size(location) for location in locations
        )

    def spread_raw_file(self, respondent: str, year: int) -> DataFrame:
        """Like ``raw_file``, but partitioned for jobs that write out every cell.

        A file too small for Spark to split across all cores is repartitioned. Larger files
        keep their partitioning, so the shuffle is always small.
        """
        df = self.raw_file(respondent, year)
        size = self.size([(respondent, year)])
        cores = self.spark.sparkContext.defaultParallelism
        if not _BYTES_PER_TASK < size < cores * _MIN_SPLIT_BYTES:
            return df
        return df.repartition(min(cores, size // _BYTES_PER_TASK + 1), "case_no")

    def raw_table(self, respondent: str) -> DataFrame:
        """Read all rows for a respondent type: its entire multi-wave table, or the union of its listed files."""
        files = [
            file for file in self._raw_files.values() if file.respondent == respondent
        ]
        if not files:
            raise SourceError(f"No location is listed for any {respondent} file")
        if len({file.location for file in files}) == 1:
            return self._rows(files[0])
        return stack(self.raw_file(respondent, file.survey_year) for file in files)

    def _read_table(self, name: str, location: Location) -> DataFrame:
        if isinstance(location, Mapping):
            return read_exported_workbook(self.spark, location, self.waves)
        # Uploads need small splits: each task sorts its input to drop duplicate and superseded lines before a shuffle.
        read_session = (
            small_split_session(self.spark) if name == "micro_uploads" else self.spark
        )
        df = read_session.read.schema(
            schemas.adapt_schema_to_waves(schemas.INPUTS[name], self.waves)
        ).parquet(location)
        return in_session(df, self.spark)

    def _rows(self, file: RawFile) -> DataFrame:
        df = self._open(file)
        if "survey_year" in df.columns:
            return df
        return with_columns(df, survey_year=str(file.survey_year))

    def _open(self, file: RawFile) -> DataFrame:
        if file.location not in self._opened:
            description = (
                f"the {file.respondent} file of {file.survey_year} at {file.location}"
            )
            try:
                df = self._read_raw(file)
            except AnalysisException as error:
                raise SourceError(f"Cannot read {description}") from error
            missing_columns = {"case_no", "schid", ID_COLUMNS[file.respondent]} - set(
                df.columns
            )
            if missing_columns:
                raise SourceError(
                    f"No column {', '.join(sorted(missing_columns))} in {description}"
                )
            self._opened[file.location] = df
        return self._opened[file.location]

    def _read_raw(self, file: RawFile) -> DataFrame:
        if file.format != "csv":
            return self.spark.read.format(file.format).load(file.location)
        table = ExternalCsv(self.spark, file.location)
        schema = raw_csv_schema(table.columns)
        has_text = any(field.dataType == StringType() for field in schema)
        is_multiline = (file.line_breaks and has_text) or any(
            char in "".join(table.columns) for char in "\r\n"
        )
        if table.has_one_header and not is_multiline:
            return read_csv(self.spark, [file.location], schema, line_breaks=False)
        staging_path = f"{create_process_scratch_folder(self.spark)}/parsed"
        with naming_misfits():
            table.read(self.spark, schema, exactly=True).write.parquet(staging_path)
        return self.spark.read.schema(schema).parquet(staging_path)
