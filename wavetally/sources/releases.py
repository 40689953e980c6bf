"""Publish multiple tables as a single release, each at a stable path.

A published folder holds one copy of each current table and the manifest. Staged and archived data live outside it::

    DELIVERY/_manifest.json
    DELIVERY/dim_wave.csv/part-*.csv
    DELIVERY.history/000002-<id>/new/        staged tables of an in-progress or interrupted release
    DELIVERY.history/000002-<id>/replaced/   archived tables that this release replaced

A release is staged in the sibling history folder and is committed once its manifest appears there.
Only renames remain after that: all old tables are moved out before any new ones are moved in, so the
folder never mixes two releases. If this is interrupted, ``current_release`` still resolves the complete
new release, and the next publishing job finishes the moves. Only one job may publish to a folder at a time.

Published data is never deleted. History retention is left to the folder's owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavetally.errors import SourceError
from wavetally.frames import stack
from wavetally.functions.sql import quoted
from wavetally.session import small_table_session
from wavetally.sources.buckets import BucketSpec
from wavetally.sources.csv_tables import csv_writer, read_csv
from wavetally.sources.files import FileSystem

MANIFEST = "_manifest.json"
HISTORY_SUFFIX = ".history"


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for a table. ``release`` is the last release that wrote the table in full."""

    format: str
    schema: Mapping[str, Any]
    release: str
    buckets: Mapping[str, Any] | None = None
    expected_rows: int = 0


class Release:
    """A consistent set of tables, with the publisher's provenance metadata in ``notes``.

    Tables are read from their stable paths, so an instance is stale once the next release is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = dict(tables)
        self.notes = dict(notes)
        self._unsettled: dict[str, list[str]] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def in_session(self, spark: SparkSession) -> Self:
        """Return a copy of this release bound to another session."""
        clone = copy(self)
        clone.spark = spark
        return clone

    @property
    def small(self) -> Self:
        """This release in a session tuned for small tables (all except schools and microdata)."""
        return self.in_session(small_table_session(self.spark))

    @property
    def years(self) -> list[int]:
        """The survey years included in a delivery."""
        return self.notes["years"]

    def path(self, name: str) -> str:
        """Return a table's stable path relative to the root, such as ``dim_wave.csv``."""
        if name not in self.tables:
            raise SourceError(f"There is no table {name} in {self.root}")
        return f"{name}.{self.tables[name].format}"

    def folders(self, name: str) -> list[str]:
        """Return the folders holding a table's files: its ``path``, unless some files are still staged."""
        return self._unsettled.get(name) or [f"{self.root}/{self.path(name)}"]

    def read(self, *names: str) -> DataFrame:
        """Read a table, or the union of tables with the same layout, using the stored schema."""
        return self._read(
            [folder for name in names for folder in self.folders(name)],
            self.tables[names[0]],
        )

    def buckets(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or None if it is not bucketed."""
        bucket_spec = self.tables[name].buckets
        return BucketSpec(**bucket_spec) if bucket_spec else None

    def expected_rows(self, name: str) -> int:
        """Return the writer's row count estimate for a table, or 0 if none was recorded."""
        bucket_spec = self.buckets(name)
        return bucket_spec.n_rows if bucket_spec else self.tables[name].expected_rows

    def _read(self, folders: Sequence[str], entry: StoredTable) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        if entry.format == "csv":
            return read_csv(self.spark, folders, schema)
        df = stack(
            self.spark.read.schema(schema).format(entry.format).load(folder)
            for folder in folders
        )
        return df.selectExpr(*map(quoted, schema.names))


class _ReleaseLocation:
    """A published folder and its history."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.files = FileSystem(spark, root)
        self.history = self.files.beside(root, HISTORY_SUFFIX)

    def manifest_in(self, folder: str) -> dict[str, Any] | None:
        path = f"{folder}/{MANIFEST}"
        return (
            json.loads(self.files.read_text(path)) if self.files.exists(path) else None
        )

    def incoming(self, release: str) -> str:
        return f"{self.history}/{release}/new"

    def settle(self) -> None:
        """Move a committed release from the history folder into place. Every step is idempotent."""
        if manifest := self.manifest_in(self.history):
            archive_folder = f"{self.history}/{manifest['release']}/replaced"
            archived_entries = self.files.names_in(archive_folder)
            for entry in manifest["replaces"]:
                if entry not in archived_entries:
                    self.files.move(f"{self.root}/{entry}", f"{archive_folder}/{entry}")
            self.files.move_contents(self.incoming(manifest["release"]), self.root)
            self.files.move(f"{self.history}/{MANIFEST}", f"{self.root}/{MANIFEST}")


class Draft(Release):
    """An unpublished release. Staged tables are readable immediately, but only through the draft."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, {}, {})
        self._place = _ReleaseLocation(spark, root)
        self._place.settle()
        self._before = self._place.manifest_in(root) or {"number": 0, "tables": {}}
        self._number = f"{self._before['number'] + 1:06d}"
        self._name = f"{self._number}-{uuid.uuid4().hex[:8]}"

    @classmethod
    @contextmanager
    def provisional(cls, spark: SparkSession, root: str) -> Iterator[Self]:
        """Yield a draft whose writes are rolled back if the block raises, so a retry needs no extra disk space.

        Publish after the block exits: committed files must be kept even if moving them is interrupted.
        """
        draft = cls(spark, root)
        with draft._place.files.provisional_folder(
            draft._place.history, draft._number
        ) as draft._name:
            yield draft

    @property
    def _folder(self) -> str:
        return self._place.incoming(self._name)

    def write(
        self,
        name: str,
        table: DataFrame,
        format: str = "parquet",
        *,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        expected_rows: int = 0,
    ) -> None:
        """Write a full table, optionally partitioned by ``partition_by`` or bucketed by ``buckets``.

        Large CSV tables are compressed, based on the row count in ``buckets`` or else ``expected_rows``.
        Shuffle files from bucketing are freed once the table is written.
        """
        folder = f"{self._folder}/{name}.{format}"
        expected_rows = buckets.n_rows if buckets else expected_rows
        df = buckets.for_writing(table) if buckets else table
        writer = (
            csv_writer(df, expected_rows=expected_rows)
            if format == "csv"
            else df.write.format(format)
        )
        if buckets:
            buckets.save(df.sparkSession, writer, folder)
        else:
            writer.save(folder, partitionBy=list(partition_by) or None)
        self._unsettled[name] = [folder]
        bucket_spec = buckets and asdict(buckets)
        self.tables[name] = StoredTable(
            format, table.schema.jsonValue(), self._name, bucket_spec, expected_rows
        )

    def keep(self, base_release: Release, names: Iterable[str]) -> None:
        """Retain tables from the current release in place. Raise if one was replaced since it was looked up."""
        for name in names:
            if base_release.tables[name].release != self._before["tables"].get(
                name, {}
            ).get("release"):
                raise SourceError(
                    f"The table {name} in {self.root} has been replaced since it was looked up"
                )
            self.tables[name] = base_release.tables[name]

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append to a retained Parquet table, or create a new one, and return the rows as written."""
        folder = f"{self._folder}/{name}.parquet"
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        self._extend(name, df.schema)
        return self._read([folder], self.tables[name])

    def append_splits(self, df: DataFrame, table_name: Column) -> None:
        """Like ``append``, but route each row to the table given by ``table_name`` in a single pass."""
        splits_folder = f"{self._folder}-splits"
        df.withColumn("table", table_name).write.partitionBy("table").parquet(
            splits_folder
        )
        for entry in self._place.files.names_in(splits_folder):
            if (name := entry.removeprefix("table=")) != entry:
                self._place.files.move(
                    f"{splits_folder}/{entry}", f"{self._folder}/{name}.parquet"
                )
                self._extend(name, df.schema)

    def _extend(self, name: str, schema: StructType) -> None:
        existing_folders = self.folders(name) if name in self else []
        entry = self.tables.get(name) or StoredTable(
            "parquet", schema.jsonValue(), self._name
        )
        self.tables[name] = replace(entry, buckets=None)
        self._unsettled[name] = [*existing_folders, f"{self._folder}/{self.path(name)}"]

    def publish(self, **notes: Any) -> Release:
        """Commit the draft as the current release, archiving tables that it neither wrote nor retained.

        Files not managed by a release are left in place. Raise if one conflicts with a table's path.
        """
        existing = self._place.files.names_in(self.root)
        managed = [
            MANIFEST,
            *(
                f"{name}.{table['format']}"
                for name, table in self._before["tables"].items()
            ),
        ]
        retained = {
            self.path(name)
            for name, table in self.tables.items()
            if table.release != self._name
        }
        if conflicts := sorted(
            set(map(self.path, self.tables)).intersection(existing).difference(managed)
        ):
            raise SourceError(
                f"{self.root} already has {', '.join(conflicts)}, which no release put there"
            )
        manifest = {
            "number": self._before["number"] + 1,
            "release": self._name,
            "replaces": [
                entry
                for entry in managed
                if entry in existing and entry not in retained
            ],
            "notes": notes,
            "tables": {name: asdict(self.tables[name]) for name in sorted(self.tables)},
        }
        manifest_json = json.dumps(manifest, ensure_ascii=False, indent=1)
        self._place.files.write_text(f"{self._place.history}/{MANIFEST}", manifest_json)
        self._place.settle()
        return Release(self.spark, self.root, self.tables, notes)


def find_release(
    spark: SparkSession, root: str, *, settle: bool = False
) -> Release | None:
    """Return a folder's current release, or None if nothing has been published.

    Read-only by default. A job about to publish can set ``settle`` to finish any pending moves first.
    """
    location = _ReleaseLocation(spark, root)
    if settle:
        location.settle()
    pending_manifest = location.manifest_in(location.history)
    manifest = pending_manifest or location.manifest_in(root)
    if manifest is None:
        return None
    tables = {name: StoredTable(**entry) for name, entry in manifest["tables"].items()}
    release = Release(spark, root, tables, manifest["notes"])
    for name, table in tables.items() if pending_manifest else ():
        if location.files.exists(
            staging_path := f"{location.incoming(manifest['release'])}/{release.path(name)}"
        ):
            is_append = table.release != manifest["release"]
            release._unsettled[name] = [
                *(release.folders(name) if is_append else []),
                staging_path,
            ]
    return release


def current_release(spark: SparkSession, root: str, *, settle: bool = False) -> Release:
    """Like ``find_release``, but raise ``SourceError`` if nothing has been published."""
    release = find_release(spark, root, settle=settle)
    if release is None:
        raise SourceError(f"Nothing has been published in {root}")
    return release
