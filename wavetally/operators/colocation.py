"""A bucketed many-to-one join to a large lookup table, whose result can be re-read without a shuffle.

The input rows are written once, bucketed by a salt derived from their Spark partition id. Each bucket then
gets a colocated copy of the lookup rows that it needs. Only the input's distinct keys are shuffled,
and a hot key causes no skew, since it occurs at most once per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.frames import with_columns, aliased_columns, unique_column_name
from wavetally.session import bucket_join_session
from wavetally.sources.buckets import BucketSpec, choose_join_hint, max_bucket_count
from wavetally.sources.scratch import (
    ZSTD_PARQUET_OPTIONS,
    scratch_folder,
    create_cleanup_stack,
)

# Candidate salts per bucket: enough that at least one almost certainly hashes to each bucket.
_SALT_SEARCH_FACTOR = 32


class ColocatedLookup:
    """A lookup table with one row per key, bucketed by the first of its ``keys`` and never reshuffled.

    Returned DataFrames belong to the ``bucket_join_session`` and must be planned there to avoid a shuffle.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._spark = bucket_join_session(table.sparkSession)
        self._keys = list(keys)
        self._folders: dict[DataFrame, ExitStack] = {}
        self._parts: dict[DataFrame, tuple[DataFrame, ...]] = {}
        self._by_key = BucketSpec(keys[0], max_bucket_count(self._spark))
        self._table = self._store(self._by_key.align(table), self._by_key)

    def join(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the lookup table, materializing ``df`` eagerly."""
        salt_col = unique_column_name("lane", df)
        salt_spec = BucketSpec(salt_col, self._by_key.count)
        salted = self._store(_add_bucket_salt(df, salt_spec), salt_spec)
        # Force a sort-merge join: the table compresses so well that Spark would rebroadcast it for every join.
        lookup = self._table.hint("merge")
        matched = self._by_key.align(
            salted.select(salt_col, *self._keys).distinct()
        ).join(lookup, self._keys)
        replicas = self._store(salt_spec.align(matched), salt_spec)
        max_rows = (
            replicas.groupBy(salt_col).count().agg(F.max("count")).first()[0] or 0
        )
        joined = salted.join(
            replicas.hint(choose_join_hint(max_rows)), [salt_col, *self._keys], "left"
        ).drop(salt_col)
        self._parts[joined] = (salted, replicas)
        return joined

    def free(self, joined: DataFrame) -> None:
        """Delete the scratch files backing a ``join`` result, which can then no longer be read."""
        for part in self._parts.pop(joined):
            self._folders.pop(part).close()

    def close(self) -> None:
        """Delete the scratch files of the lookup table and of all its join results."""
        while self._folders:
            self._folders.popitem()[1].close()

    def _store(self, df: DataFrame, spec: BucketSpec) -> DataFrame:
        cleanup_stack = create_cleanup_stack()
        path = f"{cleanup_stack.enter_context(scratch_folder(self._spark))}/table"
        prepared = spec.for_writing(df)
        spec.save(
            prepared.sparkSession,
            prepared.write.format("parquet").options(**ZSTD_PARQUET_OPTIONS),
            path,
        )
        stored = spec.load(self._spark, path, df.schema)
        self._folders[stored] = cleanup_stack
        return stored


def _add_bucket_salt(df: DataFrame, spec: BucketSpec) -> DataFrame:
    """Add a salt column that hashes each input partition to one bucket, assigning buckets round-robin."""
    bucket_col = unique_column_name("turn", df)
    candidates = df.sparkSession.range(_SALT_SEARCH_FACTOR * spec.count).toDF(
        spec.column
    )
    salts = candidates.groupBy(*aliased_columns(**{bucket_col: spec.number})).agg(
        F.min(spec.column).alias(spec.column)
    )
    assigned = with_columns(df, **{bucket_col: f"spark_partition_id() % {spec.count}"})
    return (
        assigned.join(F.broadcast(salts), bucket_col, "left")
        .fillna(0, spec.column)
        .drop(bucket_col)
    )
