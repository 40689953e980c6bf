"""Read and write bucketed tables, which can be joined on their bucket key without a shuffle."""

from __future__ import annotations

import statistics
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wavetally.frames import aliased_columns
from wavetally.functions.sql import is_in, literal
from wavetally.session import Result, run_concurrently, shuffle_cleanup_session
from wavetally.sources.csv_tables import READ_OPTIONS
from wavetally.sources.files import FileSystem
from wavetally.sources.small import fetch_rows, in_session

# Target rows per bucket. The bucket count is capped at the session's number of shuffle partitions.
ROWS_PER_BUCKET = 250_000

# Up to this many rows, write with one task per bucket. Rebalancing would coalesce partitions and leave cores idle.
FEW_ROWS = 5_000_000

# Rebucket a table once its target bucket count reaches this multiple of the current count.
REBUCKET_GROWTH_FACTOR = 4

# A join reads each bucket in one task, so a bucket above this multiple of the median size causes a straggler.
BUCKET_SKEW_FACTOR = 4
MIN_CROWDED_BYTES = 128 * 2**20

# Use a hash join for up to this many narrow rows per bucket. Above that, use a sort-merge join, which can spill.
MAX_HASHED_ROWS = 2_000_000

_FILE_BUCKET_ID = r"int(regexp_extract(_metadata.file_name, '_([0-9]+)[.][^_]*$'))"


@dataclass(frozen=True)
class BucketSpec:
    """Bucket layout for a table of about ``n_rows`` rows, hashed on ``column`` into ``count`` buckets."""

    column: str
    count: int
    n_rows: int = 0

    @classmethod
    def for_rows(cls, spark: SparkSession, column: str, n_rows: int) -> BucketSpec:
        """Create a spec sized for ``n_rows`` rows, within the session's bucket limit."""
        return cls(
            column, min(n_rows // ROWS_PER_BUCKET + 1, max_bucket_count(spark)), n_rows
        )

    def grown(self, spark: SparkSession, n_added: int) -> BucketSpec:
        """Return the spec after adding ``n_added`` rows, keeping the bucket count unless it is far too low."""
        target = BucketSpec.for_rows(spark, self.column, self.n_rows + n_added)
        return (
            target
            if target.count >= REBUCKET_GROWTH_FACTOR * self.count
            else replace(target, count=self.count)
        )

    @property
    def number(self) -> str:
        """SQL expression for a row's bucket ID."""
        return f"pmod(hash({self.column}), {self.count})"

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by bucket to write fewer files. In large tables, skewed buckets are split across tasks."""
        if self.count == 1:
            return rows
        return (
            self.align(rows)
            if self.n_rows <= FEW_ROWS
            else rows.hint("rebalance", self.count, self.column)
        )

    def for_writing(self, rows: DataFrame) -> DataFrame:
        """Plan repartitioned rows so that each task writes one bucket and shuffle files are deleted afterwards.

        Spark would otherwise coalesce buckets by shuffle size, which for packed forms is far below the output size.
        """
        return in_session(
            rows,
            shuffle_cleanup_session(
                rows.sparkSession, merge_partitions=self.n_rows <= FEW_ROWS
            ),
        )

    def align(self, rows: DataFrame) -> DataFrame:
        """Co-partition rows with the bucketed table so that a join does not shuffle the table."""
        return rows.repartition(self.count, self.column)

    def save(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        """Write a bucketed table to a new folder, as regular files with the bucket ID in their names."""
        with _temporary_table_name(spark) as name:
            writer.bucketBy(self.count, self.column).saveAsTable(
                name, path=FileSystem(spark, folder).absolute(folder)
            )

    def load(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        format: str = "parquet",
    ) -> DataFrame:
        """Load a saved table and declare its bucketing to Spark."""
        options = {
            "path": FileSystem(spark, folder).absolute(folder),
            **(READ_OPTIONS if format == "csv" else {}),
        }
        options_sql = ", ".join(
            f"{key} {literal(value)}" for key, value in options.items()
        )
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING {format} OPTIONS ({options_sql})
                CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS"""
            )
            return spark.table(name)

    def crowded(self, spark: SparkSession, folder: str) -> list[int]:
        """Return the IDs of a saved table's skewed buckets, such as those containing a hot key."""
        if FileSystem(spark, folder).size(folder) <= MIN_CROWDED_BYTES:
            return []
        files = (
            spark.read.format("binaryFile")
            .load(folder)
            .select(*aliased_columns(bucket=_FILE_BUCKET_ID), "length")
        )
        sizes = dict(
            map(
                dict.values,
                fetch_rows(
                    files.groupBy("bucket").sum("length"), "buckets", self.count
                ),
            )
        )
        median_size = statistics.median_low(
            sizes.get(bucket_id, 0) for bucket_id in range(self.count)
        )
        return sorted(
            bucket_id
            for bucket_id, size in sizes.items()
            if size > max(BUCKET_SKEW_FACTOR * median_size, MIN_CROWDED_BYTES)
        )


def max_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at Spark's bucket limit."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in config_keys)


def schedule_writes(
    spark: SparkSession, writes: Iterable[tuple[int, Callable[[], Result]]]
) -> list[Result]:
    """Run table writes, given as (row count, callable) pairs, and return their results in input order.

    Small tables are written concurrently. Large ones each saturate the cluster, so they run sequentially, largest
    first. Only one large shuffle is then on disk at a time, and the smallest runs when disk usage is highest.
    """
    jobs = list(writes)
    indices_by_size = sorted(range(len(jobs)), key=lambda i: -jobs[i][0])
    queues = [
        [i for i in indices_by_size if jobs[i][0] > FEW_ROWS],
        *([i] for i in indices_by_size if jobs[i][0] <= FEW_ROWS),
    ]

    def run_queue(queue: list[int]) -> dict[int, Result]:
        return {i: jobs[i][1]() for i in queue}

    results_by_queue = run_concurrently(
        spark, [partial(run_queue, queue) for queue in queues]
    )
    results = {
        i: result
        for queue_results in results_by_queue
        for i, result in queue_results.items()
    }
    return [results[i] for i in range(len(jobs))]


def bucket_filter(bucket_ids: Collection[int]) -> str:
    """Build a predicate that prunes a saved table by file name, so that other buckets' files are not opened."""
    return is_in(_FILE_BUCKET_ID, bucket_ids)


def choose_join_hint(rows_per_bucket: float) -> str:
    """Return the join strategy hint for the smaller side of a bucket join."""
    return "shuffle_hash" if rows_per_bucket <= MAX_HASHED_ROWS else "merge"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog table. The table is external, so dropping it preserves its files.
    """
    name = f"wavetally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
