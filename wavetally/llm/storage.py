"""Store intermediate tables in the cluster's shared folder and delete them once they are no longer needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from wavetally.sources.scratch import scratch_folder

# Makes Spark delete a query's shuffle files when it finishes, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row group is the smallest unit a task can read, and by default Parquet only checks its size after 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def scan_parallelism(spark: SparkSession, n_tasks: int) -> AbstractContextManager[None]:
    """Temporarily split file scans into about ``n_tasks`` or more tasks, unless each would read under a few megabytes."""
    return _temporary_conf(spark, "spark.sql.files.minPartitionNum", str(n_tasks))


def write_and_read(
    df: DataFrame, folder: str, *, large_rows: bool = False
) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back, so that the result survives executor loss.

    Set ``large_rows`` to write small row groups, which lets each task read just a few rows.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**(_SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(
            folder
        )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class RollingCheckpoint(ExitStack):
    """Context manager that keeps only the latest checkpoint of an iterative computation."""

    def advance(self, df: DataFrame, *, large_rows: bool = False) -> DataFrame:
        """Write the next checkpoint, then delete the previous one."""
        with self.pop_all():
            folder = self.enter_context(scratch_folder(df.sparkSession))
            return write_and_read(df, f"{folder}/table", large_rows=large_rows)
