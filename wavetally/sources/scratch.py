"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wavetally.errors import SourceError
from wavetally.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for large intermediate tables. Zstd compresses their long ids much better than Spark's default codec.
ZSTD_PARQUET_OPTIONS = {"compression": "zstd"}


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory[str]:
    """Return this process's local temporary folder, which is deleted at exit."""
    return tempfile.TemporaryDirectory(prefix="wavetally-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return _local_temp_folder().name
    raise SourceError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to a reliable checkpoint for downstream steps to reuse."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder under the shared folder. Its temporary parent, with any siblings, is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    fs = FileSystem(spark, shared_folder)
    with fs.temporary_folder(shared_folder) as temp_folder:
        fs.make_folder(f"{temp_folder}/work")
        yield f"{temp_folder}/work"


def create_cleanup_stack() -> ExitStack:
    """Create an ``ExitStack`` that deletes its scratch folders when closed, or at process exit at the latest."""
    cleanup_stack = ExitStack()
    atexit.register(cleanup_stack.close)
    return cleanup_stack


def create_process_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that lasts until process exit, for results that are read lazily."""
    return create_cleanup_stack().enter_context(scratch_folder(spark))
