"""Spark session helpers and the configuration these jobs depend on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# These settings do not affect results, but the jobs are several times slower without them.
JOB_DEFAULTS = {
    # A projection of about 35 questions exceeds the JVM's JIT compilation limit of 8,000 bytes per method.
    # With this setting, Spark splits the generated code into small methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Microdata has four output partitions per wave, so a task can write to all of them without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streaming state grows with the number of answers. Keep it on disk and checkpoint only each batch's changes.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

# Keep Arrow batches small: every row sent to a stateful Python function, however short, carries its key's full state.
KEYED_STATE_DEFAULTS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}

# For a few hundred rows, code generation and adaptive re-planning take far longer than the query itself.
_SMALL_TABLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.leafNodeDefaultParallelism": "1",
}

# An uploaded line takes about 4 bytes in Parquet but over 100 in a sort, so limit each task to roughly a million.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "128k",
}

# By default, shuffle files stay on executor disks until garbage collection runs on the driver.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A task that writes many buckets sorts all its rows first, and spills most of them to disk.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# A restarted stream replays the changelog since the last snapshot, which for large batches is its entire history.
_BACKFILL_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "false"
}


def session_builder(app_name: str = "wavetally") -> SparkSession.Builder:
    """Return a builder with the project defaults; master, memory and partitions come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Coded answers compress to a few bytes per row, so even a small file is worth splitting.
        .config("spark.sql.files.openCostInBytes", "512k")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def apply_job_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = JOB_DEFAULTS
) -> None:
    """Apply ``defaults`` to the session without overriding existing settings."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def small_table_session(spark: SparkSession) -> SparkSession:
    """Return a session derived from ``spark`` and tuned for tables of a few hundred rows."""
    return _derived_session(
        spark, frozenset({**spark.conf.getAll, **_SMALL_TABLE_SETTINGS}.items())
    )


def small_split_session(spark: SparkSession) -> SparkSession:
    """Return a derived session whose tables are scanned in small splits, regardless of which session plans the job."""
    return _derived_session(
        spark, frozenset({**spark.conf.getAll, **_SMALL_SPLIT_SETTINGS}.items())
    )


def shuffle_cleanup_session(
    spark: SparkSession, *, merge_partitions: bool = True
) -> SparkSession:
    """Return a derived session for queries that run only once. Shuffle files are deleted as each query finishes.

    If ``merge_partitions`` is false, shuffle partitions are never coalesced, however small they are.
    """
    settings = {
        **spark.conf.getAll,
        **_SHUFFLE_CLEANUP_SETTINGS,
        **({} if merge_partitions else _NO_COALESCE_SETTINGS),
    }
    return _derived_session(spark, frozenset(settings.items()))


def backfill_session(spark: SparkSession) -> SparkSession:
    """Create a session for streams with a few large batches. Each batch checkpoints its new state store files."""
    return isolated_session(spark, {**spark.conf.getAll, **_BACKFILL_SETTINGS}.items())


def bucket_join_session(spark: SparkSession) -> SparkSession:
    """Return a derived session that joins co-bucketed tables without a shuffle, even with additional join keys.

    The setting is confined to this session because it could make other joins use far too coarse a partitioning.
    """
    settings = {
        **spark.conf.getAll,
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    return _derived_session(spark, frozenset(settings.items()))


@lru_cache(maxsize=16)
def _derived_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    return isolated_session(spark, settings)


def isolated_session(
    spark: SparkSession, settings: Iterable[tuple[str, str]] = ()
) -> SparkSession:
    """Create a session with its own temporary views. ``settings`` defaults to the configuration of ``spark``."""
    new_session = spark.newSession()
    for key, value in settings or spark.conf.getAll.items():
        if new_session.conf.get(key, None) != value:
            # Static settings cannot be changed per session, but are already shared across the application.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
