"""Replay stored tables through a streaming job to backfill its output or simulate fieldwork."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wavetally.frames import with_columns
from wavetally.session import backfill_session, run_concurrently
from wavetally.sources.files import FileSystem
from wavetally.sources.scratch import scratch_folder
from wavetally.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    build_file_reader,
    read_inbox,
    start,
)

DEFAULT_NUM_CHUNKS = 3

_GLOB_METACHARACTERS = re.compile(r"[\\{}[\]*?,]")

# Builds a stream writer from input streams keyed by table name.
Job = Callable[[Mapping[str, DataFrame]], DataStreamWriter]


class ReplaySource(NamedTuple):
    """All ``rows`` of the Parquet table at ``location``."""

    rows: DataFrame
    location: str


def replay(
    tables: Mapping[str, ReplaySource],
    chunk_key: str,
    job: Job,
    num_chunks: int = DEFAULT_NUM_CHUNKS,
) -> None:
    """Run ``job`` on streams that deliver every row of ``tables``, unchanged, in ``num_chunks`` chunks.

    The job stops after each chunk and resumes from its checkpoint, as it would under a scheduler.
    Tables with at least one file per chunk are streamed in place, and an interrupted replay
    resumes when rerun. A stream cannot split a file, so other tables are first copied into
    chunks, where rows with the same value in the ``chunk_key`` column arrive together.
    """
    patterns = {
        name: _build_cumulative_globs(table, num_chunks)
        for name, table in tables.items()
    }
    if not all(patterns.values()):
        _replay_from_copies(
            {name: table.rows for name, table in tables.items()},
            chunk_key,
            job,
            num_chunks,
        )
        return
    backfill_spark = backfill_session(next(iter(tables.values())).rows.sparkSession)
    for chunk_index in range(num_chunks):
        streams = {
            name: _read_stream_in_place(
                backfill_spark, table, patterns[name][chunk_index]
            )
            for name, table in tables.items()
        }
        start(job(streams)).awaitTermination()


def _build_cumulative_globs(table: ReplaySource, count: int) -> list[str]:
    """Return ``count`` short globs matching progressively more of a table's files, the last matching all.

    Return an empty list if no such globs exist.
    """
    folder = urlparse(
        FileSystem(table.rows.sparkSession, table.location).absolute(table.location)
    ).path
    paths = [unquote(urlparse(file).path) for file in table.rows.inputFiles()]
    if len({path.count("/") for path in paths}) != 1 or not all(
        path.startswith(f"{folder}/") for path in paths
    ):
        return []
    folder_glob = table.location + "/*" * (paths[0].count("/") - folder.count("/") - 1)
    file_names = {path.rpartition("/")[2] for path in paths}
    for prefix_length in range(max(map(len, file_names)) + 1):
        prefix_globs = sorted(
            {
                _GLOB_METACHARACTERS.sub(r"\\\g<0>", name[:prefix_length]) + "*"
                for name in file_names
            }
        )
        if len(prefix_globs) >= count:
            glob_groups = (
                ",".join(prefix_globs[: len(prefix_globs) * chunk // count])
                for chunk in range(1, count + 1)
            )
            return [f"{folder_glob}/{{{group}}}" for group in glob_groups]
    return []


def _read_stream_in_place(
    spark: SparkSession, table: ReplaySource, pattern: str
) -> DataFrame:
    # Passing the pattern as ``pathGlobFilter`` would also drop files from an interrupted batch when it is retried.
    reader = build_file_reader(spark, table.rows.schema, MAX_BYTES_PER_BATCH)
    return reader.option("basePath", table.location).parquet(pattern)


def _replay_from_copies(
    tables: Mapping[str, DataFrame], chunk_key: str, job: Job, num_chunks: int
) -> None:
    spark = next(iter(tables.values())).sparkSession
    with scratch_folder(spark) as scratch:
        fs = FileSystem(spark, scratch)

        def stage_table(name: str, table: DataFrame) -> None:
            chunked = with_columns(
                table, instalment=f"pmod(xxhash64({chunk_key}), {num_chunks})"
            )
            chunked.write.partitionBy("instalment").parquet(f"{scratch}/waiting/{name}")
            if not any(
                "=" in entry for entry in fs.names_in(f"{scratch}/waiting/{name}")
            ):
                # Produce one batch even for an empty table, so that the job writes its empty output tables.
                table.write.parquet(f"{scratch}/waiting/{name}/instalment=0")

        inbox = f"{scratch}/inbox"
        backfill_spark = backfill_session(spark)
        streams = {
            name: read_inbox(backfill_spark, f"{inbox}/{name}", table.schema)
            for name, table in tables.items()
        }
        staging_tasks = [partial(stage_table, *entry) for entry in tables.items()]
        writer, *_ = run_concurrently(spark, [lambda: job(streams), *staging_tasks])
        for chunk_index in range(num_chunks):
            for name in tables:
                staged_path = f"{scratch}/waiting/{name}/instalment={chunk_index}"
                if fs.exists(staged_path):
                    fs.move(staged_path, f"{inbox}/{name}/{chunk_index}")
            start(writer).awaitTermination()
