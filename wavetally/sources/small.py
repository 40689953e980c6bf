"""Helpers for small tables. All data is size-checked here before being collected or broadcast."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavetally.errors import TooLargeError
from wavetally.session import shuffle_cleanup_session, small_table_session
from wavetally.sources.scratch import pin

MAX_SMALL_ROWS = 100_000


def has_at_most_rows(frame: DataFrame, max_rows: int) -> bool:
    """Return whether a DataFrame has at most ``max_rows`` rows, without reading columns or running a full count."""
    return frame.select().offset(max_rows).isEmpty()


def collect_as_arrow(
    frame: DataFrame, what: str, max_rows: int = MAX_SMALL_ROWS
) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising instead of truncating if it exceeds ``max_rows``.

    Intended for tables that scale with the questionnaire, not with the number of answers.
    """
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"Expected at most {max_rows:,} rows of {what}")
    return table


def fetch_rows(
    frame: DataFrame, what: str, max_rows: int = MAX_SMALL_ROWS
) -> list[dict[str, Any]]:
    """Like ``collect_as_arrow``, but return one dict per row."""
    return collect_as_arrow(frame, what, max_rows).to_pylist()


def materialize_small(frame: DataFrame, what: str) -> DataFrame:
    """Materialize a small DataFrame and check its size so that it is safe to broadcast."""
    return frame.sparkSession.createDataFrame(
        collect_as_arrow(frame, what), frame.schema
    )


def in_session(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session in the same application, so it is planned with that session's config."""
    return (
        frame
        if frame.sparkSession is spark
        else create_small_dataframe(spark, [], frame.schema).union(frame)
    )


def with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Bind a DataFrame to a session that frees shuffle files as soon as an action finishes."""
    return in_session(frame, shuffle_cleanup_session(frame.sparkSession))


def checkpoint_and_free_shuffle(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and immediately free the shuffle files used to compute it."""
    return in_session(pin(with_shuffle_cleanup(frame)), frame.sparkSession)


def checkpoint_summary(frame: DataFrame) -> DataFrame:
    """Checkpoint an aggregate and bind it to the small-table session if it is within ``MAX_SMALL_ROWS``."""
    checkpointed_df = pin(frame)
    if has_at_most_rows(checkpointed_df, MAX_SMALL_ROWS):
        return in_session(checkpointed_df, small_table_session(frame.sparkSession))
    return checkpointed_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame as a local relation in the query plan, so using it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
