"""Apply Python functions to columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wavetally.analysis.workers import register_pickle_by_value

# Target size of the slice a task processes at once, in bytes for strings or elements for lists.
SLICE_SIZE = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches a session sends to Python, unless a limit is already configured.

    Both the JVM and Python hold several copies of each batch outside the Spark-managed heap. Call this at
    the job level; operators never change the session's limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(SLICE_SIZE))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices by size. A slice may exceed ``limit`` by less than its last item's size."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = find_run_starts(offsets // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(sizes)]))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_of(values: pa.Array) -> np.ndarray:
    """Return each value's size: bytes for strings, length for lists, or the sum of field sizes for structs."""
    if isinstance(values, pa.StructArray):
        return sum(map(sizes_of, values.flatten()))
    is_list = isinstance(values, pa.ListArray | pa.LargeListArray)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def build_list_array(
    values: np.ndarray, sizes: np.ndarray, is_null: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given sizes."""
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if is_null is None else pa.array(is_null)
    )


def iter_column_slices(values: pa.Array) -> Iterator[slice]:
    """Iterate over column slices of roughly ``SLICE_SIZE``, without splitting individual values."""
    return slice_by_size(sizes_of(values), SLICE_SIZE)


def map_batches(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a string or list column, one slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_column_slices(batch):
                yield func(batch[batch_slice])

    register_pickle_by_value()
    # Mark the UDF as nondeterministic so Spark does not inline it into every expression that uses its result.
    return F.arrow_udf(
        apply_to_slices, from_arrow_type(return_type)
    ).asNondeterministic()(column)


def map_values(
    column: Column, func: Callable[[Any], Any], return_type: pa.DataType
) -> Column:
    """Apply a scalar function to each value in a column using ``map_batches``."""
    return map_batches(
        column,
        lambda batch: pa.array(map(func, batch.to_pylist()), return_type),
        return_type,
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches, producing any number of rows with the given ``schema``."""
    register_pickle_by_value()
    return df.mapInArrow(func, from_arrow_schema(schema))
