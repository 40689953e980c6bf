"""Compute the mean and covariance of a vector column, shuffling only partial sums."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.frames import aliased_columns
from wavetally.llm.batches import (
    build_list_array,
    map_rows,
    sizes_of,
    iter_column_slices,
)
from wavetally.sources.small import collect_as_arrow

_SUMS_SCHEMA = pa.schema(
    {"length": pa.int64(), "n": pa.int64(), "totals": pa.list_(pa.float64())}
)
_PRODUCTS_SCHEMA = pa.schema({"row": pa.int32(), "products": pa.list_(pa.float64())})


@dataclass(frozen=True)
class Moments:
    """The ``mean`` and population ``covariance`` (divisor ``n``) of ``n`` vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


def is_sound(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def select_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and a matrix of the finite vectors of the given ``length``, which must be nonzero."""
    indices = np.flatnonzero(sizes_of(vectors) == length)
    matrix = (
        vectors.take(indices)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, length)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def _iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch[0][row_slice]
        for batch in batches
        for row_slice in iter_column_slices(batch[0])
    )


def _sum_by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, dict] = {}
    for vectors in _iter_slices(batches):
        for length in set(sizes_of(vectors).tolist()) - {0}:
            _, matrix = select_valid_vectors(vectors, length)
            acc = sums.setdefault(
                length, {"length": length, "n": 0, "totals": np.zeros(length)}
            )
            acc["n"] += len(matrix)
            acc["totals"] += matrix.sum(axis=0)
    yield pa.RecordBatch.from_pylist(
        [row for row in sums.values() if row["n"]], _SUMS_SCHEMA
    )


def _sum_products(
    batches: Iterable[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's centred Gram matrix. A column of ones supplies the sums and count."""
    gram_size = len(centre) + 1
    gram = np.zeros((gram_size, gram_size))
    for vectors in _iter_slices(batches):
        _, matrix = select_valid_vectors(vectors, len(centre))
        centred = np.column_stack([matrix - centre, np.ones(len(matrix))])
        gram += centred.T @ centred
    if gram[-1, -1]:
        rows = build_list_array(
            gram[np.triu_indices(gram_size)], np.arange(gram_size, 0, -1)
        )
        yield pa.record_batch(
            [np.arange(gram_size, dtype=np.int32), rows], schema=_PRODUCTS_SCHEMA
        )


def _estimate_mean(vectors: DataFrame) -> np.ndarray | None:
    """Return the mean of the valid vectors of the most common length. Ties go to the greater length."""
    partial_sums = map_rows(vectors, _sum_by_length, _SUMS_SCHEMA).selectExpr(
        "length", "n", "posexplode(totals) AS (place, total)"
    )
    dimension_means = partial_sums.groupBy("length", "place").agg(
        *aliased_columns(n="sum(n)", mean="sum(total) / sum(n)")
    )
    means = dimension_means.groupBy("n", "length").agg(
        *aliased_columns(mean="sort_array(collect_list(struct(place, mean))).mean")
    )
    top_row = means.orderBy(F.desc("n"), F.desc("length")).first()
    return np.array(top_row["mean"]) if top_row else None


def centred_moments(df: DataFrame, vector: Column) -> Moments:
    """Compute the moments of the valid vectors of the most common length, or empty moments if there are none.

    The first pass estimates the mean. The second centres the vectors before multiplying them, which avoids
    catastrophic cancellation from a large common offset, and corrects rounding error in the mean. Each task
    emits one triangular matrix of partial sums. Spark adds them element-wise, and only the total is collected.
    """
    vectors = df.select(vector.cast("array<double>").alias("vector"))
    centre = _estimate_mean(vectors)
    if centre is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))

    gram_size = len(centre) + 1
    partial_sums = map_rows(
        vectors, partial(_sum_products, centre=centre), _PRODUCTS_SCHEMA
    )
    cells = partial_sums.selectExpr(
        "row", "posexplode(products) AS (offset, product)"
    ).groupBy("row", "offset")
    totals = collect_as_arrow(
        cells.sum("product"), "covariances", max_rows=gram_size * (gram_size + 1) // 2
    )
    row, offset, total = (column.to_numpy() for column in totals.columns)
    gram = np.zeros((gram_size, gram_size))
    gram[row, row + offset] = gram[row + offset, row] = total
    n = gram[-1, -1]
    mean_correction = gram[-1, :-1] / gram[-1, -1]
    return Moments(
        int(n),
        centre + mean_correction,
        gram[:-1, :-1] / n - np.outer(mean_correction, mean_correction),
    )
