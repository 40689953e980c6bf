"""Fit a PCA whitening transform on a vector column and apply it to any DataFrame."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.errors import ValidationError
from wavetally.functions.sql import quoted
from wavetally.llm.batches import build_list_array, map_batches
from wavetally.llm.whitening.covariance import centred_moments, select_valid_vectors
from wavetally.llm.whitening.eigen import EPSILON, leading_eigenpairs


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` vectors. Its size depends on the dimensionality, not on ``n``.

    ``components`` has one unit column per entry of ``variances``, which is in descending order.
    ``total_variance`` is the variance summed over all input dimensions.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.total_variance or 1.0)

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix for centred vectors. Zero-variance components cannot be scaled and map to 0."""
        return self.components / np.where(
            self.variances > 0, np.sqrt(self.variances), np.inf
        )


def fit_whitening(
    df: DataFrame, n_components: int = 8, column: str = "embedding"
) -> Whitening:
    """Fit the leading principal components of the valid vectors in ``column``. Duplicate rows each count.

    Vectors are skipped if they are null, contain null or non-finite values, or differ from the most common
    length. The number of components is capped at the dimensionality and is 0 for empty input. Components with
    equal variance may be any orthonormal basis of their subspace. Variances within rounding error of 0 are set to 0.
    """
    if n_components < 1:
        raise ValueError("A whitening needs at least one component")
    moments = centred_moments(df, F.col(quoted(column)))
    if not np.isfinite(moments.covariance).all():
        raise ValidationError(f"The entries of {column} are too large to be squared")
    variances, components = leading_eigenpairs(moments.covariance, n_components)
    total_variance = float(moments.covariance.trace())
    tolerance = 4 * EPSILON * len(moments.mean) * abs(total_variance) + float(
        np.sum((EPSILON * moments.mean) ** 2)
    )
    return Whitening(
        moments.n,
        moments.mean,
        components,
        np.where(variances > tolerance, variances, 0.0),
        total_variance,
    )


def _project(vectors: pa.Array, shared: Broadcast) -> pa.Array:
    mean, matrix = shared.value
    valid_indices, valid_vectors = select_valid_vectors(vectors, len(mean))
    sizes = np.zeros(len(vectors), np.int64)
    sizes[valid_indices] = matrix.shape[1]
    return build_list_array(
        ((valid_vectors - mean) @ matrix).ravel(), sizes, is_null=sizes == 0
    )


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Apply ``model`` and add or replace the ``whitened`` array column, without a shuffle.

    The result is null for vectors that ``fit_whitening`` would skip. Empty input returns empty output.
    """
    if not model.n:
        return df.withColumn("whitened", F.lit(None).cast("array<double>"))
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.mean, model.matrix)
    )
    vectors = F.col(quoted(column)).cast("array<double>")
    return df.withColumn(
        "whitened",
        map_batches(
            vectors, partial(_project, shared=broadcast_params), pa.list_(pa.float64())
        ),
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, or 0 with no vectors.

    On the training data this measures numerical error. On new data it measures drift.
    """
    covariance = centred_moments(df, F.col(quoted(column))).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
