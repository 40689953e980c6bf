"""Helpers for the few steps that run NumPy inside Spark tasks."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value() -> None:
    """Serialize this package's functions with each task so it does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def as_matrix(
    list_array: pa.Array, row_indices: np.ndarray, element_indices: np.ndarray
) -> np.ndarray:
    """Return the selected rows and elements of an array column as a NumPy matrix, with nulls as NaN."""
    values = list_array.values.to_numpy(zero_copy_only=False)
    return values[list_array.offsets.to_numpy()[row_indices, None] + element_indices]
