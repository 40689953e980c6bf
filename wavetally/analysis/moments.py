"""Aggregate cross-product matrices over forms for correlation, factor and regression analysis.

A block is a small subset of one questionnaire's ``answers`` array, such as the items of a topic.
Each task reduces its partition to a small square matrix per block. Spark sums the matrices
element-wise, and one task per block finalises the analysis. The forms are therefore read once and
never shuffled, and no group is larger than the square of a block's width.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavetally.analysis.workers import as_matrix, register_pickle_by_value
from wavetally.frames import aliased_columns

# Non-integer sums accumulate rounding error. Scatter below this fraction of the raw squares counts as 0.
_NUMERIC_TOLERANCE = 1e-11

Rows = list[dict[str, Any]]


@dataclass(frozen=True)
class Block:
    """A set of indices (``places``) into the answers of the forms with this ``first_slot``."""

    first_slot: int
    places: Sequence[int]


AnyBlock = TypeVar("AnyBlock", bound=Block)


def analyse_blocks(
    forms: DataFrame,
    blocks: Sequence[AnyBlock],
    compute_matrix: Callable[[AnyBlock, np.ndarray], tuple[str, np.ndarray]],
    finalise: Callable[[AnyBlock, Mapping[str, np.ndarray]], Rows],
    schema: str,
) -> DataFrame:
    """Sum each block's matrices over all forms and convert them to result rows with ``finalise``.

    ``compute_matrix`` takes a block's answers for a batch of forms, with NaN for missing values,
    and returns a label and a square matrix. Matrices are summed by label. A block with no forms
    produces no rows.
    """
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, str], np.ndarray] = {}
        for batch in batches:
            first_slots = batch["first_slot"].to_numpy()
            for block_id, block in enumerate(blocks):
                row_indices = np.flatnonzero(first_slots == block.first_slot)
                if len(row_indices):
                    answers = as_matrix(
                        batch["answers"], row_indices, np.array(block.places)
                    )
                    label, matrix = compute_matrix(block, answers)
                    sums[block_id, label] = sums.get((block_id, label), 0) + matrix
        for (block_id, label), matrix in sums.items():
            yield pa.record_batch(
                {"block": [block_id], "label": [label], "cells": [matrix.ravel()]}
            )

    def finalise_block(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        labels = np.array(cells["label"].to_pylist())
        totals = cells["total"].to_numpy()
        flattened = {str(label): totals[labels == label] for label in np.unique(labels)}
        matrices = {
            label: sums.reshape(math.isqrt(len(sums)), -1)
            for label, sums in flattened.items()
        }
        rows = finalise(blocks[cells["block"][0].as_py()], matrices)
        return pa.Table.from_pylist(rows, result_schema)

    register_pickle_by_value()
    return (
        forms.select("first_slot", "answers")
        .mapInArrow(
            aggregate_partition, "block bigint, label string, cells array<double>"
        )
        .selectExpr("block", "label", "posexplode(cells) AS (cell, total)")
        .groupBy("block", "label", "cell")
        .agg(*aliased_columns(total="sum(total)"))
        .groupBy("block")
        .applyInArrow(finalise_block, schema)
    )


class Moments:
    """The first two moments of a block's complete forms, in exact rational arithmetic.

    ``present`` lists the block's columns with at least one answer, and a form is complete if it has
    them all. Answer codes are integers, so ties and zero variances are detected exactly.
    """

    def __init__(self, present: Sequence[int], products: np.ndarray) -> None:
        self.present = list(present)
        self.n = int(products[0, 0])
        if not np.isfinite(products).all():
            products = np.zeros_like(products)
        exact = np.vectorize(Fraction, otypes=[object])(products)
        self.means = products[0, 1:] / max(self.n, 1)
        # The covariance matrix times n squared, and the rounding error tolerance for each entry.
        self.scatter = exact[1:, 1:] * self.n - np.outer(exact[0, 1:], exact[0, 1:])
        self._noise = (
            abs(products[1:, 1:])
            * self.n
            * (0 if (products % 1 == 0).all() else _NUMERIC_TOLERANCE)
        )

    @property
    def spreads(self) -> np.ndarray:
        """Each column's variance times n squared; exactly 0 for constant columns."""
        diagonal = self.scatter.diagonal()
        return np.where(diagonal > self._noise.diagonal(), diagonal, 0)

    def spread_of_sum(self, weights: np.ndarray) -> Fraction:
        """Return n squared times the variance of a weighted column sum; exactly 0 if it is constant."""
        scaled_variance = weights @ self.scatter @ weights
        return (
            scaled_variance
            if scaled_variance > abs(weights) @ self._noise @ abs(weights)
            else Fraction(0)
        )

    def rest_correlations(self, signs: Sequence[int]) -> dict[int, float | None]:
        """Return each column's correlation with the sum of the others; ``None`` if either is constant.

        Use a sign of -1 to reverse-score a column and 0 to exclude it.
        """
        weights = np.array(signs, dtype=object)
        item_total_cov = weights * (self.scatter @ weights)
        total_var = item_total_cov.sum()
        tolerance = abs(weights) @ self._noise @ abs(weights)
        correlations = {}
        for i, item_var in enumerate(self.spreads):
            if signs[i]:
                cov = item_total_cov[i] - item_var
                rest_var = total_var - 2 * cov - item_var
                magnitude = (
                    math.sqrt(cov * cov / (item_var * rest_var))
                    if item_var and rest_var > tolerance
                    else None
                )
                correlations[i] = magnitude and math.copysign(magnitude, cov)
        return correlations


def analyse_complete_forms(
    forms: DataFrame,
    blocks: Sequence[AnyBlock],
    finalise: Callable[[AnyBlock, Moments], Rows],
    schema: str,
) -> DataFrame:
    """Compute each block's ``Moments`` and convert them to result rows with ``finalise``.

    This takes a single pass, although the set of non-empty columns is only known at the end. Each
    batch is labelled with its own non-empty columns and aggregates the forms complete in those. A
    batch missing a column that other batches have contains no complete forms and is discarded later.
    """

    def compute_cross_products(
        block: AnyBlock, answers: np.ndarray
    ) -> tuple[str, np.ndarray]:
        missing = np.isnan(answers)
        observed_cols = np.flatnonzero(~missing.all(axis=0))
        complete_cases = answers[~missing[:, observed_cols].any(axis=1)][
            :, observed_cols
        ]
        design_matrix = np.column_stack([np.ones(len(complete_cases)), complete_cases])
        return " ".join(map(str, observed_cols)), design_matrix.T @ design_matrix

    def finalise_moments(block: AnyBlock, matrices: Mapping[str, np.ndarray]) -> Rows:
        present = sorted(
            {int(column) for label in matrices for column in label.split()}
        )
        zero_matrix = np.zeros((len(present) + 1,) * 2)
        return finalise(
            block,
            Moments(present, matrices.get(" ".join(map(str, present)), zero_matrix)),
        )

    return analyse_blocks(
        forms, blocks, compute_cross_products, finalise_moments, schema
    )
