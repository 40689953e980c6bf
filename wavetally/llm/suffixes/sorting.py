"""Compute dense ranks over a few integer columns within a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np

_KEY_BITS = 64


def dense_rank_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of non-negative integers. Returns each distinct row's first index and every row's dense rank.

    Sorting keys with the row index packed in is several times faster than an argsort. Each row is therefore
    treated as one long integer and LSD radix sorted, with digits as wide as the bits left over by the index.
    """
    n_rows = len(columns[0])
    index_bits = n_rows.bit_length()
    indices = np.arange(n_rows, dtype=np.uint32)
    reversed_columns = columns[::-1]
    bit_offsets = list(
        accumulate(
            (int(column.max(initial=1)).bit_length() for column in reversed_columns),
            initial=0,
        )
    )
    digit_starts = range(0, bit_offsets[-1], _KEY_BITS - index_bits)

    order = None
    for start_bit in digit_starts:
        keys = _extract_sort_key(reversed_columns, bit_offsets, start_bit)
        keys = keys if order is None else keys.take(order)
        keys <<= index_bits
        keys |= indices
        keys.sort()
        permutation = keys.view(np.int64) & ((1 << index_bits) - 1)
        order = permutation if order is None else order.take(permutation)

    keys >>= index_bits
    is_run_start = indices == 0
    for sorted_values in (
        [keys] if len(digit_starts) == 1 else (column.take(order) for column in columns)
    ):
        is_run_start[1:] |= sorted_values[1:] != sorted_values[:-1]
    ranks = np.empty(n_rows, np.int32)
    ranks[order] = is_run_start.cumsum(dtype=np.int32) - 1
    return order.compress(is_run_start), ranks


def _extract_sort_key(
    columns: Sequence[np.ndarray], bit_offsets: Sequence[int], start_bit: int
) -> np.ndarray:
    """Return a new array of each row's 64 bits from ``start_bit``, with ``columns`` packed at ``bit_offsets``."""

    def align_column(column: np.ndarray, low: int) -> np.ndarray:
        shift = np.left_shift if low >= start_bit else np.right_shift
        return shift(column, abs(low - start_bit), dtype=np.uint64, casting="unsafe")

    bit_ranges = zip(columns, pairwise(bit_offsets))
    parts = (
        align_column(column, low)
        for column, (low, high) in bit_ranges
        if low < start_bit + _KEY_BITS and high > start_bit
    )
    return reduce(np.bitwise_or, parts)
