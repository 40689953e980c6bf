"""Check that dense ranks computed by radix sort match tuple sort order."""

from __future__ import annotations

import numpy as np
import pytest

from wavetally.llm.suffixes.sorting import dense_rank_rows


def generate_near_identical_values(rng, n_bits, n_rows):
    """Generate low-cardinality values, many differing by one bit, so that dropping any bit causes a collision."""
    base = int(rng.integers(2**n_bits, dtype=np.uint64))
    values = [0, 2**n_bits - 1, base, *(base ^ 1 << bit for bit in range(n_bits))]
    return rng.choice(np.array(values, np.uint64 if n_bits > 31 else np.int32), n_rows)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 255, 256, 20_000])
@pytest.mark.parametrize(
    "widths", [(0,), (64,), (0, 5), (21, 21), (31, 31), (33, 39), (64, 64), (3, 64, 17)]
)
def test_dense_ranks_match_tuple_sort_order(n_rows, widths):
    rng = np.random.default_rng(n_rows)
    columns = [generate_near_identical_values(rng, n_bits, n_rows) for n_bits in widths]
    rows = list(zip(*(column.tolist() for column in columns)))
    first_index_by_row = {row: i for i, row in reversed(list(enumerate(rows)))}
    rank_by_row = {row: rank for rank, row in enumerate(sorted(first_index_by_row))}

    first_indices, ranks = dense_rank_rows(*columns)
    assert first_indices.tolist() == [first_index_by_row[row] for row in rank_by_row]
    assert ranks.tolist() == [rank_by_row[row] for row in rows]
    assert list(zip(*(column.tolist() for column in columns))) == rows
