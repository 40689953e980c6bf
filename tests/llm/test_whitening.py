"""Test whitening against NumPy's eigensolver, including clustered and zero eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_and_check_passthrough,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_folder
from wavetally.llm import queries
from wavetally.llm.whitening import (
    centred_moments,
    exact_deviation,
    fit_whitening,
    identity_error,
    whiten,
)
from wavetally.llm.whitening.eigen import leading_eigenpairs, tridiagonalize

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_matrix_with_eigenvalues(eigenvalues, seed=0):
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2


def make_wilkinson_matrix(size):
    """Build a Wilkinson matrix, whose largest eigenvalues come in pairs that agree to 14 digits."""
    return (
        np.diag(np.abs(np.arange(size) - size // 2))
        + np.eye(size, k=1)
        + np.eye(size, k=-1)
    )


MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.linspace(1, 50, 64)),
    "repeated": make_matrix_with_eigenvalues([5.0] * 6 + [2.0] * 10 + [1.0] * 4),
    "nearly repeated": make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(30)),
    "all equal but for rounding": make_matrix_with_eigenvalues([3.0] * 40),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(16)),
    "rank two": make_matrix_with_eigenvalues([9.0, 4.0] + [0.0] * 18),
    "huge": make_matrix_with_eigenvalues([1e200, 3e199, 1e190]),
    "tiny": make_matrix_with_eigenvalues([1e-200, 3e-201, 1e-210]),
    "diagonal": np.diag([1.0, 3.0, 3.0, 0.0, 2.0]),
    "identity": np.eye(12),
    "zero": np.zeros((3, 3)),
    "one by one": np.array([[7.0]]),
    "two by two": np.array([[1.0, 1.0], [1.0, 1.0]]),
    "close pairs": make_wilkinson_matrix(21),
    "equal blocks": np.kron(np.eye(4), make_wilkinson_matrix(7)),
}


@pytest.mark.parametrize("name", MATRICES)
@pytest.mark.parametrize("count", [8, 100])
def test_eigenpairs_are_accurate_to_double_precision(name, count):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:count]).max()
        <= tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_shift():
    tridiagonal, _ = tridiagonalize(
        make_matrix_with_eigenvalues([0.1, 0.2, 0.2, 0.5, 0.9])
    )
    assert tridiagonal.count_below(np.array([0, 0.15, 0.3, 0.6, 1])).tolist() == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_covariance_is_numerically_stable_with_large_offset(spark):
    base_vectors = np.random.default_rng(1).integers(-50, 50, (500, 4)).astype(float)
    df = table(spark, enumerate((base_vectors + 1e12).tolist()), VECTORS_SCHEMA)
    moments = centred_moments(df, df.embedding)
    assert moments.n == 500
    assert moments.covariance == pytest.approx(
        np.cov(base_vectors.T, bias=True), abs=1e-9
    )


def test_whitening_report_matches_numpy(spark):
    embeddings_df = queries.read_table(spark, get_sample_folder(), "embeddings")
    matrix = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(embeddings_df, "vec_id", "embedding")
        ]
    )
    covariance = np.cov(matrix.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., ::-1][..., :8] for part in np.linalg.eigh(covariance)
    )
    expected = (matrix - matrix.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)

    report = (
        queries.build_whitening_report(embeddings_df)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = report.whitened.to_numpy().reshape(-1, 8)
    assert whitened * np.sign((whitened * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-9
    )
    assert report.explained[:8].tolist() == pytest.approx(
        eigenvalues / covariance.trace(), rel=1e-12
    )
    assert set(report.n) == {len(matrix)} and 0 < report.identity_error.max() < 1e-12


def test_invalid_vectors_are_excluded_from_fit_and_return_null(spark):
    valid = [[1.0, 5.0, 0.0], [-1.0, 5.0, 0.0], [0.0, 5.0, 2.0], [0.0, 5.0, -2.0]] * 2
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 50_000,
        [1.0, None, 1.0],
        [1.0, float("nan"), 1.0],
        [float("-inf"), 0.0, 0.0],
    ]
    df = with_conflicting_columns(
        table(spark, [(None, vector) for vector in valid + invalid], VECTORS_SCHEMA),
        "whitened",
        "vector",
    )
    model = fit_whitening(df)
    assert (model.n, model.explained.tolist()) == (8, pytest.approx([0.8, 0.2, 0]))

    sqrt2 = np.sqrt(2)
    expected = [[0, sqrt2, 0], [0, -sqrt2, 0], [sqrt2, 0, 0], [-sqrt2, 0, 0]] * 2
    whitened_df = whiten(df, model)
    assert [row["whitened"] for row in collect_and_check_passthrough(whitened_df)] == [
        *map(pytest.approx, expected),
        *[None] * len(invalid),
    ]
    assert identity_error(whitened_df) == 1
    assert "Exchange" not in get_physical_plan(whitened_df)


@pytest.mark.parametrize("n_rows", [0, 1, 7])
def test_zero_variance_vectors_whiten_to_zero(spark, n_rows):
    report_df = queries.build_whitening_report(
        table(spark, [(1, [0.1, 0.7])] * n_rows, VECTORS_SCHEMA)
    )
    assert (
        collect_sorted_rows(report_df, "component", "whitened", "explained")
        == [(1, 0, 0)] * n_rows + [(2, 0, 0)] * n_rows
    )


def compute_deviations(spark, vectors):
    df = with_conflicting_columns(
        table(spark, enumerate(vectors), "vec_id bigint, embedding array<bigint>"),
        "deviation",
    )
    return [
        row["deviation"] for row in collect_and_check_passthrough(exact_deviation(df))
    ]


def test_deviations_are_exact_beyond_double_precision(spark):
    valid = (
        np.random.default_rng(2).integers(-(10**7), 10**7, (40, 3)) + 10**15
    ).tolist()
    valid.append(valid[0])
    invalid = [None, [], [1], [1] * 500, [1, None, 1]]
    totals = list(map(sum, zip(*valid)))
    expected = [
        sum(
            (len(valid) * element - total) ** 2
            for element, total in zip(vector, totals)
        )
        for vector in valid
    ]
    assert any(float(deviation) != deviation for deviation in expected)
    assert compute_deviations(spark, valid + invalid) == expected + [None] * len(
        invalid
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[], None], [None, None]),
        ([[-(2**40)], [0], [2**40]], [None, 0, None]),
    ],
)
def test_deviation_is_null_on_invalid_vector_or_overflow(spark, vectors, expected):
    assert compute_deviations(spark, vectors) == expected


def test_exact_deviation_rejects_non_integer_vectors(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        exact_deviation(table(spark, [(1, [0.5])], VECTORS_SCHEMA))
