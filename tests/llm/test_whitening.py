"""Tests for whitening and eigenvector refinement against a float64 reference on synthetic data."""

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from triplemill.llm import eigen_refinement
from triplemill.llm.eigen_refinement import refined_eigensystem
from triplemill.llm.whitening import fit_whitening, whiten_embeddings, whitening_report

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "spread": np.linspace(9, 1, 40),
    "graded": 10.0 ** -np.arange(13),
    "closer than single precision": np.array(
        [2 + 2e-9, 2 + 1e-9, 2, 1 + 1e-10, 1, 0.5]
    ),
    "one cluster": 1 + 1e-8 * np.linspace(1, 0, 30),
    "nested clusters": 1 + np.array([1e-4 + 1e-11, 1e-4, 1e-8, 1e-11, 0]),
    "repeated": np.array([3.0, 3, 3, 1, 1, 0, 0, 0]),
    "wide": np.linspace(1, 0, 300) ** 4,
    "huge": np.array([3e120, 1e120]),
    "single": np.array([4.0]),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_float64_precision_from_float32(name, monkeypatch):
    solver_dtypes, eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg, "eigh", lambda a: solver_dtypes.append(a.dtype) or eigh(a)
    )
    expected = SPECTRA[name]
    matrix = make_matrix_with_spectrum(expected)[0]
    eigenvalues, eigenvectors, errors = refined_eigensystem(matrix)
    assert set(solver_dtypes) == {np.dtype(np.float32)} and len(errors) <= 5
    assert np.abs(eigenvalues - expected).max() < 1e-13 * expected[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * expected[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(expected))).max() < 1e-13


def test_refinement_resolves_clusters_indistinguishable_in_float32():
    matrix, expected = make_matrix_with_spectrum(
        SPECTRA["closer than single precision"]
    )
    approximate = eigen_refinement._approximate_eigenvectors(matrix)[:, ::-1]
    assert np.abs((approximate * expected).sum(axis=0)).min() < 0.99
    assert (
        np.abs((refined_eigensystem(matrix).vectors * expected).sum(axis=0)).min()
        > 1 - 1e-9
    )


def test_whitening_with_large_offset_matches_reference(corpus, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = np.random.default_rng(2)
    distinct_points = np.floor(rng.normal(size=(300, 9)) @ rng.normal(0, 20, (9, 9)))
    points = np.vstack([distinct_points, distinct_points[[0] * 150]])
    report_df = whitening_report(
        corpus(list(enumerate((points + 1e9).tolist())), EMBEDDINGS_SCHEMA), 4
    )

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    eigenvalues, eigenvectors = eigenvalues[::-1], eigenvectors[:, ::-1]
    eigenvectors *= np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(9)])
    whitened = (
        (points - distinct_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )
    deviations = ((300 * points - distinct_points.sum(axis=0)) ** 2).sum(axis=1)
    expected = [
        (
            i,
            k + 1,
            300,
            int(deviations[i]),
            float(whitened[i, k]),
            float(eigenvalues[k] / eigenvalues.sum()),
        )
        for i in range(len(points))
        for k in range(4)
    ]
    assert_rows_equal(report_df.drop("identity_error"), expected)
    ((error,),) = collect_rows(report_df.select("identity_error").distinct())
    assert error < 1e-12


def test_invalid_vectors_become_null_and_zero_variance_components_are_dropped(corpus):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [np.nan, 0.0],
        [0.0, np.inf],
        [-np.inf, 1.0],
    ]
    valid_rows = [(None, [-2.0, 5.0]), (1, [2.0, 5.0]), (1, [2.0, 5.0])]
    df = corpus(
        [*valid_rows, *((9, vector) for vector in invalid_vectors)], EMBEDDINGS_SCHEMA
    )
    model = fit_whitening(df)
    assert (model.n, model.variances.tolist(), model.explained.tolist()) == (
        2,
        [4.0],
        [1.0],
    )
    result_df = whiten_embeddings(df, model)
    assert result_df.columns == df.columns
    expected = [
        (None, 1, -1.0),
        (1, 1, 1.0),
        (1, 1, 1.0),
        *[(9, None, None)] * len(invalid_vectors),
    ]
    assert_rows_equal(
        result_df.selectExpr("vec_id", "array_size(embedding)", "embedding[0]"),
        expected,
    )


def test_whitening_handles_equal_variances(corpus):
    unit_vectors = np.vstack([np.eye(5), -np.eye(5)]).tolist()
    model = fit_whitening(corpus(list(enumerate(unit_vectors)), EMBEDDINGS_SCHEMA))
    assert model.variances == pytest.approx([0.2] * 5) and model.identity_error < 1e-14


@pytest.mark.parametrize(
    "vectors", [[], [None], [[3.0, 4.0]] * 2], ids=["empty", "null", "one"]
)
def test_zero_variance_produces_no_components(corpus, vectors):
    assert_rows_equal(
        whitening_report(corpus(list(enumerate(vectors)), EMBEDDINGS_SCHEMA), 16), []
    )


def test_deviation_is_null_on_long_overflow(corpus):
    report_df = whitening_report(
        corpus([(1, [0.0]), (2, [1e12])], EMBEDDINGS_SCHEMA), 1
    )
    assert_rows_equal(
        report_df.select("deviation", "whitened"), [(None, -1.0), (None, 1.0)]
    )
