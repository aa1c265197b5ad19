"""Tests for embedding whitening and the underlying eigendecomposition."""

import numpy as np
import pytest

from keyloom.llm import eigen, queries, whitening
from keyloom.sources.tables import read_table
from tests.helpers import to_multiset, rows
from tests.llm.samples import collect_by_id

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "closer_than_single_precision": np.concatenate(
        [1 + 1e-9 * np.arange(20), 3 + 1e-8 * np.arange(20)]
    ),
    "clusters_within_clusters": 1
    + np.add.outer(1e-6 * np.arange(4), 1e-12 * np.arange(5)).ravel(),
    "graded": 10.0 ** -np.arange(0, 14, 0.5),
    "repeated": np.repeat([0.0, 1.0, 5.0], 6),
    "all_equal": np.full(7, 0.1),
    "beyond_single_range": 1e100 * np.arange(1, 9),
    "single": np.array([2.0]),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def whiten_with_numpy(vectors, n_components):
    unique_vectors = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(n_components)]
    )
    return (vectors - unique_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)


def collect_matrix(df):
    embeddings = collect_by_id(df, "embedding", key="vec_id")
    return np.array([embeddings[vec_id] for vec_id in sorted(embeddings)])


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenpairs_reach_double_precision(spectrum):
    matrix, _ = make_matrix_with_spectrum(expected := SPECTRA[spectrum])
    eigenvalues, eigenvectors = eigen.compute_refined_eigenpairs(matrix)
    tolerance = 2e-14 * expected.max()
    assert np.abs(eigenvalues - np.sort(expected)[::-1]).max() < tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 2e-14


@pytest.mark.parametrize("size", [2, 3, 7, 49])
def test_scaled_identity_yields_standard_basis_eigenvectors(size):
    eigenvalues, eigenvectors = eigen.compute_refined_eigenpairs(0.1 * np.eye(size))
    assert np.allclose(eigenvalues, 0.1) and np.array_equal(eigenvectors, np.eye(size))


def test_iterative_refinement_improves_single_precision_eigenvectors():
    matrix, expected_eigenvectors = make_matrix_with_spectrum(SPECTRA["apart"])
    eigenvectors, clusters = eigen.approximate_eigenvectors(matrix)
    errors = []
    for _ in range(3):
        errors.append(
            np.abs(np.abs(eigenvectors) - np.abs(expected_eigenvectors)).max()
        )
        eigenvectors += eigen.compute_correction(matrix, eigenvectors, clusters)
    assert errors[0] > 1e-9 and errors[2] < 1e-13


def test_eigh_runs_in_single_precision_on_full_matrix_and_each_cluster(monkeypatch):
    calls, original_eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg,
        "eigh",
        lambda matrix: calls.append((matrix.dtype, len(matrix)))
        or original_eigh(matrix),
    )
    matrix, expected_eigenvectors = make_matrix_with_spectrum(
        SPECTRA["closer_than_single_precision"]
    )
    _, eigenvectors = eigen.compute_refined_eigenpairs(matrix)
    assert calls == [(np.float32, 40), (np.float32, 20), (np.float32, 20)]
    assert (
        np.abs(np.abs(eigenvectors) - np.abs(expected_eigenvectors[:, ::-1])).max()
        < 1e-5
    )


def test_whitening_matches_numpy_with_large_offset_and_many_duplicates(frame):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(600, 12)) @ rng.normal(size=(12, 12)) * 20)
    vectors[400:] = vectors[0]
    embeddings_df = frame(
        list(enumerate((vectors + 1e12).tolist())), EMBEDDINGS_SCHEMA
    ).repartition(7)
    model = whitening.fit_whitening(embeddings_df, components=5)
    assert model.count == 400 and model.identity_error < 1e-12
    assert (
        np.abs(
            collect_matrix(model.apply(embeddings_df)) - whiten_with_numpy(vectors, 5)
        ).max()
        < 1e-11
    )
    assert model.explained == pytest.approx(
        model.variances / vectors[:400].var(axis=0).sum()
    )


def test_drops_invalid_vectors_and_preserves_other_rows_and_columns(frame):
    valid_rows = [
        (1, [0.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (None, [-0.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, -float("inf")],
        [1.0, 2.0, 3.0],
    ]
    embeddings_df = frame(
        valid_rows + [(9, vector) for vector in invalid_vectors], EMBEDDINGS_SCHEMA
    )
    actual = rows(
        whitening.whiten(embeddings_df.selectExpr("*", "'x' AS entry", "1 AS length"))
    )
    assert actual == to_multiset(
        [
            (1, [-1.0], "x", 1),
            (2, [1.0], "x", 1),
            (2, [1.0], "x", 1),
            (None, [-1.0], "x", 1),
        ]
    )


def test_drops_zero_variance_components(frame):
    assert whitening.whiten(frame([], EMBEDDINGS_SCHEMA)).collect() == []
    assert collect_by_id(
        whitening.whiten(frame([(1, [3.0, 4.0])], EMBEDDINGS_SCHEMA)),
        "embedding",
        key="vec_id",
    ) == {1: []}
    coplanar_points = np.random.default_rng(2).normal(size=(3, 10))
    assert collect_matrix(
        whitening.whiten(
            frame(list(enumerate(coplanar_points.tolist())), EMBEDDINGS_SCHEMA)
        )
    ).shape == (3, 2)


def test_query_whitens_every_stored_embedding(spark, tables_folder):
    expected = whiten_with_numpy(
        collect_matrix(read_table(spark, tables_folder, "embeddings")), 16
    )
    assert (
        np.abs(
            collect_matrix(queries.whitened_embeddings(spark, tables_folder)) - expected
        ).max()
        < 1e-9
    )
