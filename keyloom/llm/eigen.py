"""Compute the eigenvectors of a symmetric matrix in single precision and refine them to double precision.

Uses the iterative refinement of Ogita and Aishima (2018, 2019). Each iteration takes four matrix products and doubles
the number of correct digits. It cannot separate eigenvalues that are closer than the initial error, so each such
*cluster* is solved recursively as a smaller matrix, shifted to widen the relative gaps between its eigenvalues.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues belong to the same cluster if their gap is at most this multiple of the initial error.
CLUSTER_MARGIN = 100
# The error after an iteration is roughly the square of its correction, so it is negligible below this tolerance.
CONVERGENCE_TOLERANCE = 1e-9
MAX_ITERATIONS = 10


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as columns whose largest-magnitude entry is positive."""
    vectors = _compute_eigenvectors(matrix)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order], (vectors * signs)[:, order]


def approximate_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvectors accurate to single precision, in ascending eigenvalue order, and their cluster IDs."""
    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    ortho_residual, projected, values = _compute_residuals(matrix, vectors)
    error = 2 * (
        np.linalg.norm(projected - np.diag(values), 2)
        + np.abs(values).max() * np.linalg.norm(ortho_residual, 2)
    )
    return vectors, np.cumsum(
        np.diff(values, prepend=values[0]) > CLUSTER_MARGIN * error
    )


def compute_correction(
    matrix: np.ndarray, vectors: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Compute one iteration's additive correction to ``vectors``. Within a cluster it only restores orthonormality."""
    ortho_residual, projected, values = _compute_residuals(matrix, vectors)
    is_cross_cluster = clusters != clusters[:, None]
    return vectors @ np.divide(
        projected + values * ortho_residual,
        values - values[:, None],
        out=ortho_residual / 2,
        where=is_cross_cluster,
    )


def _compute_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    identity = np.eye(len(matrix))
    # Shifting and scaling preserve the eigenvectors and use the limited precision to resolve eigenvalue differences.
    shifted = matrix - matrix.diagonal().mean() * identity
    shifted -= shifted.diagonal().mean() * identity
    if not shifted.any():
        return identity
    shifted /= np.abs(shifted).max()

    vectors, clusters = approximate_eigenvectors(shifted)
    for _ in range(MAX_ITERATIONS):
        correction = compute_correction(shifted, vectors, clusters)
        vectors += correction
        if np.abs(correction).max() < CONVERGENCE_TOLERANCE:
            break
    else:
        raise ArithmeticError("the refinement of the eigenvectors does not converge")
    for cluster in np.flatnonzero(np.bincount(clusters) > 1):
        basis = vectors[:, clusters == cluster]
        vectors[:, clusters == cluster] = basis @ _compute_eigenvectors(
            _symmetrize(basis.T @ shifted @ basis)
        )
    return vectors


def _compute_residuals(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the orthonormality residual, the matrix projected onto ``vectors``, and their Rayleigh quotients."""
    ortho_residual = np.eye(len(matrix)) - _symmetrize(vectors.T @ vectors)
    projected = _symmetrize(vectors.T @ matrix @ vectors)
    return (
        ortho_residual,
        projected,
        projected.diagonal() / (1 - ortho_residual.diagonal()),
    )


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
