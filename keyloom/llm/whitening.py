"""PCA whitening: center embeddings, project them onto their principal components, and scale to unit variance.

Each task computes the Gram matrix of its centered vectors, and Spark sums the matrices element-wise. Only the
covariance matrix, whose size depends solely on the dimension, is collected to the driver for ``eigen`` to decompose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.eigen import compute_refined_eigenpairs
from keyloom.scratch import materialize, temporary_tables


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors.

    The mean is ``origin + offsets / count``. The terms are stored separately to avoid precision loss far from zero.
    """

    count: int
    origin: np.ndarray
    offsets: np.ndarray
    components: np.ndarray
    """Unit eigenvectors of the covariance matrix as columns, in descending eigenvalue order."""
    variances: np.ndarray
    """The eigenvalue of each component."""
    explained: np.ndarray
    """The explained variance ratio of each component."""
    identity_error: float = 0.0
    """The maximum absolute difference between the measured covariance of the whitened vectors and the identity."""

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (vectors - self.origin - self.offsets / self.count) @ (
            self.components / np.sqrt(self.variances)
        )

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Replace the ``embedding`` column with whitened vectors, without a shuffle.

        Other columns and duplicate rows are preserved. Rows are dropped if their vector is invalid or
        does not match the fitted dimension.
        """

        @F.arrow_udf("array<double>")
        def whiten_batch(column: pa.Array) -> pa.Array:
            rows = self.project(_to_matrix(column, len(self.origin)))
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
            )

        valid_embeddings = filter_valid_vectors(embeddings).filter(
            F.size("embedding") == len(self.origin)
        )
        return valid_embeddings.withColumn("embedding", whiten_batch("embedding"))


def whiten(embeddings: DataFrame, *, components: int | None = None) -> DataFrame:
    """Fit and apply whitening to the ``embedding`` column. See ``fit_whitening`` and ``WhiteningModel.apply``."""
    return fit_whitening(embeddings, components=components).apply(embeddings)


def fit_whitening(
    embeddings: DataFrame, *, components: int | None = None
) -> WhiteningModel:
    """Fit the top ``components`` (all by default) on the distinct valid vectors in the ``embedding`` column.

    Vectors are deduplicated so that duplicates do not bias the components. Uses the population covariance.
    If dimensions differ, the most common one is used, with ties broken in favor of the larger.
    Zero-variance components are dropped, so empty input or a single vector yields no components. Repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace. Other columns are ignored.
    """
    if components is not None and components < 1:
        raise ValueError("components must be positive")
    with temporary_tables(embeddings.sparkSession):
        vectors = materialize(
            filter_valid_vectors(embeddings.select("embedding")).distinct()
        )
        by_dim = vectors.groupBy(F.size("embedding").alias("length"))
        dim_stats = by_dim.agg(
            F.count("*").alias("vectors"), F.min("embedding").alias("origin")
        )
        dim_stats = dim_stats.orderBy(F.desc("vectors"), F.desc("length")).first()
        if dim_stats is None:
            return WhiteningModel(
                0, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0)
            )
        vectors = vectors.filter(F.size("embedding") == dim_stats.length)
        count = dim_stats.vectors
        origin = np.array(dim_stats.origin, np.float64)

        offsets = _sum_statistic(
            vectors, dim_stats.length, lambda rows: (rows - origin).sum(axis=0)
        )
        covariance = (
            _sum_statistic(
                vectors,
                dim_stats.length,
                lambda rows: _gram_matrix(rows - origin - offsets / count),
            )
            / count
        )
        eigvals, eigvecs = compute_refined_eigenpairs(covariance)
        top_indices = np.flatnonzero(
            eigvals > dim_stats.length * np.finfo(np.float64).eps * eigvals[0]
        )[:components]
        model = WhiteningModel(
            count,
            origin,
            offsets,
            eigvecs[:, top_indices],
            eigvals[top_indices],
            eigvals[top_indices] / covariance.trace(),
        )
        return replace(model, identity_error=_identity_error(vectors, model))


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is non-empty and contains no null, infinite or NaN values."""
    # Spark sorts NaN above infinity.
    return embeddings.filter(
        """array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
            AND NOT exists(embedding, entry -> entry IS NULL)"""
    )


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    def compute_moments(rows: np.ndarray) -> np.ndarray:
        return _gram_matrix(np.column_stack([np.ones(len(rows)), model.project(rows)]))

    moments = _sum_statistic(vectors, len(model.origin), compute_moments) / model.count
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _sum_statistic(
    vectors: DataFrame, dim: int, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum an additive statistic within each partition, then merge the partial sums element-wise in parallel."""
    zero_value = statistic(np.empty((0, dim)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (statistic(_to_matrix(batch["embedding"], dim)) for batch in batches),
            zero_value,
        )
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    sums = (
        vectors.mapInArrow(sum_partition, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("entry")["value"].to_numpy().reshape(zero_value.shape)


def _gram_matrix(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def _to_matrix(column: pa.Array, dim: int) -> np.ndarray:
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(column), dim)
    )
