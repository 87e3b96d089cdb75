"""PCA whitening: centre embeddings, project them onto principal axes and scale to unit variance.

Each task computes partial sums of the vectors and then of their centred outer products, and a
shuffle merges the partial sums. Only the scatter matrix is collected. For ``d`` dimensions it takes
``8 * d * d`` bytes on the driver and in each task, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    forall,
    lit,
    size,
    spark_partition_id,
    when,
    zeroifnull,
)

from worthline.llm.spectrum import compute_principal_axes
from worthline.session import checkpoint_with_metrics

_MATRIX_ROW_SCHEMA = "row int, sums array<double>"
# Approximate number of shuffle keys. Matrices with few rows are salted (``lane``) to reach it.
_SHUFFLE_KEYS = 256


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        count: The number of distinct vectors the model was fitted on.
        sums: The per-dimension sums of those vectors.
        components: The unit eigenvectors of the covariance as rows, by descending variance.
        variances: The eigenvalues. All covariances use ``count`` as the divisor.
        total_variance: The trace of the covariance, including discarded components.
        identity_error: The maximum absolute difference between the measured covariance of the
            whitened vectors and the identity matrix.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        centred = vectors - self.sums / max(self.count, 1)
        return centred @ self.components.T / np.sqrt(self.variances)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return is_finite.eqNullSafe(True)


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on a column's valid vectors, keeping at most ``components`` axes.

    Vectors are deduplicated so that frequent ones don't bias the axes. Null vectors and those with
    null or non-finite entries are excluded. Vectors shorter than the longest, including empty ones,
    are zero-padded. Other columns are ignored.

    Zero-variance directions can't be scaled and are dropped: ``n`` distinct vectors yield at most
    ``n - 1`` components, and an empty table yields none. For repeated eigenvalues, the components
    are an arbitrary orthonormal basis of the eigenspace.
    """
    if components is not None and components < 1:
        raise ValueError("keep at least one component")
    valid = vectors.select(col(column).cast("array<double>").alias("vector")).filter(
        is_valid_vector("vector")
    )
    [dim] = valid.agg(zeroifnull(F.max(size("vector")))).first()
    padded = concat("vector", array_repeat(lit(0.0), dim - size("vector")))
    distinct, metrics = checkpoint_with_metrics(
        valid.select(padded.alias("vector")).distinct(), count=F.count("*")
    )
    count = metrics["count"]
    sums, scatter = _compute_centred_scatter(distinct, count, dim, lambda batch: batch)
    eigenvalues, axes = (part[:components] for part in compute_principal_axes(scatter))
    divisor = max(count, 1)
    model = WhiteningModel(
        count, sums, axes, eigenvalues / divisor, float(scatter.trace()) / divisor
    )

    _, whitened_scatter = _compute_centred_scatter(distinct, count, dim, model.apply)
    error = np.abs(whitened_scatter / divisor - np.eye(len(axes))).max(initial=0)
    return replace(model, identity_error=float(error))


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace ``whitened``, each vector's coordinates along the model's components.

    The result is null for vectors that are invalid or have more dimensions than the model; shorter
    ones are zero-padded. Rows are processed independently, without a shuffle. All rows, including
    duplicates, and all other columns are preserved. Empty input produces empty output.
    """
    dim = len(model.sums)

    @arrow_udf("array<double>")
    def project(lists: pa.Array) -> pa.Array:
        return _to_list_array(model.apply(_to_matrix(lists, dim)), lists.is_null())

    is_compatible = is_valid_vector(column) & (size(column) <= dim)
    vector = when(is_compatible, col(column).cast("array<double>"))
    return vectors.withColumn("whitened", project(vector))


def _compute_centred_scatter(
    vectors: DataFrame,
    count: int,
    dim: int,
    transform: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sum and the centred scatter matrix of the transformed vectors in two passes.

    Subtracting the squared mean afterwards would save a pass, but cause catastrophic cancellation.
    """
    [sums] = _sum_matrices(
        vectors, dim, lambda batch: transform(batch).sum(axis=0, keepdims=True)
    )

    def compute_batch_scatter(batch: np.ndarray) -> np.ndarray:
        centred = transform(batch) - sums / max(count, 1)
        return centred.T @ centred

    return sums, _sum_matrices(vectors, dim, compute_batch_scatter)


def _sum_matrices(
    vectors: DataFrame, dim: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches: within each partition first, then by matrix row."""
    shape = batch_fn(np.zeros((0, dim))).shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(_to_matrix(b["vector"], dim)) for b in batches), np.zeros(shape)
        )
        yield _nonzero_rows_batch(total)

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(
                total, batch["row"].to_numpy(), _to_matrix(batch["sums"], shape[1])
            )
        return total

    salt = spark_partition_id() % (_SHUFFLE_KEYS // (shape[0] + 1) + 1)
    partials = vectors.mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA).withColumn(
        "lane", salt
    )
    partials = partials.repartition("row", "lane")
    merged = partials.mapInArrow(
        lambda batches: iter([_nonzero_rows_batch(merge_sums(batches))]),
        _MATRIX_ROW_SCHEMA,
    )
    return merge_sums(merged.toArrow().to_batches())


def _nonzero_rows_batch(matrix: np.ndarray) -> pa.RecordBatch:
    rows = np.flatnonzero(matrix.any(axis=1)).astype(np.int32)
    return pa.record_batch({"row": rows, "sums": _to_list_array(matrix[rows])})


def _to_matrix(lists: pa.Array, dim: int) -> np.ndarray:
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(lists), dim))
    matrix[np.arange(dim) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _to_list_array(matrix: np.ndarray, is_null: pa.Array | None = None) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=is_null)
