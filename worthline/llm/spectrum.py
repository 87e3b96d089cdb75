"""Eigendecomposition of a scatter matrix using pivoted Cholesky and one-sided Jacobi.

If ``A = G G'``, rotating the columns of ``G`` leaves ``A`` unchanged. Once orthogonal, the columns
are eigenvectors and their squared norms are the eigenvalues (Veselić and Hari, 1989). The matrix
has one row per dimension, regardless of the number of input vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
_MAX_SWEEPS = 60


def compute_principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive, keeping signs stable on similar data.
    """
    rotated = orthogonalise_columns(pivoted_cholesky(scatter)).T
    eigenvalues = _rowwise_dot(rotated, rotated)
    order = np.argsort(-eigenvalues, kind="stable")
    axes = rotated[order] / np.sqrt(eigenvalues[order, None])
    has_positive_sign = axes.max(axis=1, initial=0) >= -axes.min(axis=1, initial=0)
    return eigenvalues[order], np.where(has_positive_sign[:, None], axes, -axes)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return ``G`` such that ``G G' = scatter``. ``G`` is triangular with its rows in pivot order.

    Each step pivots on the largest remaining diagonal entry. Factorisation stops when that entry is
    within rounding error of zero, so the number of columns equals the numerical rank.
    """
    size = len(scatter)
    factor = np.zeros((size, size))
    residual_diagonal = scatter.diagonal().copy()
    tolerance = 8 * size * _EPSILON * residual_diagonal.max(initial=0)
    is_unpivoted = np.ones(size, dtype=bool)
    for rank in range(size):
        pivot = int(np.argmax(np.where(is_unpivoted, residual_diagonal, -np.inf)))
        if residual_diagonal[pivot] <= tolerance:
            return factor[:, :rank]
        column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[is_unpivoted, rank] = column[is_unpivoted] / np.sqrt(
            residual_diagonal[pivot]
        )
        residual_diagonal -= factor[:, rank] ** 2
        is_unpivoted[pivot] = False
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision."""
    columns = factor.T.copy()
    tolerance = 4 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the columns aren't orthogonal after {_MAX_SWEEPS} sweeps")


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs in rounds of disjoint pairs, grouped by their sum modulo ``count``."""
    indices = np.arange(count)
    for index_sum in range(count):
        partners = (index_sum - indices) % count
        yield indices[indices < partners], partners[indices < partners]


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise disjoint pairs in place using the smaller angle. Return the rotation count."""
    x, y = columns[left], columns[right]
    xx = _rowwise_dot(x, x)
    yy = _rowwise_dot(y, y)
    xy = _rowwise_dot(x, y)
    needs_rotation = np.abs(xy) > tolerance * np.sqrt(xx) * np.sqrt(yy)
    x = x[needs_rotation]
    y = y[needs_rotation]
    cotangent = (yy - xx)[needs_rotation] / (2 * xy[needs_rotation])
    tangent = (
        np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    )[:, None]
    cosine = 1 / np.hypot(1, tangent)
    columns[left[needs_rotation]] = cosine * (x - tangent * y)
    columns[right[needs_rotation]] = cosine * (y + tangent * x)
    return int(needs_rotation.sum())


def _rowwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, y)
