"""Int8 vector quantisation and per-tile computation for a cosine similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

QUANTISED_FIELDS = "digest binary, codes binary, scale double, error double"

_MAX_CODE = 127
# Allows for double-precision rounding when computing errors and bounds.
_ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_STRIP = 256
_COMPONENTS_PER_CHECK = 2**20


class CandidatePairs(NamedTuple):
    """Row index pairs. ``certain`` marks those whose cosine lower bound meets the threshold."""

    a: np.ndarray
    b: np.ndarray
    certain: np.ndarray


def quantise(vectors: pa.Array) -> Iterator[tuple]:
    """Quantise each normalised vector as ``scale * codes`` plus a residual of norm ``error``.

    Yields nulls for null, empty or zero vectors, and for those with a null or non-finite component.
    """
    for vector in map(_to_scaled_array, vectors):
        if not np.isfinite(vector).all() or not vector.any():
            yield None, None, None, None
            continue
        unit_vector = vector / np.linalg.norm(vector)
        scale = np.abs(unit_vector).max() / _MAX_CODE
        codes = np.rint(unit_vector / scale).astype(np.int8)
        error = np.linalg.norm(unit_vector - scale * codes) + _ROUNDING_TOLERANCE
        yield xxh3_128_digest(vector), codes.tobytes(), scale, error


def find_candidate_pairs(tile: pa.Table, threshold: float) -> Iterator[CandidatePairs]:
    """Yield batches of pairs whose cosine similarity may reach ``threshold``.

    For unit vectors with residual norms e and f, the cosine is within e + f + ef of the dot product
    of their scaled codes. A diagonal tile self-joins one block; other tiles join two blocks.
    """
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    # Float matmul is much faster than integer matmul, and exact while the sums fit the mantissa.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    )
    scale, error, block = (
        tile[name].to_numpy() for name in ("scale", "error", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    all_rows = np.flatnonzero(block == low)
    all_cols = np.flatnonzero(block == high)
    for start in range(0, len(all_rows), _ROWS_PER_STRIP):
        rows = all_rows[start : start + _ROWS_PER_STRIP]
        cols = all_cols[start:] if low == high else all_cols
        approx_cosines = (codes[rows] @ codes[cols].T) * np.outer(
            scale[rows], scale[cols]
        )
        error_bounds = np.outer(1 + error[rows], 1 + error[cols]) - 1
        is_candidate = approx_cosines + error_bounds >= threshold
        row_idx, col_idx = np.nonzero(
            np.triu(is_candidate, 1) if low == high else is_candidate
        )
        certain = (
            approx_cosines[row_idx, col_idx] - error_bounds[row_idx, col_idx]
            >= threshold
        )
        yield CandidatePairs(rows[row_idx], cols[col_idx], certain)


def find_exact_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs that meet ``threshold``, verifying uncertain candidates in double precision."""
    vectors = np.stack([_to_scaled_array(vector) for vector in tile["embedding"]])
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = max(1, _COMPONENTS_PER_CHECK // vectors.shape[1])
    for rows, cols, certain in find_candidate_pairs(tile, threshold):
        yield rows[certain], cols[certain]
        rows, cols = rows[~certain], cols[~certain]
        for start in range(0, len(rows), batch_size):
            a = rows[start : start + batch_size]
            b = cols[start : start + batch_size]
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                norms[a] * norms[b]
            )
            yield a[cosines >= threshold], b[cosines >= threshold]


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union edges ``(a, b)`` into ``roots`` in place. A root is its component's lowest index."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _to_scaled_array(vector: pa.ListScalar) -> np.ndarray:
    """Convert a vector to float64, scaled by a power of two so that squaring can't overflow."""
    if not vector.is_valid:
        return np.empty(0)
    values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(initial=0))[1])
