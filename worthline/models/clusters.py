"""Peer grouping with k-means clustering.

Centres are initialized with k-means|| (Bahmani et al., 2012) over all rows, and Lloyd's algorithm
then runs until the assignments converge. Sampling is hash-based and sums are exact, so unlike
MLlib's, the results don't depend on partitioning.
"""

from __future__ import annotations

import json
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from worthline.session import checkpoint

SEEDING_PASSES = 5
# Each seeding pass samples about this many candidates per cluster.
OVERSAMPLING = 10
SEEDING_TRIALS = 20

_EXACT_DECIMAL = "decimal(38,15)"


def cluster_points(points: DataFrame, key: str, k: int = 8) -> DataFrame:
    """Assign each row a ``cluster_id`` and its ``distance`` from that cluster's centre.

    All columns except ``key`` must be standardized features. The result has ``k`` non-empty
    clusters, unless there are fewer than ``k`` distinct points.
    """
    feature_cols = [name for name in points.columns if name != key]
    vectors = points.select(key, array(*feature_cols).alias("point"))
    distinct_points = checkpoint(
        vectors.groupBy("point").agg(
            F.count("*").alias("copies"), F.min(key).alias("name")
        )
    )
    candidates = _sample_candidate_centres(distinct_points, k)
    if not len(candidates):
        return vectors.select(
            key, lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )

    sizes = dict(
        _assign_clusters(distinct_points, candidates)
        .groupBy("cluster_id")
        .sum("copies")
        .collect()
    )
    weights = np.array([sizes[index] for index in range(len(candidates))])
    centres = _run_lloyd_iterations(
        distinct_points,
        _select_initial_centres(candidates, weights, min(k, len(candidates))),
    )
    distance = sqrt(array_min("distances"))
    return _assign_clusters(vectors, centres).select(
        key, "cluster_id", distance.alias("distance")
    )


def _sample_candidate_centres(points: DataFrame, k: int) -> np.ndarray:
    """Sample points in several passes, weighted by squared distance to the nearest candidate."""
    first = points.orderBy(xxhash64("name"), "point").take(1)
    candidates = [row.point for row in first]
    cost = col("copies") * array_min("distances")
    for seed in count():
        if not candidates or seed >= SEEDING_PASSES and len(candidates) >= k:
            break
        assigned = _assign_clusters(points, np.array(candidates))
        # Round to single precision so that the total doesn't depend on summation order.
        total = float(np.float32(assigned.agg(F.sum(cost)).first()[0]))
        if not total:
            break
        uniform = pmod(xxhash64("name", lit(seed)), lit(2**52)) / 2**52
        sampled = assigned.filter(uniform * total < OVERSAMPLING * k * cost).select(
            "name", "point"
        )
        candidates += [row.point for row in sorted(sampled.collect())]
    return np.array(candidates)


def _select_initial_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Run k-means trials on the candidates, weighted by row count, and return the best centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((candidates[:, None] - centres) ** 2).sum(axis=2)

    def cost(centres: np.ndarray) -> float:
        # In single precision, trials that find the same clusters tie, so the first is selected.
        return np.float32(weights @ squared_distances(centres).min(axis=1))

    def run_trial(rng: np.random.Generator) -> np.ndarray:
        centres, sample_weights = candidates[:0], weights
        for _ in range(k):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(candidates, p=sample_weights / sample_weights.sum()),
                ]
            )
            sample_weights = weights * squared_distances(centres).min(axis=1)
        while True:
            membership = (
                squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            sizes = membership.sum(axis=1, keepdims=True)
            if not sizes.all() or cost(
                means := membership @ candidates / sizes
            ) >= cost(centres):
                return centres
            centres = means

    return min(
        (run_trial(np.random.default_rng(seed)) for seed in range(SEEDING_TRIALS)),
        key=cost,
    )


def _run_lloyd_iterations(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Update the centres to their cluster means until they converge or cycle."""
    seen = set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        means = _compute_cluster_means(points, centres)
        while len(means) < len(centres):
            farthest = F.max(struct(array_min("distances"), "point"))["point"]
            means = np.vstack(
                [means, _assign_clusters(points, means).agg(farthest).first()[0]]
            )
        centres = means
    return centres


def _compute_cluster_means(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    sums = (
        f"sum(cast(copies * point[{axis}] AS {_EXACT_DECIMAL}))"
        for axis in range(centres.shape[1])
    )
    clusters = _assign_clusters(points, centres).groupBy("cluster_id")
    totals = sorted(clusters.agg(F.sum("copies"), *map(expr, sums)).collect())
    return np.array(
        [[float(total / size) for total in sums] for _, size, *sums in totals]
    )


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the squared ``distances`` to all centres and the nearest centre's ``cluster_id``."""
    distance_sql = " + ".join(
        f"pow(point[{n}] - centre[{n}], 2)" for n in range(centres.shape[1])
    )
    centres_sql = f"from_json('{json.dumps(centres.tolist())}', 'array<array<double>>')"
    with_distances = points.selectExpr(
        "*", f"transform({centres_sql}, centre -> {distance_sql}) AS distances"
    )
    nearest_sql = "int(array_position(distances, array_min(distances))) - 1"
    return with_distances.selectExpr("*", f"{nearest_sql} AS cluster_id")
