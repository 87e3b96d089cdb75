"""Exact k-nearest-neighbour search for low-dimensional points.

A k-d tree built from a bounded sample partitions the points into balanced cells. Each point first
searches its own cell to get a search radius, then only the other cells within that radius. Queries
with identical coordinates are deduplicated to avoid skew.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from worthline.operators.cells import PartitionTree
from worthline.operators.joins import skew_safe_left_join
from worthline.session import checkpoint, checkpoint_with_metrics

# Pickle these modules by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[PartitionTree.__module__])

POINTS_PER_CELL = 20_000
MAX_CELLS = 2**16

_POINTS_PER_BLOCK = 128
_SAMPLES_PER_CELL = 16


def find_nearest_neighbours(points: DataFrame, key: str, k: int) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``peer_rank``, ``peer`` and ``distance``.

    All columns except the string ``key`` are coordinates. Ties are broken by ascending key.
    """
    coord_cols = [name for name in points.columns if name != key]
    closest = _nearest_points_per_location(
        points.withColumnRenamed(key, "peer"), coord_cols, k + 1
    )
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate["peer"] != col(key)), 1, k
    )
    ranked = skew_safe_left_join(points, closest, coord_cols).select(
        key, posexplode(neighbours).alias("index", "near")
    )
    return ranked.select(
        key, (col("index") + 1).alias("peer_rank"), "near.peer", "near.distance"
    )


def _nearest_points_per_location(
    points: DataFrame, coord_cols: list[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest points to each distinct location, including points at that location."""

    def keep_top_k(df: DataFrame, *order_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*coord_cols).orderBy(*order_cols))
        return df.withColumn("rank", rank).where(col("rank") <= k)

    candidates, metrics = checkpoint_with_metrics(
        keep_top_k(points, "peer"), count=count("*")
    )
    tree = _build_partition_tree(candidates, coord_cols, metrics["count"])

    @pandas_udf("bigint")
    def assign_cell(*coordinates: pd.Series) -> pd.Series:
        return pd.Series(tree.home(np.column_stack(coordinates)))

    def find_matches(
        queries: pd.DataFrame, cell_points: pd.DataFrame
    ) -> tuple[pd.DataFrame, np.ndarray]:
        cell_points = cell_points.sort_values("peer")
        matches = _find_nearest_in_cell(
            queries[coord_cols].to_numpy(), cell_points[coord_cols].to_numpy(), k
        )
        pairs = queries[coord_cols].iloc[matches.place]
        pairs = pairs.assign(
            distance=matches.distance, peer=cell_points["peer"].to_numpy()[matches.site]
        )
        return pairs, matches.radii(len(queries), k)

    def search_own_cell(cell_points: pd.DataFrame) -> pd.DataFrame:
        """Return the matches in this cell, plus null-``peer`` rows for the other cells to search."""
        queries = cell_points.loc[cell_points["rank"] == 1, coord_cols]
        pairs, radii = find_matches(queries, cell_points)
        query_idx, cell_ids = tree.nearby(queries.to_numpy(), radii)
        return pd.concat(
            [pairs.assign(cell=0), queries.iloc[query_idx].assign(cell=cell_ids)]
        )

    def search_nearby_cell(
        queries: pd.DataFrame, cell_points: pd.DataFrame
    ) -> pd.DataFrame:
        return find_matches(queries, cell_points)[0]

    pair_ddl = (
        ", ".join(f"{name} double" for name in [*coord_cols, "distance"])
        + ", peer string"
    )
    by_cell = candidates.withColumn("cell", assign_cell(*coord_cols)).groupBy("cell")
    first_pass = checkpoint(
        by_cell.applyInPandas(search_own_cell, f"{pair_ddl}, cell bigint")
    )
    cross_cell_queries = (
        first_pass.where(isnull("peer")).select(*coord_cols, "cell").groupBy("cell")
    )
    second_pass = cross_cell_queries.cogroup(by_cell).applyInPandas(
        search_nearby_cell, pair_ddl
    )

    pairs = second_pass.unionByName(first_pass.where(isnotnull("peer")).drop("cell"))
    closest = sort_array(collect_list(struct("distance", "peer")))
    return (
        keep_top_k(pairs, "distance", "peer")
        .groupBy(*coord_cols)
        .agg(closest.alias("closest"))
    )


def _build_partition_tree(
    points: DataFrame, coord_cols: list[str], size: int
) -> PartitionTree:
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    min_cells = min(2 * parallelism, size / _POINTS_PER_BLOCK)
    target_cells = min(max(size / POINTS_PER_CELL, min_cells), MAX_CELLS)
    sample_size = int(_SAMPLES_PER_CELL * target_cells)
    sample = points.where(pmod(xxhash64("peer"), lit(max(size, 1))) < sample_size)
    return PartitionTree.around(
        sample.select(*coord_cols).toArrow().to_pandas().to_numpy(), target_cells
    )


class _Matches(NamedTuple):
    """Parallel arrays of query indices (``place``), candidate indices (``site``) and distances."""

    place: np.ndarray
    site: np.ndarray
    distance: np.ndarray

    def best(self, k: int) -> _Matches:
        order = np.lexsort((self.site, self.distance, self.place))
        rank = np.arange(len(order)) - np.searchsorted(
            self.place[order], self.place[order]
        )
        return _Matches(*(column[order[rank < k]] for column in self))

    def radii(self, num_queries: int, k: int) -> np.ndarray:
        """Return each query's search radius: its k-th match distance, or infinity if it has fewer."""
        radii = np.zeros(num_queries)
        np.maximum.at(radii, self.place, self.distance)
        return np.where(
            np.bincount(self.place, minlength=num_queries) < k, np.inf, radii
        )


def _find_nearest_in_cell(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> _Matches:
    """Split one cell into small blocks and run the same two-pass search over them."""
    tree = PartitionTree.around(candidates, len(candidates) / _POINTS_PER_BLOCK)
    indices_by_block = _indices_by_label(tree.home(candidates))
    empty_idx = np.empty(0, int)

    def search_blocks(
        matches: _Matches, query_idx: np.ndarray, block_ids: np.ndarray
    ) -> _Matches:
        parts = [matches]
        for block_id, positions in _indices_by_label(block_ids).items():
            block_query_idx = query_idx[positions]
            candidate_idx = indices_by_block.get(block_id, empty_idx)
            distances = np.linalg.norm(
                queries[block_query_idx, None] - candidates[candidate_idx], axis=2
            )
            top_k = np.argsort(distances, axis=1, kind="stable")[:, :k]
            top_distances = np.take_along_axis(distances, top_k, axis=1)
            parts.append(
                (
                    np.repeat(block_query_idx, top_k.shape[1]),
                    candidate_idx[top_k].ravel(),
                    top_distances.ravel(),
                )
            )
        return _Matches(*map(np.concatenate, zip(*parts))).best(k)

    empty_matches = _Matches(empty_idx, empty_idx, np.empty(0))
    first_pass = search_blocks(
        empty_matches, np.arange(len(queries)), tree.home(queries)
    )
    return search_blocks(
        first_pass, *tree.nearby(queries, first_pass.radii(len(queries), k))
    )


def _indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(labels).groupby(labels).indices
