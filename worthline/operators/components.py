"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from worthline.operators.joins import skew_safe_left_join
from worthline.session import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_scratch,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its connected ``component``.

    The graph is contracted until no edges remain. Each iteration merges a node into the
    highest-degree node among itself and its neighbours, breaking ties with a reseeded hash. Star
    graphs take one iteration, and path graphs O(log n) (Bögeholz, Brand and Todor, 2020).
    """
    edges, labels = _normalize_edges(edges), None
    for seed in count():
        contraction = _compute_contraction(edges, seed)
        labels = (
            contraction.table
            if labels is None
            else checkpoint(contraction.apply(labels, "component"))
        )
        edges = _normalize_edges(contraction.apply(contraction.apply(edges, "a"), "b"))
        if edges.isEmpty():
            return labels


class _Contraction(NamedTuple):
    """The mapping from each node to its representative in one iteration."""

    table: DataFrame
    size: int

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        joined = skew_safe_left_join(
            df, self.table.toDF(column, "_into"), [column], self.size
        )
        return joined.withColumn(column, coalesce("_into", column)).drop("_into")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, add reverse edges and deduplicate."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return materialize_to_scratch(
        edges.filter(col("a") != col("b")).select(inline(directions)).distinct()
    )


def _compute_contraction(edges: DataFrame, seed: int) -> _Contraction:
    priority = struct(F.count("*"), xxhash64("b", lit(seed)), col("b").alias("node"))
    priorities = edges.groupBy("b").agg(priority.alias("appeal"))
    candidates = skew_safe_left_join(edges, priorities, ["b"]).withColumn(
        "node", explode(array("a", "b"))
    )
    representatives = candidates.groupBy("node").agg(
        F.max("appeal")["node"].alias("component")
    )
    mapping, metrics = checkpoint_with_metrics(representatives, nodes=F.count("*"))
    return _Contraction(mapping, metrics["nodes"])
