"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, length, lit, pmod, xxhash64

from worthline.operators.components import connected_components
from worthline.operators.joins import skew_safe_left_join

BROADCAST_IDS = 1_000_000

_HASH_RANGE = 2**52


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def hash_uniform(*columns: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def sampling_threshold(sample_size: int, total_rows: int) -> float:
    """Return a hash cutoff that almost certainly keeps at least ``sample_size`` of ``total_rows``."""
    return (1.2 * sample_size + 100) / max(total_rows, 1)


def sample_by_hash(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``key``, independently of partitioning."""
    candidates_df = rows.filter(
        hash_uniform(*key) < sampling_threshold(size, rows.count())
    )
    return candidates_df.orderBy(hash_uniform(*key), *rows.columns).limit(size)


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi-join ``rows`` to the materialized single-column ``ids``, or anti-join with "left_anti".

    Up to ``BROADCAST_IDS`` ids are broadcast to avoid shuffling the text. Larger sets are
    deduplicated first, since adaptive query execution can't split a skewed key on that side of
    the join.
    """
    lookup_df = broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.distinct()
    return rows.join(lookup_df, ids.columns, how)


def label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of edges ``(a, b)`` with its smallest reachable node as ``component_id``."""
    components_df = connected_components(edges_df)
    min_nodes_df = components_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return skew_safe_left_join(components_df, min_nodes_df, ["component"]).select(
        "node", "component_id"
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column is present."""
    length_cols = (
        {"n_chars": length(text).cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return docs.withColumns({"text": text, **length_cols})
