"""Exact near-duplicate detection for embeddings, prefiltered with int8-quantized dot products.

The distinct vectors of each label are hash-partitioned into blocks, and each pair of blocks forms a
tile. The first pass sends only the quantized codes to the tiles. Full vectors are then joined in
only for rows with a candidate pair, allowing for the quantization error bound. Each tile emits one
match count and one edge per row instead of all matching pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from worthline.llm.frames import label_connected_components
from worthline.llm.quantised import (
    QUANTISED_FIELDS,
    find_exact_pairs,
    find_candidate_pairs,
    quantise,
    union_components,
)
from worthline.llm.tasks import with_computed_columns
from worthline.operators.joins import skew_safe_left_join
from worthline.session import materialize_to_scratch

_GROUP_KEY = ["label", "dimensions"]
_TILE_KEY = [*_GROUP_KEY, "low", "high"]
_VECTOR_KEY = ["label", "digest"]


def find_near_duplicates(
    vectors_df: DataFrame, threshold: float = 0.93, block_rows: int = 4_096
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is >= ``threshold``.

    Returns, for each input row, ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept``, which flags that
    smallest id. Other columns are dropped, and empty input gives empty output.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a
    null or non-finite element. Vectors of different lengths are never linked. Identical vectors,
    including duplicate rows, are linked to each other and deduplicated before comparison. Rows with
    the same id belong to the same component, and rows with a null id are kept.
    """
    if not -1 <= threshold <= 1 or block_rows < 1:
        raise ValueError("the threshold must be a cosine, and blocks must have rows")
    input_df = vectors_df.select("vec_id", "label", "embedding")
    quantized_df = materialize_to_scratch(
        with_computed_columns(input_df, "embedding", QUANTISED_FIELDS, quantise)
    )
    quantized_df = quantized_df.withColumn(
        "digest", when(isnotnull("vec_id"), col("digest"))
    )
    distinct_df = materialize_to_scratch(
        quantized_df.dropna(subset=_VECTOR_KEY)
        .groupBy(*_VECTOR_KEY, size("embedding").alias("dimensions"))
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            *(
                first(name).alias(name)
                for name in ("codes", "scale", "error", "embedding")
            ),
        )
    )
    candidates_df = _filter_candidates(_build_tiles(distinct_df, block_rows), threshold)
    matches_df = materialize_to_scratch(
        _link_within_tiles(
            candidates_df.join(distinct_df.drop("dimensions"), _VECTOR_KEY), threshold
        )
    )

    duplicate_counts_df = distinct_df.select(
        *_VECTOR_KEY, "node", (col("copies") - 1).alias("n_links")
    )
    vector_counts_df = materialize_to_scratch(
        matches_df.drop("root")
        .unionByName(duplicate_counts_df.filter(col("n_links") > 0))
        .groupBy(*_VECTOR_KEY, "node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    link_counts_df = materialize_to_scratch(
        skew_safe_left_join(quantized_df, vector_counts_df, _VECTOR_KEY).select(
            "vec_id", "node", "n_links"
        )
    )
    edges_df = (
        matches_df.select("node", "root")
        .union(link_counts_df.select("vec_id", "node"))
        .toDF("a", "b")
    )
    components_df = label_connected_components(edges_df).withColumnRenamed(
        "node", "vec_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return link_counts_df.join(components_df, "vec_id", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_tiles(distinct_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each block's codes to one tile per block with the same label and dimensions."""
    block_counts_df = distinct_df.groupBy(*_GROUP_KEY).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    return (
        skew_safe_left_join(distinct_df, block_counts_df, _GROUP_KEY)
        .withColumn("block", pmod(xxhash64("digest"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "digest", "codes", "scale", "error")
    )


def _filter_candidates(tiles_df: DataFrame, threshold: float) -> DataFrame:
    """Filter each tile to the vectors that appear in at least one candidate pair."""
    output_cols = [*_TILE_KEY, "block", "digest"]

    def filter_tile(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), dtype=bool)
        for a, b, _ in find_candidate_pairs(tile, threshold):
            is_candidate[a] = is_candidate[b] = True
        return tile.select(output_cols).filter(is_candidate)

    return tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        filter_tile, tiles_df.select(output_cols).schema
    )


def _link_within_tiles(tiles_df: DataFrame, threshold: float) -> DataFrame:
    """Return each linked vector's link count and union-find ``root`` within each tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), dtype=np.int64)
        for a, b in find_exact_pairs(tile, threshold):
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            union_components(roots, a, b)
        with_roots = tile.select([*_VECTOR_KEY, "node"]).append_column(
            "root", tile["node"].take(roots)
        )
        return with_roots.append_column("n_links", pa.array(n_links)).filter(
            n_links > 0
        )

    template_df = tiles_df.select(*_VECTOR_KEY, "node", "node", "copies")
    schema = template_df.toDF(*_VECTOR_KEY, "node", "root", "n_links").schema
    return tiles_df.groupBy(*_TILE_KEY).applyInArrow(link_tile, schema)
