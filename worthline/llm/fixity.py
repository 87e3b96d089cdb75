"""Audit web archive replicas by comparing their Merkle trees top-down.

Each node directly above the leaves hashes, in order, the records that start in one offset range.
The ranges are fixed, so nodes stay aligned across replicas regardless of corruption.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    expr,
    isnotnull,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from worthline.llm.warc import read_warc
from worthline.operators.rows import union_by_name
from worthline.session import materialize_to_scratch

_NODE_KEY = ["file", "node"]


@dataclass(frozen=True)
class MerkleTrees:
    """One Merkle tree per replica and file, as materialized ``levels`` from leaves to roots.

    Every level has the columns ``replica``, ``file``, ``node``, ``sha256``, ``unreadable`` (the
    number of unreadable byte ranges under the node) and ``parent``.
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]


def audit_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Hash and ``audit`` all WARC files in ``folders``, a mapping of replica name to folder.

    Records that were gzipped together can't be repaired individually, so the first record
    represents the whole group in the audit.
    """
    records_df = union_by_name(
        read_warc(spark, folder, blocks=False).withColumn("replica", lit(replica))
        for replica, folder in folders.items()
    )
    return audit(build_trees(records_df.filter(col("part") == 0), list(folders)))


def build_trees(
    records_df: DataFrame,
    replicas: Sequence[str],
    range_bytes: int = 2**16,
    fanout: int = 32,
) -> MerkleTrees:
    """Build Merkle trees from ``read_warc`` output with an added ``replica`` column.

    A node aggregates at most ``range_bytes`` records or ``fanout`` nodes, regardless of file size.
    Duplicate rows are hashed once. Rows with a null file or offset, rows from unlisted replicas
    and extra columns are dropped.
    """
    if range_bytes < 1 or fanout < 2:
        raise ValueError("ranges must have bytes, and nodes at least two children")
    detail_cols = ("length", "sha256", "readable", "record_id", "target_uri")
    leaves_df = (
        records_df.filter(col("replica").isin(*replicas))
        .select("replica", "file", col("offset").alias("node"), *detail_cols)
        .dropna(subset=_NODE_KEY)
        .withColumn("unreadable", (~col("readable").eqNullSafe(True)).cast("long"))
    )
    levels = [_stored(leaves_df, range_bytes)]
    node_id_bound = (levels[0].agg(F.max("parent")).first()[0] or 0) * fanout
    while node_id_bound or len(levels) == 1:
        levels.append(_stored(_hash_nodes(levels[-1], len(levels)), fanout))
        node_id_bound //= fanout
    return MerkleTrees(sorted(replicas), levels)


def audit(trees: MerkleTrees) -> DataFrame:
    """Compare each file's root hashes, descending only into mismatched or corrupt subtrees.

    An intact file with matching roots yields one row, with ``finding`` set to "identical" and the
    root hash in ``sha256``. In other files, each byte range that is unreadable (even if identical
    in all replicas) or not present at the same offset in all replicas yields one row per replica
    that contains it. ``lacking`` lists the replicas that don't have these bytes at any offset, and
    ``finding`` is one of:

    - "empty": the file has no bytes;
    - "corrupt": the bytes aren't a valid record;
    - "shifted": all replicas have the record, but earlier corruption changed its offset in some;
    - "outvoted": more replicas have a different valid record at this offset;
    - "disputed": an equal number of replicas have a different valid record at this offset;
    - "sound": the record to use for repairing the replicas that are missing it.

    The result is empty if there are no records.
    """
    *lower_levels, roots_df = trees.levels
    compared_roots_df = materialize_to_scratch(_compared(roots_df, len(trees.replicas)))
    mismatches_df = compared_roots_df.filter(~col("agreed"))
    for level_df in reversed(lower_levels):
        parents_df = mismatches_df.select("file", col("node").alias("parent"))
        children_df = level_df.join(parents_df, ["file", "parent"], "left_semi")
        mismatches_df = materialize_to_scratch(
            _compared(children_df, len(trees.replicas)).filter(~col("agreed"))
        )

    findings_df = _classify_mismatches(
        children_df.join(mismatches_df, _NODE_KEY, "left_semi").distinct(),
        trees.replicas,
    )
    identical_df = compared_roots_df.filter("agreed").select(
        "file", lit("identical").alias("finding"), "sha256"
    )
    return union_by_name([findings_df, identical_df]).withColumn(
        "sha256", lower(F.hex("sha256"))
    )


def _stored(nodes: DataFrame, bucket_size: int) -> DataFrame:
    return materialize_to_scratch(
        nodes.withColumn("parent", expr(f"node div {bucket_size}"))
    )


def _hash_nodes(children_df: DataFrame, height: int) -> DataFrame:
    """Compute each parent's hash from its height and its children's sorted positions and hashes."""

    def serialize_child(child: Column) -> Column:
        return concat_ws(":", child["node"], F.hex(child["sha256"]))

    sorted_children = sort_array(array_distinct(collect_list(struct("node", "sha256"))))
    digest = sha2(
        concat_ws(",", lit(height), transform(sorted_children, serialize_child)), 256
    )
    parents_df = children_df.groupBy("replica", "file", "parent").agg(
        unhex(digest).alias("sha256"), F.sum("unreadable").alias("unreadable")
    )
    return parents_df.withColumnRenamed("parent", "node")


def _compared(nodes: DataFrame, n_replicas: int) -> DataFrame:
    replicas_with_hash = collect_set(when(isnotnull("sha256"), col("replica")))
    hashes_match = (size(replicas_with_hash) == n_replicas) & (
        F.min("sha256") == F.max("sha256")
    )
    is_intact = hashes_match & (F.sum("unreadable") == 0)
    return nodes.groupBy(*_NODE_KEY).agg(
        is_intact.alias("agreed"), F.min("sha256").alias("sha256")
    )


def _classify_mismatches(records_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Classify each mismatched record. Window partitions have at most one row per replica."""
    replicas_by_hash_df = records_df.groupBy("file", "sha256").agg(
        collect_set("replica").alias("holders")
    )
    missing_replicas = array_except(lit(list(replicas)), "holders")
    is_readable = col("readable").eqNullSafe(True)
    votes = col("votes")
    node_window = Window.partitionBy(*_NODE_KEY)
    finding = (
        when(col("length") == 0, "empty")
        .when(~is_readable, "corrupt")
        .when(size(missing_replicas) == 0, "shifted")
        .when(votes < col("most"), "outvoted")
        .when(count_if(votes == col("most")).over(node_window) > votes, "disputed")
        .otherwise("sound")
    )
    return (
        records_df.join(replicas_by_hash_df, ["file", "sha256"], "left")
        .repartition(*_NODE_KEY)
        .withColumn(
            "votes",
            count_if(is_readable).over(Window.partitionBy(*_NODE_KEY, "sha256")),
        )
        .withColumn("most", F.max(votes).over(node_window))
        .select(
            *(
                "file",
                finding.alias("finding"),
                "replica",
                col("node").alias("offset"),
                "length",
            ),
            *(
                "record_id",
                "target_uri",
                "sha256",
                array_join(missing_replicas, ",").alias("lacking"),
            ),
        )
    )
