"""Merkle manifests: a root hash for a dataset and an inclusion proof for each row.

Each group of rows has its own tree, and a top-level tree combines the groups' subroots. Each level
is self-joined on shifted indices to collect every node's siblings; the first node in each set of
siblings then emits the parent. The rows per join key are bounded by the fanout, so a group that
holds most of the data causes no skew. Levels are materialized to the shared scratch directory.

Digests are SHA-256. They are hashed and output as lower-case hex strings, but shuffled as binary.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    ifnull,
    isnull,
    lit,
    lower,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from worthline.functions.conditions import first_matching_label
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.ordering import with_row_index
from worthline.operators.rows import union_by_name
from worthline.session import materialize_to_scratch

_NODE_KEY = ["tree", "index"]
_TOP_TREE_ID = -1
_IS_ROOT = "width = 1"


@dataclass(frozen=True)
class ManifestConfig:
    """The ``fields`` hashed into each leaf, the grouping column, the sort key and the tree fanout."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    key: str = "doc_id"
    fanout: int = 8

    def __post_init__(self) -> None:
        if self.fanout < 2 or not self.fields:
            raise ValueError("a leaf needs a field, and a node at least two children")

    def leaf(self, **overrides: Column) -> Column:
        """Return a row's leaf hash, optionally substituting ``overrides`` for some fields.

        Each field is encoded as its byte length, a colon and its text, or as a dash if it is null.
        This ensures that distinct rows never have the same encoding.
        """
        values = (overrides.get(name, col(name)).cast("string") for name in self.fields)
        encoded = (
            ifnull(concat(octet_length(v), lit(":"), v), lit("-")) for v in values
        )
        return sha2(concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """The Merkle root, subroots and inclusion proofs of a dataset.

    Attributes:
        root: The digest to publish, or ``None`` for an empty dataset.
        subroots: One row per group, with its ``n_leaves`` and ``subroot``.
        entries: Each row's key, ``leaf``, ``subroot``, ``root`` and ``proof``. A proof has one step
            per level from the leaf up, holding the ``left`` and ``right`` sibling digests.
    """

    root: str | None
    subroots: DataFrame
    entries: DataFrame

    def write(self, path: str) -> None:
        """Write to a new directory. The root is written last, so a partial write can't be read."""
        self.entries.write.parquet(f"{path}/entries")
        self.subroots.write.parquet(f"{path}/subroots")
        one_row = self.entries.sparkSession.range(1, numPartitions=1)
        one_row.select(lit(self.root or "")).write.text(f"{path}/root")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a saved manifest. Its root is only as trustworthy as the directory it is read from."""
        [[root]] = spark.read.text(f"{path}/root").take(2)
        tables = (
            spark.read.parquet(f"{path}/{name}") for name in ("subroots", "entries")
        )
        return cls(root or None, *tables)


def build_manifest(
    df: DataFrame,
    config: ManifestConfig = ManifestConfig(),
    extra_columns: Mapping[str, Column] | None = None,
) -> Manifest:
    """Hash every row and build the trees and proofs. Texts are read once and never shuffled.

    Leaves are sorted by key and groups by value, ascending with nulls first. Until one node remains,
    the digests of every ``fanout`` consecutive nodes are hashed into a parent; the last parent may
    have fewer children, or just one. A group's only leaf is its subroot, and if there is only one
    subroot it is the root.

    Every row becomes a leaf, including duplicates, and ties on the key are broken by leaf hash. Null
    and the empty string hash differently, and texts are hashed in full regardless of length.
    Partitioning and other columns don't affect the result, but ``extra_columns`` can add small
    per-row values to the entries. Empty input produces no entries.
    """
    extras = (column.alias(name) for name, column in (extra_columns or {}).items())
    leaves, groups = _build_indexed_leaves(df, config, struct(config.key, *extras))
    n_groups, max_width = groups.agg(count("*"), zeroifnull(F.max("width"))).first()
    indexed = skew_safe_left_join(leaves, groups, ["group"], n_groups).withColumn(
        "index", col("position") - col("tree")
    )
    group_levels = _build_levels(
        indexed.select(*_NODE_KEY, "width", "digest", "row"), max_width, config.fanout
    )

    subroots = union_by_name(
        level.filter(_IS_ROOT).select("tree", "digest") for level in group_levels
    )
    top_leaves = with_row_index(subroots, ["tree"], "index").withColumns(
        {"subtree": col("tree"), "tree": lit(_TOP_TREE_ID), "width": lit(n_groups)}
    )
    top_levels = _build_levels(top_leaves, n_groups, config.fanout)
    [root] = top_levels[-1].agg(F.max(_to_hex("digest"))).first()

    empty_proof = (
        array().cast("array<struct<left: binary, right: binary>>").alias("proof")
    )
    subroot_proofs = _propagate_proofs(
        top_levels, top_levels[-1].select("tree", empty_proof), config.fanout
    ).select(col("subtree").alias("tree"), col("digest").alias("subroot"), "proof")
    subroot_proofs = materialize_to_scratch(subroot_proofs)
    entries = _propagate_proofs(group_levels, subroot_proofs, config.fanout).select(
        "row.*",
        _to_hex("digest").alias("leaf"),
        _to_hex("subroot").alias("subroot"),
        lit(root).cast("string").alias("root"),
        transform("proof", _proof_step_to_hex).alias("proof"),
    )
    group_subroots = groups.join(subroot_proofs, "tree").select(
        "group.*", col("width").alias("n_leaves"), _to_hex("subroot").alias("subroot")
    )
    return Manifest(root, group_subroots, entries)


def verify_proofs(df: DataFrame, root: str | None, leaf: Column) -> DataFrame:
    """Recompute the root from each row's ``leaf`` and ``proof``, and compare it with a trusted root.

    Adds or replaces ``folded_root`` and ``verified``. Each row needs only its own proof, so any
    subset of a dataset can be verified independently. A row with no leaf or proof fails verification.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["left"], node, step["right"]), 256)

    recomputed = df.withColumn("folded_root", aggregate("proof", leaf, hash_parent))
    return recomputed.withColumn(
        "verified", (col("folded_root") == lit(root)).eqNullSafe(True)
    )


def audit(
    df: DataFrame,
    entries: DataFrame,
    root: str | None,
    config: ManifestConfig = ManifestConfig(),
) -> DataFrame:
    """Reconcile a copy of a dataset with a manifest's ``entries``, trusting only the ``root``.

    Each key on either side, including null, gets ``n_listed``, ``n_found`` and the first matching
    ``verdict``: ``unproven`` if any of its entries fails verification, ``changed`` if rows were both
    removed and added, ``missing`` if rows were removed, ``unlisted`` if rows were added, and
    otherwise ``intact``. Duplicate rows are counted individually, and other columns are ignored.

    Only keys and digests are shuffled, after map-side aggregation of duplicates. A row that is
    removed or duplicated along with its entry can be detected only by rebuilding the manifest and
    comparing roots.
    """
    key = col(config.key).alias("key")
    expected = verify_proofs(entries, root, col("leaf")).select(
        key, unhex("leaf").alias("digest"), "verified"
    )
    actual = df.select(key, unhex(config.leaf()).alias("digest"))
    leaves = union_by_name([expected, actual]).groupBy("key", "digest")
    counts = leaves.agg(
        count("verified").alias("listed"),
        count_if(isnull("verified")).alias("found"),
        bool_and("verified").alias("proven"),
    )
    has_missing = expr("bool_or(found < listed)")
    has_extra = expr("bool_or(found > listed)")
    mismatches = {
        "changed": has_missing & has_extra,
        "missing": has_missing,
        "unlisted": has_extra,
    }
    verdicts = counts.groupBy("key").agg(
        F.sum("listed").alias("n_listed"),
        F.sum("found").alias("n_found"),
        first_matching_label({"unproven": ~bool_and("proven"), **mismatches}).otherwise(
            "intact"
        ),
    )
    return verdicts.toDF(config.key, "n_listed", "n_found", "verdict")


def _build_indexed_leaves(
    df: DataFrame, config: ManifestConfig, payload: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each leaf a global position. A group's ``tree`` id is the position of its first leaf."""
    # Wrapping the group in a struct makes the join null-safe.
    group = struct(config.group).alias("group")
    digest = unhex(config.leaf()).alias("digest")
    hashed = materialize_to_scratch(df.select(group, payload.alias("row"), digest))
    sort_keys = [col("group")[config.group], col("row")[config.key], "digest"]
    leaves = with_row_index(hashed, sort_keys, "position")
    groups = leaves.groupBy("group").agg(
        F.min("position").alias("tree"), count("*").alias("width")
    )
    return leaves, materialize_to_scratch(groups)


def _build_levels(leaves: DataFrame, max_width: int, fanout: int) -> list[DataFrame]:
    """Build and materialize the levels of all trees at once, from the leaves to the highest root.

    ``width`` is the number of nodes at that level of the node's tree, so a root has a width of one.
    """
    levels = [materialize_to_scratch(_with_siblings(leaves, fanout))]
    while max_width > 1:
        max_width = -(-max_width // fanout)
        first_children = levels[-1].filter(f"index % {fanout} = 0 AND NOT {_IS_ROOT}")
        parents = first_children.select(
            "tree",
            expr(f"index div {fanout}").alias("index"),
            expr(f"(width + {fanout - 1}) div {fanout}").alias("width"),
            unhex(sha2(_to_hex(concat("digest", "step.right")), 256)).alias("digest"),
        )
        levels.append(
            materialize_to_scratch(
                _with_siblings(parents, fanout) if max_width > 1 else parents
            )
        )
    return levels


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Self-join on shifted indices to add each node's sibling digests as its proof ``step``."""
    index = col("index")
    slot = col("index") % fanout
    if fanout == 2:
        sibling_indices = [index.bitwiseXOR(1)]
    else:
        sibling_indices = [
            index - slot + (slot + shift) % fanout for shift in range(1, fanout)
        ]
    sibling = struct(slot.cast("int").alias("slot"), "digest").alias("sibling")
    siblings = nodes.select(
        "tree", sibling, explode(array(*sibling_indices)).alias("index")
    )

    def concat_digests(condition: Column) -> Column:
        digests = sort_array(collect_list(when(condition, col("sibling"))))["digest"]
        return aggregate(digests, lit(b""), lambda acc, digest: concat(acc, digest))

    left = concat_digests(col("sibling.slot") < slot)
    right = concat_digests(col("sibling.slot") > slot)
    # Force a sort-merge join: the planner underestimates the exploded side and might broadcast it.
    joined = nodes.join(siblings.hint("merge"), _NODE_KEY, "left")
    step = struct(left.alias("left"), right.alias("right"))
    return joined.groupBy(*nodes.columns).agg(step.alias("step"))


def _propagate_proofs(
    levels: list[DataFrame], root_proofs: DataFrame, fanout: int
) -> DataFrame:
    """Propagate the ``proof`` of each tree's root to its leaves, prepending one step per level.

    Other columns of ``root_proofs`` are propagated too. The leaf proofs, which make up most of the
    data, are produced by the final join and are never shuffled.
    """
    inherited_columns = [name for name in root_proofs.columns if name != "tree"]
    proofs = levels[-1].join(root_proofs, "tree")
    for level in reversed(levels[:-1]):
        parents = proofs.select(
            "tree", col("index").alias("parent"), *inherited_columns
        )
        children = (
            level.filter(f"NOT {_IS_ROOT}")
            .withColumn("parent", expr(f"index div {fanout}"))
            .join(parents.hint("merge"), ["tree", "parent"])
            .withColumn("proof", array_prepend("proof", col("step")))
        )
        proofs = children.drop("parent").unionByName(
            level.filter(_IS_ROOT).join(root_proofs, "tree")
        )
    return proofs


def _proof_step_to_hex(step: Column) -> Column:
    return struct(*(_to_hex(step[side]).alias(side) for side in ("left", "right")))


def _to_hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))
