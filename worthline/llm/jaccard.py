"""Exact near-duplicate clustering using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

1. Identical shingle sets are deduplicated into nodes, and nodes are grouped by size and prefix.
2. An inverted index maps prefix shingles to groups. Similar sets share at least one posting list.
3. Group pairs in each posting list are filtered by size and position, expanded to node pairs,
   filtered by parity bitmaps, and verified against the full texts.

A thousand near duplicates would produce half a million pairs in step 3. To avoid this, each group
is first compared with a single leader from its posting lists, and step 3 skips pairs that are
already connected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    make_valid_utf8,
    min_by,
    mode,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
    zip_with,
)

from worthline.llm.frames import filter_by_ids, label_connected_components
from worthline.llm.shingles import SimilarityConfig, compute_signatures
from worthline.llm.tasks import with_computed_columns
from worthline.operators.components import connected_components
from worthline.session import checkpoint_with_metrics, materialize_to_scratch

# Approximate entries per tile side in the posting list self-join. Tiling spreads hot keys over tasks.
TILE_SIDE = 512


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sketch_bits: int = 21,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    There are no false negatives, and the threshold is inclusive. ``sketch_bits`` (8 or more) sizes
    the broadcast sketch that estimates shingle frequencies; it affects only performance.

    Returns one row per row of ``docs`` (none for empty input) and drops all other columns. A text
    that is null or has no words matches nothing. Neither does a row with a null id, whose component
    is null. Rows that share an id are treated as versions of one document, which gets the edges of
    all of them. Each text is shingled in full in a single task, regardless of length.
    """
    texts = docs.select("doc_id", "text")
    signatures = materialize_to_scratch(
        compute_signatures(texts, similarity, sketch_bits)
    )
    eligible = signatures.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    nodes = materialize_to_scratch(
        eligible.groupBy("fingerprint", "group", "n_shingles", "parity").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    duplicate_nodes = nodes.filter(col("copies") > 1).select(
        "fingerprint", col("node").alias("b")
    )
    duplicate_edges = eligible.join(duplicate_nodes, "fingerprint").select(
        col("doc_id").alias("a"), "b"
    )
    edges = _PrefixJoin(
        texts, nodes, _build_prefix_index(eligible), similarity
    ).spanning_links()

    components = label_connected_components(
        edges.unionByName(duplicate_edges)
    ).withColumnRenamed("node", "doc_id")
    return signatures.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Ties on ``doc_id`` are broken by the smallest text. Rows with a null id are always kept.
    """
    duplicate_ids = materialize_to_scratch(
        find_similarity_components(docs, similarity)
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
        .count()
        .filter(isnotnull("doc_id") & (~col("stays") | (col("count") > 1)))
    )
    unique_docs = filter_by_ids(docs, duplicate_ids.select("doc_id"), "left_anti")
    tied_docs = filter_by_ids(docs, duplicate_ids.filter("stays").select("doc_id"))
    deduplicated = tied_docs.groupBy("doc_id").agg(
        min_by(struct("*"), struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _build_prefix_index(signatures: DataFrame) -> DataFrame:
    """Index each group by the prefix shingles that also occur in another set's prefix."""
    fingerprint_hash = xxhash64("fingerprint")
    groups = signatures.groupBy("group", "n_shingles", "prefix").agg(
        (F.min(fingerprint_hash) != F.max(fingerprint_hash)).alias("mixed")
    )
    entries = groups.select(
        "group",
        "n_shingles",
        "mixed",
        posexplode("prefix").alias("position", "shingle"),
    )
    # Here and below, materializing one side of the join lets adaptive execution split skewed keys.
    shared_shingles = materialize_to_scratch(
        entries.groupBy("shingle")
        .agg(((F.count("*") > 1) | bool_or("mixed")).alias("shared"))
        .filter("shared")
        .select("shingle")
    )
    previous_shingle = lag("shingle").over(
        Window.partitionBy("group").orderBy("position")
    )
    postings = entries.drop("mixed").join(shared_shingles, "shingle")
    return materialize_to_scratch(postings.withColumn("previous", previous_shingle))


@dataclass(frozen=True)
class _PrefixJoin:
    """A prefix-filtered similarity join and the DataFrames shared by its steps."""

    texts: DataFrame
    nodes: DataFrame
    entries: DataFrame
    similarity: SimilarityConfig

    def spanning_links(self) -> DataFrame:
        """Find enough edges ``(a, b)`` to give the same components as the full similarity graph."""
        first_nodes = materialize_to_scratch(
            self.nodes.groupBy("group").agg(F.min("node").alias("first"))
        )
        lists = self.entries.join(first_nodes, "group").withColumn(
            "component", col("first")
        )
        intra_group_pairs = (
            self.nodes.join(first_nodes, "group").select("node", "first").toDF("a", "b")
        )
        # Rank by position: the set with the fewest rarer shingles is closest to the original text.
        edges = self._verified(
            intra_group_pairs.union(self._leader_pairs(lists, col("position")))
        )

        prev_n_pairs = math.inf
        for seed in count():
            members = self._members(edges)
            lists, n_entries, n_pairs = self._open_lists(members)
            if not n_entries:
                return edges
            if n_pairs <= TILE_SIDE * n_entries or 2 * n_pairs > prev_n_pairs:
                return edges.union(
                    self._verified(
                        _expand_group_pairs(self._group_pairs(lists), members)
                    )
                )
            leader_pairs = self._leader_pairs(lists, xxhash64("first", lit(seed)))
            edges = edges.union(self._verified(leader_pairs))
            prev_n_pairs = n_pairs

    def _leader_pairs(self, lists: DataFrame, rank: Column) -> DataFrame:
        """Pair each group's first node with that of its most frequent posting list leader."""
        entry = struct(
            rank.alias("rank"), "first", "component", "n_shingles", "position"
        )
        leaders = materialize_to_scratch(
            lists.groupBy("shingle").agg(F.min(entry).alias("y"))
        )
        return (
            lists.select("shingle", entry.alias("x"))
            .join(leaders, "shingle")
            .filter(self._may_link())
            .groupBy(col("x.first").alias("a"))
            .agg(mode("y.first", deterministic=True).alias("b"))
        )

    def _members(self, edges: DataFrame) -> DataFrame:
        """Return each node with its group and its connected component under the current edges."""
        labelled = self.nodes.join(connected_components(edges), "node", "left")
        component = coalesce("component", "node").alias("component")
        return materialize_to_scratch(labelled.select("group", component, "node"))

    def _open_lists(self, members: DataFrame) -> tuple[DataFrame, int, float]:
        """Return the multi-component posting lists, with their entry and unresolved pair counts.

        A group whose members span several components gets one entry per component.
        """
        subgroups = members.groupBy("group", "component").agg(
            F.min("node").alias("first"), F.count("*").alias("nodes")
        )
        lists = self.entries.join(subgroups, "group")
        component_counts = lists.groupBy("shingle", "component").agg(
            F.count("*").alias("entries"), F.sum("nodes").cast("double").alias("nodes")
        )
        list_stats, metrics = checkpoint_with_metrics(
            component_counts.groupBy("shingle")
            .agg(
                F.sum("entries").alias("length"),
                F.sum("nodes").alias("all_nodes"),
                F.max(struct("entries", "nodes", "component")).alias("main"),
            )
            .filter(col("length") > col("main.entries")),
            entries=F.sum("length"),
            pairs=F.sum(col("all_nodes") * (col("all_nodes") - col("main.nodes"))),
        )
        return (
            materialize_to_scratch(lists.join(list_stats, "shingle")),
            metrics["entries"],
            metrics["pairs"],
        )

    def _group_pairs(self, lists: DataFrame) -> DataFrame:
        """Pair entries outside a list's largest component with all its entries, using a tiled join."""
        in_main = col("component") == col("main.component")
        entry = struct(
            "group",
            "component",
            "n_shingles",
            "position",
            "previous",
            in_main.alias("in_main"),
        )
        n_rows = ceil((col("length") - col("main.entries")) / TILE_SIDE)
        n_columns = ceil(col("length") / TILE_SIDE)

        def assign_bucket(n_buckets: Column) -> Column:
            return pmod(xxhash64("first"), n_buckets)

        def explode_buckets(n_buckets: Column) -> Column:
            return explode(sequence(lit(0), n_buckets - 1))

        tile_key = ["shingle", "row", "column"]
        non_main_entries = lists.filter(~in_main).select(
            "shingle", assign_bucket(n_rows), explode_buckets(n_columns), entry
        )
        all_entries = lists.select(
            "shingle", explode_buckets(n_rows), assign_bucket(n_columns), entry
        )
        is_canonical_order = col("y.in_main") | (
            col("x.component") < col("y.component")
        )
        already_paired = coalesce(col("x.previous") == col("y.previous"), lit(False))
        return (
            non_main_entries.toDF(*tile_key, "x")
            .join(all_entries.toDF(*tile_key, "y"), tile_key)
            .filter(is_canonical_order & ~already_paired & self._may_link())
            .select("x.group", "x.component", "y.group", "y.component")
            .toDF("a_group", "a_component", "b_group", "b_component")
            .distinct()
        )

    def _may_link(self) -> Column:
        """Check that ``x`` and ``y`` are in different components and pass the positional filter."""
        x = col("x")
        y = col("y")
        percent = self.similarity.percent
        max_overlap = least(
            x["n_shingles"] - x["position"], y["n_shingles"] - y["position"]
        )
        can_reach_threshold = (100 + percent) * max_overlap >= percent * (
            x["n_shingles"] + y["n_shingles"]
        )
        return (x["component"] != y["component"]) & can_reach_threshold

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs that meet the threshold. Texts are read only if the bitmap filter passes."""
        similarity = self.similarity
        bitmaps = self.nodes.select("node", struct("n_shingles", "parity"))
        total_size = col("x.n_shingles") + col("y.n_shingles")
        distance = _folded_hamming_distance(
            least("x", "y")["parity"], greatest("x", "y")["parity"]
        )
        candidates = materialize_to_scratch(
            _join_pair_values(pairs.filter(col("a") != col("b")), bitmaps)
            .filter(
                (100 + similarity.percent) * distance
                <= (100 - similarity.percent) * total_size
            )
            .select("a", "b")
        )
        candidate_ids = candidates.select(explode(array("a", "b")).alias("doc_id"))
        texts = materialize_to_scratch(
            filter_by_ids(self.texts, candidate_ids).distinct()
        )
        text_pair = array(make_valid_utf8("x"), make_valid_utf8("y")).alias("texts")
        compared = with_computed_columns(
            _join_pair_values(candidates, texts).select("a", "b", text_pair),
            "texts",
            "linked boolean",
            lambda batch: (
                (similarity.links(*map(similarity.shingles, pair.as_py())),)
                for pair in batch
            ),
            keep_source=False,
        )
        return materialize_to_scratch(compared.filter("linked").select("a", "b"))


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    for side in "ab":
        join_keys = [f"{side}_group", f"{side}_component"]
        group_pairs = group_pairs.join(members.toDF(*join_keys, side), join_keys)
    return group_pairs.select("a", "b")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the value of ``a`` as ``x``, then the value of ``b`` (the leader side) as ``y``."""
    return pairs.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b")


def _folded_hamming_distance(shorter: Column, longer: Column) -> Column:
    """XOR-fold the longer bitmap to the width of the shorter and return their Hamming distance."""
    width = size(shorter)
    folded = aggregate(
        sequence(lit(1), size(longer), width),
        shorter,
        lambda acc, start: zip_with(
            acc,
            F.slice(longer, start, width),
            lambda left, right: left.bitwiseXOR(right),
        ),
    )
    return aggregate(
        folded, lit(0).cast("long"), lambda acc, word: acc + bit_count(word)
    )
