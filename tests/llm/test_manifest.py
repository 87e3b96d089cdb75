from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import DOCUMENTS_SCHEMA, assert_native_plan, make_df, random_text
from worthline.llm.manifest import (
    Manifest,
    ManifestConfig,
    audit,
    build_manifest,
    verify_proofs,
)
from worthline.llm.queries import manifest_report


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            parent, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_entries(rows, fanout):
    subtrees = []
    for lang in sorted({row[2] for row in rows}, key=lambda v: (v is not None, v)):
        leaves = sorted(
            (r[0] is not None, r[0], reference_leaf_hash(*r))
            for r in rows
            if r[2] == lang
        )
        subtrees.append(
            (leaves, *reference_merkle_tree([leaf for *_, leaf in leaves], fanout))
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fanout
    )
    return Counter(
        (doc_id, leaf, subroot, root, (*leaf_proof, *subroot_proof))
        for (leaves, subroot, proofs), subroot_proof in zip(subtrees, subroot_proofs)
        for (_, doc_id, leaf), leaf_proof in zip(leaves, proofs)
    )


def count_entries(entries):
    return Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in entries.collect()
    )


def make_documents(counts_by_lang):
    rng = Random(1)
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    ids = rng.sample(range(-50, 5_000), len(langs))
    return [
        (n, random_text(rng, 5).title(), lang, "web", 9) for n, lang in zip(ids, langs)
    ]


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_merkle_trees_and_proofs_match_reference(spark, many_partitions, fanout):
    # The last two values sort differently in UTF-16 and UTF-8.
    langs = [None, "", "B", "a", "b", "c", "é", "～", "😀"]
    rows = make_documents(
        dict(zip(langs, [3, 1, 8, 9, 65 if fanout == 8 else 17, 2, 16, 1, 7]))
    )
    manifest = build_manifest(
        make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(5),
        ManifestConfig(fanout=fanout),
    )
    expected = reference_entries(rows, fanout)
    assert count_entries(manifest.entries) == expected
    assert_native_plan(manifest.entries)
    assert {root for *_, root, _ in expected} == {manifest.root}
    leaf_counts = Counter(subroot for _, _, subroot, *_ in expected)
    assert {
        row.subroot: row.n_leaves for row in manifest.subroots.collect()
    } == leaf_counts


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [(1, "a", "en", None, 1)] * 9 + [
        (1, "b", "en", None, 1),
        (2, "", "en", "", 0),
    ]
    rows += [
        (None,) * 5,
        (None, "é" * 2_000_000, "en", "-", None),
        (3, None, None, "1:x", -4),
    ]
    colliding_cols = [
        "leaf",
        "proof",
        "tree",
        "index",
        "width",
        "digest",
        "row",
        "group",
        "a.b",
    ]
    ddl = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in colliding_cols)]
    )
    docs = make_df(spark, [(*row, *colliding_cols) for row in rows], ddl)
    assert count_entries(build_manifest(docs).entries) == reference_entries(rows, 8)


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    [row] = make_documents({"en": 1})
    leaf = reference_leaf_hash(*row)
    docs = make_df(spark, [row], DOCUMENTS_SCHEMA)
    assert build_manifest(docs).entries.collect() == [(row[0], leaf, leaf, leaf, [])]
    empty = build_manifest(docs.limit(0))
    assert (
        empty.root is None
        and verify_proofs(empty.entries, None, col("leaf")).collect() == []
    )


def test_proof_verification_rejects_modified_and_unlisted_rows(spark):
    rows = [(n, f"text {n}", "en", None, 6) for n in range(12)]
    manifest = build_manifest(make_df(spark, rows, DOCUMENTS_SCHEMA))
    rows_to_verify = [
        rows[0],
        (1, "text 2", "en", None, 6),
        (2, "text 2", "en", "", 6),
        rows[11],
    ]
    rows_to_verify.append((99, "unlisted", "en", None, 8))
    with_proofs = make_df(spark, rows_to_verify, DOCUMENTS_SCHEMA).join(
        manifest.entries, "doc_id", "left"
    )
    results = (
        verify_proofs(with_proofs, manifest.root, ManifestConfig().leaf())
        .orderBy("doc_id")
        .collect()
    )
    assert [row.verified for row in results] == [True, False, False, True, False]


def test_audit_reports_row_status_against_stored_manifest(spark, tmp_path):
    def make_row(doc_id, text="text"):
        return doc_id, text, "en", None, 4

    def run_audit(rows, entries, root):
        docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumn("verified", lit(True))
        return {key: tuple(rest) for key, *rest in audit(docs, entries, root).collect()}

    rows = list(map(make_row, [None, 1, 2, 3, 4, 4, 5, 6]))
    manifest = build_manifest(make_df(spark, rows, DOCUMENTS_SCHEMA))
    manifest.write(str(tmp_path))
    stored = Manifest.read(spark, str(tmp_path))
    assert stored.root == manifest.root and count_entries(
        stored.entries
    ) == reference_entries(rows, 8)

    # Simulate a corrupted copy, with one manifest entry rewritten to match its forged row.
    corrupted_rows = [
        *map(make_row, [None, 1, 4, 5, 5, 7]),
        make_row(2, None),
        make_row(6, "forged"),
    ]
    leaf = when(col("doc_id") == 6, reference_leaf_hash(*corrupted_rows[-1])).otherwise(
        col("leaf")
    )
    assert run_audit(
        corrupted_rows, stored.entries.withColumn("leaf", leaf), manifest.root
    ) == {
        None: (1, 1, "intact"),
        1: (1, 1, "intact"),
        2: (1, 1, "changed"),
        3: (1, 0, "missing"),
        4: (2, 1, "missing"),
        5: (1, 2, "unlisted"),
        6: (1, 1, "unproven"),
        7: (0, 1, "unlisted"),
    }
    assert {
        result[2] for result in run_audit(rows, stored.entries, "0" * 64).values()
    } == {"unproven"}
    assert run_audit([], stored.entries.limit(0), None) == {}


def test_report_hashes_proofs_and_verifies_claimed_text(spark):
    rows = [(n, f"text {n}", "en", None, 6) for n in range(3)]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumn("claimed", lit("text 1"))
    report = manifest_report(docs, "claimed").drop("folded_root").collect()
    assert sorted(report) == [
        (
            doc_id,
            *digests,
            digest(*(left + right for left, right in proof)),
            doc_id == 1,
        )
        for doc_id, *digests, proof in sorted(reference_entries(rows, 8))
    ]
