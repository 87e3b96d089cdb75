import re
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    TEXTS_SCHEMA,
    apply_random_edits,
    make_df,
    random_text,
    reference_connected_components,
    split_words,
)
from worthline.llm import frames, jaccard
from worthline.llm.frames import read_table
from worthline.llm.jaccard import drop_near_duplicates, find_similarity_components
from worthline.llm.queries import similar_documents
from worthline.llm.shingles import SimilarityConfig


def brute_force_components(texts, similarity):
    def get_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(1, len(words) - similarity.words + 1)) if words else ()
        return {tuple(words[start : start + similarity.words]) for start in starts}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        )

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    components = reference_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicate_corpus(seed):
    """Generate a corpus of exact duplicates, near-duplicates and very short texts.

    It includes chains of edits, loose clusters whose original is absent, and texts that share a
    boilerplate passage.
    """
    rng = Random(seed)
    boilerplate = random_text(rng, 60)
    texts = [None, "", " ", "a", "A", "É", "é", "a b c", "a  b\tc"]
    for _ in range(12):
        original = random_text(rng, rng.randint(20, 200))
        texts += [original] * rng.randint(0, 2)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(15)
        ]
        for _ in range(8):
            texts.append(original := apply_random_edits(rng, original, 2))
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 25))}" for _ in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(150)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "tile_side"),
    [
        (SimilarityConfig(4, 85), 512),
        (SimilarityConfig(5, 80), 3),
        (SimilarityConfig(2, 40), 16),
    ],
)
def test_components_match_brute_force(spark, monkeypatch, similarity, tile_side):
    monkeypatch.setattr(jaccard, "TILE_SIDE", tile_side)
    texts = make_near_duplicate_corpus(tile_side)
    components = find_similarity_components(
        make_df(spark, list(texts.items())), similarity, sketch_bits=14
    )
    assert sorted(map(tuple, components.collect())) == brute_force_components(
        texts, similarity
    )


def test_connects_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    rng = Random(1)
    pair_counts = []
    original_verify = jaccard._PrefixJoin._verified

    def spy_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "_verified", spy_verify)
    original = random_text(rng, 300)
    docs = make_df(
        spark, [(n, apply_random_edits(rng, original, 3)) for n in range(2_000)]
    )
    assert {row.component_id for row in find_similarity_components(docs).collect()} == {
        0
    }
    assert sum(pair_counts) < 3 * 2_000


def test_handles_threshold_ties_and_edge_case_rows(spark, many_partitions):
    def make_text(n_words):
        return " ".join(map(str, range(n_words)))

    rows = [
        (1, make_text(20)),
        (2, make_text(17)),
        (3, make_text(14)),
        (None, make_text(20)),
        (4, None),
    ]
    rows += [(5, "x y"), (5, "x y"), (7, "x y"), (7, "z"), (6, "z")]
    docs = make_df(
        spark, [(*row, 0) for row in rows], f"{TEXTS_SCHEMA}, component_id int"
    )
    components = find_similarity_components(docs, SimilarityConfig(1, 85)).orderBy(
        "doc_id", "n_shingles"
    )
    assert [tuple(row) for row in components.collect()] == [
        *((None, 20, None), (1, 20, 1), (2, 17, 1), (3, 14, 3), (4, 0, 4)),
        *((5, 2, 5), (5, 2, 5), (6, 1, 5), (7, 1, 5), (7, 2, 5)),
    ]


def test_compares_long_texts_in_full_and_handles_empty_input(spark):
    rng = Random(5)
    prefix = random_text(rng, 60_000)
    suffix = random_text(rng, 40_000)
    original = f"{prefix} {suffix}"
    same_prefix_text = f"{prefix} {random_text(rng, 40_000)}"
    texts = dict(
        enumerate([original, apply_random_edits(rng, original, 500), same_prefix_text])
    )
    components = sorted(
        map(
            tuple,
            find_similarity_components(make_df(spark, list(texts.items()))).collect(),
        )
    )
    assert components == brute_force_components(texts, SimilarityConfig())
    assert [component for *_, component in components] == [0, 0, 2]
    assert find_similarity_components(make_df(spark, [])).isEmpty()


def test_keeps_one_row_per_component(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    rng = Random(2)
    text_a = random_text(rng, 200)
    text_b = random_text(rng, 200)
    rows = [
        (3, text_a),
        (9, apply_random_edits(rng, text_a, 1)),
        (4, text_b),
        (4, text_b),
        (5, text_b),
    ]
    rows += [(None, text_a), (6, None), (7, None)]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, [(*row, 8) for row in rows], f"{TEXTS_SCHEMA}, count int")
    )
    expected = [
        (None, text_a, 8),
        (3, text_a, 8),
        (4, text_b, 8),
        (6, None, 8),
        (7, None, 8),
    ]
    assert [
        tuple(row) for row in deduplicated_df.orderBy("doc_id").collect()
    ] == expected


def test_report_matches_brute_force(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    texts = dict(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    report = similar_documents(spark, sf_dir).collect()
    assert sorted(map(tuple, report)) == brute_force_components(
        texts, SimilarityConfig(4, 85)
    )
