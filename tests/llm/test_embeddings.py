import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_df, reference_connected_components
from worthline.llm.embeddings import find_near_duplicates
from worthline.llm.quantised import find_candidate_pairs, quantise
from worthline.llm.queries import similar_embeddings

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(n_vectors, seed=0):
    """Generate clusters with cosine similarities around the threshold, plus exact duplicates."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, 24))
    vectors = centroids[rng.integers(0, 12, n_vectors)] + rng.normal(
        0, 0.33, (n_vectors, 24)
    )
    vectors[-n_vectors // 5 :] = vectors[rng.integers(0, 9, n_vectors // 5)]
    return vectors.astype(np.float32)


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def brute_force_duplicates(vectors, labels):
    adjacency = (cosine_similarity_matrix(vectors) >= 0.93) & np.equal.outer(
        labels, labels
    )
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(vectors))
    ]


def test_error_bound_keeps_all_matches_with_few_false_positives():
    vectors = make_clustered_vectors(600)
    _, codes, scale, error = zip(*quantise(pa.array(list(vectors))))
    block_columns = dict.fromkeys(("block", "low", "high"), [0] * len(vectors))
    tile = pa.table({"codes": codes, "scale": scale, "error": error, **block_columns})
    batches = list(find_candidate_pairs(tile, 0.93))
    candidates = {pair for a, b, _ in batches for pair in zip(a, b)}
    confirmed = {
        pair
        for a, b, is_confirmed in batches
        for pair in zip(a[is_confirmed], b[is_confirmed])
    }
    cosines = np.triu(cosine_similarity_matrix(vectors), 1)
    strong_matches, matches, loose_matches = (
        set(map(tuple, np.argwhere(cosines >= n))) for n in (0.96, 0.93, 0.9)
    )
    assert strong_matches < confirmed < matches < candidates < loose_matches


def test_duplicates_across_tiles_match_brute_force(spark, many_partitions):
    vectors = make_clustered_vectors(900)
    labels = np.arange(900) % 5 // 3
    df = make_df(spark, list(zip(range(900), vectors, labels.tolist())), VECTORS_SCHEMA)
    actual = find_near_duplicates(df, block_rows=100).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicates(vectors, labels)


def test_report_matches_brute_force(spark, tmp_path):
    vectors = make_clustered_vectors(700, seed=1)
    labels = np.arange(700) % 2
    df = make_df(spark, list(zip(range(700), vectors, labels.tolist())), VECTORS_SCHEMA)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    report = similar_embeddings(spark, tmp_path).collect()
    assert sorted(map(tuple, report)) == brute_force_duplicates(vectors, labels)


def test_handles_threshold_ties_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [3.0, 4.0], 0),
        (3, [1e300, -1e299], 0),
        (None, [1.0, 0.0], 0),
    ]
    rows += [(4, [1.0, 0.0, 0.0], 0), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    rows += [(7, [1.0, 0.0], 1)] * 2 + [
        (10 + n, v, 0) for n, v in enumerate(invalid_vectors * 2)
    ]
    ddl = "vec_id long, embedding array<double>, label int, digest int, kept int"
    df = make_df(spark, [(*row, 0, 0) for row in rows], ddl)
    actual = [
        tuple(row) for row in find_near_duplicates(df, 0.6).orderBy("vec_id").collect()
    ]
    assert actual == [
        *((None, 0, None, True), (1, 2, 1, True), (2, 1, 1, False), (3, 1, 1, False)),
        *((n, 0, n, True) for n in (4, 5, 6)),
        *[(7, 1, 7, True)] * 2,
        *((n, 0, n, True) for n in range(10, 22)),
    ]
    assert find_near_duplicates(df.limit(0)).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        find_near_duplicates(make_df(spark, [], VECTORS_SCHEMA), threshold=93)
