import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_df, get_physical_plan
from worthline.llm.queries import whitened_embeddings
from worthline.llm.spectrum import pivoted_cholesky, compute_principal_axes
from worthline.llm.whitening import fit_whitening, whiten

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_correlated_points(num_rows, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def scatter_matrix(points):
    centred = points - points.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize(
    ("rows", "dimensions"), [(300, 64), (50, 7), (5, 33), (2, 2), (9, 1)]
)
def test_principal_axes_match_numpy_eigh(rows, dimensions):
    scatter = scatter_matrix(make_correlated_points(rows, dimensions))
    rank = min(rows - 1, dimensions)
    eigenvalues, axes = compute_principal_axes(scatter)
    expected_eigenvalues, expected_axes = np.linalg.eigh(scatter)
    assert eigenvalues == pytest.approx(expected_eigenvalues[::-1][:rank], rel=1e-8)
    assert np.abs(axes @ expected_axes[:, ::-1][:, :rank]) == pytest.approx(
        np.eye(rank), abs=1e-9
    )
    assert axes @ axes.T == pytest.approx(np.eye(rank), abs=1e-13)


def test_cholesky_factor_is_triangular_in_pivot_order_and_truncated_to_rank():
    scatter = scatter_matrix(make_correlated_points(5, 9))
    factor = pivoted_cholesky(scatter)
    assert factor @ factor.T == pytest.approx(scatter)
    assert (factor == 0).sum(axis=0).tolist() == [0, 1, 2, 3]
    assert factor[:, 0].max() == pytest.approx(math.sqrt(scatter.diagonal().max()))


def test_small_eigenvalues_retain_precision_with_mixed_scales():
    scales = np.array([1e-3, 1e2, 1.0, 1e-1])
    points = make_correlated_points(100, 4)
    eigenvalues, _ = compute_principal_axes(scatter_matrix(points * scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(scatter_matrix(points)) * scales.prod() ** 2
    )


def test_whitening_yields_identity_covariance_with_large_offset(spark, many_partitions):
    points = make_correlated_points(400, 6) + 1e8
    vectors_df = make_df(
        spark, list(enumerate(points.tolist())), VECTORS_SCHEMA
    ).repartition(7)
    model = fit_whitening(vectors_df)
    whitened = np.array([row.whitened for row in whiten(vectors_df, model).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6), abs=1e-9)
    assert model.identity_error < 1e-9 and model.explained.sum() == pytest.approx(1)


def test_whitening_handles_edge_case_rows_and_columns(spark):
    # The corners of a square have two equal eigenvalues. Two corners omit their trailing zeros.
    square = [[], [2.0], [0.0, 2.0], [2.0, 2.0]]
    embeddings = [*square, *[[2.0, -0.0]] * 20, *INVALID_VECTORS]
    rows = [(None, vector, "old", 7, 8) for vector in embeddings]
    vectors_df = make_df(
        spark, rows, f"{VECTORS_SCHEMA}, whitened string, vector int, `a.b` int"
    )
    model = fit_whitening(vectors_df)
    assert (model.count, model.variances.tolist()) == (4, [1.0, 1.0])

    result_df = whiten(vectors_df, model)
    assert (
        result_df.columns == vectors_df.columns
        and "Exchange" not in get_physical_plan(result_df)
    )
    corners = [[-1.0, -1.0], [1.0, -1.0], [-1.0, 1.0], [1.0, 1.0]]
    assert [row.whitened for row in result_df.collect()] == corners + corners[
        1:2
    ] * 20 + [None] * 4
    assert (
        whiten(make_df(spark, [(1, [1.0] * 3)], VECTORS_SCHEMA), model).first().whitened
        is None
    )


@pytest.mark.parametrize(
    "given", [[], INVALID_VECTORS, [[0.1, 0.2]] * 3, [[]]], ids=len
)
def test_zero_variance_yields_no_components(spark, tmp_path, given):
    make_df(spark, list(enumerate(given)), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, tmp_path).collect() == []


def test_deviation_overflowing_long_is_reported_as_wide_deviation(spark, tmp_path):
    rows = [(1, [0.0]), (2, [2.0**30])]
    make_df(spark, rows, VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    report = sorted(whitened_embeddings(spark, tmp_path).collect())
    assert [(row.deviation, row.wide_deviation) for row in report] == [
        (None, 2**76)
    ] * 2
    assert [row.whitened for row in report] == pytest.approx([-1, 1])


def test_report_matches_numpy_reference(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.01" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    quantized = np.floor(256 * np.array(embeddings["embedding"].to_pylist())).astype(
        np.int64
    )
    distinct = np.unique(quantized, axis=0)
    eigenvalues, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0))
        @ axes[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )

    report_df = whitened_embeddings(spark, data_dir / "sf0.01").orderBy(
        "vec_id", "component"
    )
    actual = {
        name: np.reshape(column, (-1, 4))
        for name, column in report_df.toPandas().items()
    }
    assert actual["whitened"] * np.sign(
        actual["whitened"][0] * expected[0]
    ) == pytest.approx(expected)
    assert actual["explained"][-1] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum()
    )
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["n"] == len(distinct)).all() and (
        actual["component"] == [1, 2, 3, 4]
    ).all()
    assert actual["identity_error"].max() < 1e-12
