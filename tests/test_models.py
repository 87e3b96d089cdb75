"""Model tests using held-out years, NumPy reference implementations and injected errors."""

import numpy as np
import pytest

from tests.compare import connect
from tests.rows import (
    collect_by_ticker,
    collect_sorted_rows,
    make_statements,
    make_df_from_ddl,
)
from worthline.models.anomalies import score_statements
from worthline.models.clusters import cluster_points
from worthline.models.fair_multiple import estimate_fair_multiples
from worthline.models.forecasts import forecast_growth, forecast_losses
from worthline.operators.statements import Statements, accepted, build_yearly_history
from worthline.queries import models
from worthline.queries.sql import load_sql
from worthline.session import checkpoint
from worthline.sources.dataset import Dataset


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(data_dir, request):
    return str(data_dir / request.param)


def query_next_year_pairs(folder):
    return connect(folder).sql(f"""
        WITH years AS (FROM ({load_sql("statement_history")}) WHERE period = 'FY')
        SELECT x.ticker, x.fiscal_year, x.revenue, y.net_income < 0 AS loss,
            if(y.revenue > 0, greatest(-0.5, least(0.5, y.revenue / x.revenue - 1)), NULL) AS growth
        FROM years x LEFT JOIN years y ON y.ticker = x.ticker AND y.fiscal_year = x.fiscal_year + 1
        ORDER BY ALL
        """)


def test_growth_forecasts_outperform_constant_baseline(spark, folder):
    *keys, predicted, actual = zip(
        *collect_sorted_rows(models.growth_forecast_model(spark, folder))
    )
    held_out = query_next_year_pairs(folder).filter(
        "fiscal_year >= 2022 AND revenue > 0"
    )
    *expected_keys, expected = zip(
        *held_out.select("ticker, fiscal_year, growth").fetchall()
    )
    assert keys == expected_keys and actual == pytest.approx(expected)

    predicted = np.array(predicted, float)
    actual = np.array(actual, float)
    assert (np.abs(predicted) <= 0.5).all()
    assert np.nanmean(np.abs(predicted - actual)) <= 0.95 * np.nanmean(
        np.abs(0.05 - actual)
    )


def test_loss_probabilities_meet_auc_and_brier_score_thresholds(spark, folder):
    rows = collect_sorted_rows(models.loss_risk_model(spark, folder))
    year_pairs = query_next_year_pairs(folder)
    held_out = year_pairs.filter("fiscal_year >= 2022").select(
        "ticker, fiscal_year, loss"
    )
    assert [
        (ticker, year, is_loss) for ticker, year, _, is_loss in rows
    ] == held_out.fetchall()
    assert all(0 <= row[2] <= 1 for row in rows)

    probability, is_loss = map(
        np.array, zip(*(row[2:] for row in rows if row[3] is not None))
    )
    [(base_rate,)] = (
        year_pairs.filter("fiscal_year <= 2021").aggregate("avg(loss::INT)").fetchall()
    )
    assert (probability[is_loss][:, None] > probability[~is_loss]).mean() >= 0.85
    assert ((probability - is_loss) ** 2).mean() <= 0.75 * (
        (base_rate - is_loss) ** 2
    ).mean()


@pytest.mark.parametrize("forecast", [forecast_growth, forecast_losses])
def test_forecasts_do_not_depend_on_future_data_or_partitioning(
    spark, data_dir, forecast
):
    history_df = checkpoint(
        build_yearly_history(Statements.of(Dataset(spark, data_dir / "sf0.01").read))
    )
    full_rows = collect_sorted_rows(forecast(history_df).where("fiscal_year = 2022"))
    truncated_rows = collect_sorted_rows(
        forecast(history_df.where("fiscal_year <= 2022").repartition(5, "ticker"))
    )
    assert [row[:3] for row in truncated_rows] == [row[:3] for row in full_rows]


def test_forecasts_use_defaults_without_training_rows_or_features():
    history_df = build_yearly_history(make_statements([{"revenue": 5}]))
    assert collect_sorted_rows(forecast_growth(history_df)) == [
        ("AAA", 2024, 0.05, None)
    ]
    assert collect_sorted_rows(forecast_losses(history_df)) == [
        ("AAA", 2024, 0.5, None)
    ]


def test_forecasts_from_single_training_row():
    income = [
        {"fiscal_year": str(y), "revenue": r, "net_income": 1}
        for y, r in [(2021, 10), (2022, 11)]
    ]
    history_df = build_yearly_history(make_statements(income))
    assert forecast_growth(history_df).first().predicted_growth == pytest.approx(0.1)
    assert forecast_losses(history_df).first().loss_probability == 0


def test_fair_multiples_match_least_squares_even_with_collinear_features():
    rng = np.random.default_rng(7)
    rows = []
    expected = {}
    for sector, size in {"plain": 40, "twins": 12, "flat": 10, "small": 9}.items():
        features = rng.normal(0.3, 0.6, (size, 3)).round(6)
        if sector == "twins":
            features[:, 1] = features[:, 0]
        if sector == "flat":
            features[:, [0, 2]] = 0.1, 77
        multiples = rng.lognormal(size=size)
        tickers = [f"{sector}{number}" for number in range(size)]
        rows += [
            (t, sector, ps, *x)
            for t, ps, x in zip(tickers, multiples.tolist(), features.tolist())
        ]
        design_matrix = np.column_stack(
            [np.ones(size), features.clip([-1, -1, 0], [1, 1, 5])]
        )
        if size >= 10:
            fitted = (
                design_matrix
                @ np.linalg.lstsq(design_matrix, np.log(multiples), rcond=None)[0]
            )
            expected |= zip(tickers, np.exp(fitted))
    ddl = """ticker string, sector string, ps_ratio double, gross_margin double, net_margin double,
        debt_to_equity double"""
    estimates_df = estimate_fair_multiples(make_df_from_ddl(ddl, rows).repartition(3))
    assert collect_by_ticker(estimates_df, "fair_ps") == pytest.approx(
        expected, rel=1e-9
    )


def best_kmeans_cost(points, k):
    costs = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(100):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


def test_clustering_cost_is_close_to_converged_kmeans(spark, folder):
    features = (
        connect(folder).sql(load_sql("standardized_traits")).df().set_index("ticker")
    )
    assignments = (
        models.peer_clusters(spark, folder)
        .toPandas()
        .set_index("ticker")
        .loc[features.index]
    )
    assert set(assignments.cluster_id) == set(range(8))
    offsets = features - features.groupby(assignments.cluster_id).transform("mean")
    assert assignments.distance.to_numpy() == pytest.approx(
        np.linalg.norm(offsets, axis=1)
    )
    assert (assignments.distance**2).sum() <= 1.1 * best_kmeans_cost(
        features.to_numpy(), 8
    )
    centroids = features.groupby(assignments.cluster_id).mean().to_numpy()
    nearest = np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert list(nearest) == list(assignments.cluster_id)


def test_clusters_do_not_depend_on_partitioning(many_partitions):
    coordinates = np.random.default_rng(3).normal(size=(1_000, 2)).tolist()
    points_df = make_df_from_ddl(
        "id int, x double, y double",
        [(n, *point) for n, point in enumerate(coordinates)],
    )
    assert collect_sorted_rows(
        cluster_points(points_df, "id", 3)
    ) == collect_sorted_rows(cluster_points(points_df.repartition(5), "id", 3))


@pytest.mark.parametrize("places", [0, 1, 3, 9])
def test_cluster_count_is_min_of_k_and_distinct_points(places):
    rows = [
        (f"T{point_index}-{copy_index}", 10.0**point_index)
        for point_index in range(places)
        for copy_index in range(1 + 50 // 9**point_index)
    ]
    points_df = make_df_from_ddl("ticker string, x double", rows)
    labels = collect_by_ticker(cluster_points(points_df, "ticker"), "cluster_id")
    assert set(labels.values()) == set(range(min(places, 8)))
    assert len({(x, labels[ticker]) for ticker, x in rows}) == places
    assert (
        collect_by_ticker(
            cluster_points(points_df.repartition(3), "ticker"), "cluster_id"
        )
        == labels
    )


def test_injected_errors_are_detected_and_classified():
    rng, rows = np.random.default_rng(8), {}
    for company in range(40):
        revenue = rng.lognormal(20, 1.5)
        margin = rng.uniform(0.03, 0.2)
        for year in range(2017, 2025):
            revenue *= rng.lognormal(0.05, 0.08)
            profit = int(revenue * margin * rng.normal(1, 0.6))
            capex = -int(revenue * 0.05)
            rows[company, year] = {
                "ticker": f"T{company}",
                "fiscal_year": str(year),
                "revenue": int(revenue),
                "gross_profit": int(revenue * 3 * margin),
                "total_assets": int(revenue * rng.uniform(1.5, 2)),
                "net_income": profit,
                "eps": round(profit / 1e6, 4),
                "weighted_avg_shares_diluted": 1_000_000,
                "operating_cash_flow": 2 * profit,
                "capital_expenditure": capex,
                "free_cash_flow": 2 * profit + capex,
            }
    # Inject synthetic errors.
    rows[1, 2024]["total_assets"] //= 1000
    rows[2, 2020]["revenue"] *= 1_000_000
    rows[3, 2019]["capital_expenditure"] *= -1
    rows[4, 2017]["revenue"] *= -1
    rows[5, 2022]["weighted_avg_shares_diluted"] *= 30
    rows[6, 2021] = {"ticker": "T6", "fiscal_year": "2021", "revenue": 0}

    clean_statements = make_statements(*[list(rows.values())] * 3).map(accepted)
    scored_df = score_statements(
        clean_statements,
        make_df_from_ddl("ticker string, sector string", [("T1", "Tiny")]),
    )
    assert scored_df.dropna(subset="anomaly_score").count() == len(rows)
    assert collect_sorted_rows(
        scored_df.dropna(subset="anomaly"),
        "ticker",
        "fiscal_year",
        "anomaly",
        "suspect",
    ) == [
        ("T1", 2024, "unit_error", "total_assets"),
        ("T2", 2020, "unit_error", "revenue"),
        ("T3", 2019, "flipped_sign", "capital_expenditure"),
        ("T4", 2017, "flipped_sign", "revenue"),
        ("T5", 2022, "implausible_jump", "weighted_avg_shares_diluted"),
    ]
