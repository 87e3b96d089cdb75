"""Tests for peer comparisons, checked against brute-force references."""

import random
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import connect
from tests.rows import day, frame, collect_sorted_rows, make_df_from_ddl
from worthline.operators import joins, neighbours, peers
from worthline.operators.components import connected_components
from worthline.operators.issuers import group_by_issuer
from worthline.queries.peers import nearest_peers, ratio_quantile_bands
from worthline.queries.sql import load_sql
from worthline.schemas.bronze import COMPANY_PROFILE, RATIOS_TTM


def brute_force_neighbours(names, points, k):
    expected = []
    for name, point in zip(names, points):
        candidates = sorted(zip(np.linalg.norm(points - point, axis=1), names))
        nearest = [pair for pair in candidates[: k + 1] if pair[1] != name][:k]
        expected += [
            (name, n, peer, pytest.approx(d)) for n, (d, peer) in enumerate(nearest, 1)
        ]
    return sorted(expected, key=lambda row: row[:2])


@pytest.mark.parametrize("size", [0, 1, 4, 1500])
def test_neighbours_are_exact_with_duplicate_coplanar_and_outlier_points(
    many_partitions, size
):
    points = np.random.default_rng(4).standard_t(2, (size, 3))
    points[::3] = 0
    points[1::7] = points[1::7].round()
    points[2::5, 0] = 1
    names = [f"T{i}" for i in range(size)]
    rows = [(name, *point) for name, point in zip(names, points.tolist())]
    result_df = neighbours.find_nearest_neighbours(
        make_df_from_ddl("t string, x double, y double, z double", rows), "t", 5
    )
    assert collect_sorted_rows(result_df) == brute_force_neighbours(names, points, 5)


def test_neighbours_are_exact_when_a_cell_spans_multiple_blocks(monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELLS", 2)
    points = np.random.default_rng(5).normal(size=(1500, 2)).round(2)
    names = [f"T{i}" for i in range(len(points))]
    rows = [(name, *point) for name, point in zip(names, points.tolist())]
    result_df = neighbours.find_nearest_neighbours(
        make_df_from_ddl("t string, x double, y double", rows), "t", 3
    )
    assert collect_sorted_rows(result_df) == brute_force_neighbours(names, points, 3)


def test_nearest_peers_use_clamped_standardized_ratios(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    features = (
        connect(dataset_dir)
        .sql(load_sql("standardized_traits"))
        .df()
        .set_index("ticker")
    )
    expected = brute_force_neighbours(list(features.index), features.to_numpy(), 5)
    assert collect_sorted_rows(nearest_peers(spark, dataset_dir)) == expected


def test_constant_feature_standardizes_to_zero():
    rows = [(f"T{n}", 0.1, 0.7 * n, 0.3, None if n == 7 else 9.0) for n in range(8)]
    ddl = "ticker string, " + ", ".join(
        f"{name} double" for name in peers.FEATURE_RANGES
    )
    features_df = peers.standardized_traits(make_df_from_ddl(ddl, rows).repartition(3))
    assert (
        collect_sorted_rows(features_df, "gross_margin", "roa", "debt_to_equity")
        == [(0.0, 0.0, 0.0)] * 7
    )


@pytest.mark.parametrize(("length", "broadcast_rows"), [(120, 1000), (3, 0)])
def test_issuer_grouping_follows_transitive_links(monkeypatch, length, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    chain = [f"C{i:03}" for i in range(length)]
    random.Random(6).shuffle(chain)
    star = [f"S{i:02}" for i in range(60)]
    rows = [
        *(
            {"ticker": t, "company_name": f"n{i // 2}", "website": f"w{(i + 1) // 2}"}
            for i, t in enumerate(chain)
        ),
        *(
            {"ticker": t.lower(), "website": " Shared" if t < "S30" else "shared"}
            for t in star
        ),
        {"ticker": "X", "company_name": "shared", "website": " "},
        {"ticker": "Y", "website": ""},
        {"ticker": " ", "company_name": "n0", "website": "shared"},
    ]
    groups = [chain, star, ["X"], ["Y"]]
    assert collect_sorted_rows(
        group_by_issuer(frame(COMPANY_PROFILE, *rows))
    ) == sorted(
        (ticker, min(group), len(group)) for group in groups for ticker in group
    )


def test_long_chain_forms_one_connected_component(spark):
    edges_df = spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    [component] = connected_components(edges_df).groupBy("component").count().collect()
    assert component["count"] == 5001


def test_tickers_without_links_are_their_own_issuers():
    assert collect_sorted_rows(group_by_issuer(frame(COMPANY_PROFILE, {}))) == [
        ("AAA", "AAA", 1)
    ]


def test_sigma_clipping_iterates_and_keeps_boundary_values():
    pe_by_sector = {
        "close": [20.0] * 9 + [20.000001],
        "edge": [0.1] * 9 + [7.3],
        "equal": [3.3] * 7,
        "nested": [10.0, 11.0] * 10 + [10.0**power for power in (2, 4, 6, 8)],
    }
    rows = [
        (sector, pe) for sector, values in pe_by_sector.items() for pe in values
    ] + [("equal", -1.0)]
    clipped_df = peers.sigma_clip_sector_multiple(
        make_df_from_ddl("sector string, pe_ratio double", rows)
    )
    assert collect_sorted_rows(clipped_df) == [
        ("close", 10, 10, 0, pytest.approx(20), pytest.approx(3e-7)),
        ("edge", 10, 10, 0, pytest.approx(0.82), pytest.approx(2.16)),
        ("equal", 7, 7, 0, pytest.approx(3.3), 0),
        ("nested", 24, 20, 4, pytest.approx(10.5), pytest.approx(0.5)),
    ]


def test_quantile_bands_are_observed_values_within_rank_tolerance(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    ratios = (
        connect(dataset_dir)
        .sql(load_sql("clean_ratios"))
        .df()
        .sort_values("preference")
    )
    ratios["quarter"] = ratios.fmp_fetch_date.dt.to_period("Q").dt.start_time.dt.date
    by_quarter = ratios.drop_duplicates(["ticker", "quarter"]).groupby("quarter")
    bands = ratio_quantile_bands(spark, dataset_dir).collect()
    assert len(bands) == len(by_quarter) * len(peers.QUANTILE_METRICS)
    for quarter, metric, company_count, *estimates in bands:
        values = by_quarter.get_group(quarter)[metric].dropna()
        assert company_count == len(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9), map(float, estimates)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.01) * company_count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * company_count - 1


def test_quantile_bands_deduplicate_tickers_and_preserve_decimal_precision():
    max_decimal = Decimal("999999999999.999999")
    rows = [{"roe": 1}] * 5 + [{"roe": max_decimal, "fmp_fetch_date": day(90)}]
    bands_df = peers.estimate_quantile_bands(frame(RATIOS_TTM, *rows))
    assert collect_sorted_rows(bands_df) == [
        (day(1), "roe", 1, max_decimal, max_decimal, max_decimal)
    ]
