"""Tests for distributed ordering and skew-handling operators, checked against plain Python."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc

from tests.rows import collect_sorted_rows, make_df_from_ddl
from worthline.operators import joins
from worthline.operators.ordering import exact_median, with_row_index, with_sums_before
from worthline.operators.rows import keep_first, keep_last

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = random.Random(1)
ROWS = [
    (
        row_id,
        _random.choice(["hot"] * 6 + ["a", "b", None]),
        _random.choice([0, _random.randrange(90)]),
    )
    for row_id in range(600)
] + [(600, "alone", 5)]


@pytest.fixture
def df():
    return make_df_from_ddl("id int, sector string, value int", ROWS).repartition(5)


def test_row_index_follows_sort_order(df):
    indexed_df = with_row_index(df, [desc("value"), "id"], "place")
    expected = [row[0] for row in sorted(ROWS, key=lambda row: (-row[2], row[0]))]
    assert collect_sorted_rows(indexed_df, "place", "id") == list(enumerate(expected))


def test_prefix_sums_include_only_strictly_preceding_rows_per_group(df):
    sums_df = with_sums_before(
        df, ["value"], col("id"), {"overall": (), "own": ["sector"]}
    )
    expected = [
        (
            row_id,
            sum(n for n, _, v in ROWS if v < value),
            sum(n for n, s, v in ROWS if v < value and s == sector),
            sum(n for n, s, _ in ROWS if s == sector),
        )
        for row_id, sector, value in ROWS
    ]
    assert collect_sorted_rows(sums_df, "id", "overall", "own", "own_total") == expected


@pytest.mark.parametrize("column", ["id", "value"])
def test_medians_are_exact(df, column):
    groups = {}
    for row in df.collect():
        groups.setdefault(row.sector, []).append(row[column])
    medians = exact_median(df, ["sector"], column, "median").collect()
    assert {s: (n, median) for s, n, median in medians} == {
        sector: (len(values), statistics.median(values))
        for sector, values in groups.items()
    }


def test_empty_input_returns_empty_output(df):
    empty_df = df.filter("id < 0")
    assert with_row_index(empty_df, ["id"], "place").count() == 0
    assert exact_median(empty_df, ["sector"], "value", "median").count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_does_not_depend_on_partitioning(partitions):
    rows = [
        ("k", 1, "first"),
        ("k", 2, None),
        ("k", 2, "z"),
        ("k", 2, "é"),
        (None, 5, "x"),
    ]
    partitioned_df = make_df_from_ddl(
        "key string, place int, name string", rows
    ).repartition(partitions)
    assert collect_sorted_rows(keep_first(partitioned_df, ["key"], ["place"])) == [
        (None, 5, "x"),
        ("k", 1, "first"),
    ]
    assert collect_sorted_rows(keep_last(partitioned_df, ["key"], ["place"])) == [
        (None, 5, "x"),
        ("k", 2, "é"),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_skew_safe_join_matches_left_join_for_both_strategies(
    df, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    lookup_df = make_df_from_ddl(
        "sector string, mark int", [("hot", 1), ("a", 2), ("unused", 3), (None, 4)]
    )
    expected_marks = {"hot": 1, "a": 2}
    assert collect_sorted_rows(
        joins.skew_safe_left_join(df, lookup_df, ["sector"]), "id", "mark"
    ) == [(row_id, expected_marks.get(sector)) for row_id, sector, _ in ROWS]
