"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from worthline.queries.listing import QUERIES

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "64",
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        QUERIES[name](spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield explain
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("html_table_scan", 0),
        ("check_structure", 0),
        ("response_classify", 1),
        ("profile_current", 1),
        ("statement_ratios", 1),
        ("load_reconcile", 1),
        ("snapshot_long", 2),
        ("quality_score", 2),
        ("point_in_time_earnings", 2),
        ("request_pacing_audit", 2),
        ("dcf_sensitivity", 3),
        ("reverse_dcf", 3),
    ],
)
def test_plans_are_parallel_and_jvm_only_with_expected_shuffle_count(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InPandas|InArrow", plan
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("price_risk")
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "ticker",
        "current_price",
        "fmp_fetch_date",
        "load_ts",
    ]
    assert "GreaterThan(current_price,0" in plan


@pytest.mark.parametrize("name", ["response_classify", "snapshot_long"])
def test_response_bodies_are_not_shuffled(plan_of, name):
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan_of(name))
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)


def test_html_page_is_parsed_once(plan_of):
    assert plan_of("universe_project").count("regexp_replace(html") == 1
