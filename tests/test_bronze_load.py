from decimal import Decimal

import pytest

from tests.rows import day, frame, make_timestamp, make_response, collect_sorted_rows
from worthline.operators import upkeep
from worthline.operators.records import to_bronze_rows, decode_responses
from worthline.plans.bronze import (
    DAILY_TABLES,
    archive_responses,
    compact_income,
    load_days,
    load_responses,
    rebuild_tables,
)
from worthline.schemas import bronze
from worthline.sources.folders import HadoopFileSystem
from worthline.sources.provider import INCOME, PROFILE, RATIOS

RESPONSES = [
    make_response(
        "income",
        {"revenue": 1},
        "junk",
        {"revenue": "N/A"},
        run_ts=make_timestamp(1, 9),
    ),
    make_response("profile", {"price": 5}, run_ts=make_timestamp(1, 3)),
    make_response("income", status=429, fetch_date=day(2), run_ts=make_timestamp(1)),
    make_response(
        "income", {"revenue": 2}, fetch_date=day(2), run_ts=make_timestamp(2)
    ),
]


def make_duplicated_responses(*rows):
    """Return a DataFrame containing each response twice to simulate duplicate delivery."""
    responses_df = frame(bronze.API_RESPONSES, *rows)
    return responses_df.union(responses_df)


def flatten(endpoint, *rows):
    return to_bronze_rows(decode_responses(make_duplicated_responses(*rows)), endpoint)


def assert_fully_loaded(warehouse, first_log_id):
    income_df = warehouse.read(bronze.INCOME_STATEMENT, lineage=True)
    assert collect_sorted_rows(income_df, "response_id", "record_pos", "revenue") == [
        (1, 1, 1),
        (1, 3, None),
        (4, 1, 2),
    ]
    assert warehouse.read(bronze.COMPANY_PROFILE).count() == 1
    assert collect_sorted_rows(warehouse.read(bronze.VALUE_VIOLATIONS), "json_key") == [
        ("revenue",)
    ]
    log_df = warehouse.read(bronze.API_RUN_LOG, lineage=True).dropna(
        subset="response_id"
    )
    assert collect_sorted_rows(log_df, "log_id", "response_id") == list(
        enumerate([2, 1, 3, 4], first_log_id)
    )


def test_load_days_is_idempotent_and_continues_log_id_sequence(warehouse):
    warehouse.replace({bronze.API_RUN_LOG: frame(bronze.API_RUN_LOG, {"log_id": 40})})
    assert (
        load_days(warehouse, make_duplicated_responses(*RESPONSES), [day(1)])[
            bronze.API_RUN_LOG
        ]
        == 2
    )
    inserted_counts = load_days(warehouse, make_duplicated_responses(*RESPONSES))
    assert {table.name: count for table, count in inserted_counts.items() if count} == {
        "income_statement": 1,
        "api_run_log": 2,
    }
    assert_fully_loaded(warehouse, first_log_id=41)


def test_load_interrupted_between_tables_resumes_without_loss_or_duplicates(
    warehouse, monkeypatch
):
    original_rename = HadoopFileSystem.rename

    def fail_on_income_rename(fs, source, target):
        if "income_statement" in target:
            raise OSError("stopped")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "rename", fail_on_income_rename)
        load_days(warehouse, make_duplicated_responses(*RESPONSES))
    assert 0 < sum(map(warehouse.exists, DAILY_TABLES)) < len(DAILY_TABLES)
    load_days(warehouse, make_duplicated_responses(*RESPONSES))
    assert_fully_loaded(warehouse, first_log_id=1)


def test_loads_late_arriving_response_for_already_loaded_day(warehouse):
    table = bronze.INCOME_STATEMENT
    late_response = make_response("income", {"revenue": 3})
    load_responses(warehouse, make_duplicated_responses(*RESPONSES), [table])
    assert load_responses(
        warehouse, make_duplicated_responses(*RESPONSES, late_response), [table]
    ) == {table: 1}


def test_run_log_masks_api_keys_before_truncating(warehouse):
    # The API key is a dummy test value.
    url = "x" * 990 + "apikey=" + "secret" * 9 + "&more"
    rows = make_response("income", url=url, error="e" * 2500), make_response("income")
    load_responses(warehouse, make_duplicated_responses(*rows), [bronze.API_RUN_LOG])
    failed_row, empty_row = (
        warehouse.read(bronze.API_RUN_LOG).orderBy("log_id").collect()
    )
    assert (failed_row.request_url[990:], len(failed_row.error_message)) == (
        "apikey=***",
        2000,
    )
    assert (empty_row.success_flag, empty_row.error_message) == (False, "empty")


def test_invalid_values_do_not_drop_rows():
    record = {
        "companyName": "x" * 256,
        "name": "short",
        "sector": 7,
        "isEtf": "unknown",
    }
    profile_df = flatten(
        PROFILE,
        make_response("profile", record, {}),
        make_response("profile", None, {}),
    )
    assert collect_sorted_rows(profile_df, "company_name", "sector", "is_etf") == [
        (None, "7", None)
    ]
    assert flatten(INCOME, make_response("income", None, {}, {})).count() == 2


def test_roe_and_roa_use_latest_valid_statements_from_same_pull():
    ratios_df = flatten(
        RATIOS,
        make_response("ratios", {}),
        make_response("ratios", {}, fetch_date=day(2)),
        make_response("income", {"netIncome": 9}),
        make_response("income", {"netIncome": 2}, {"netIncome": 7}),
        make_response("income", "junk", {"netIncome": 5}),
        make_response("balance", {"totalEquity": -3, "totalAssets": 0}),
    )
    assert collect_sorted_rows(ratios_df, "response_id", "roe", "roa") == [
        (1, Decimal("-0.666667"), None),
        (2, None, None),
    ]


def test_rebuild_overwrites_data_tables_and_preserves_run_log(warehouse):
    tables = (bronze.INCOME_STATEMENT, bronze.CASHFLOW, bronze.API_RUN_LOG)
    warehouse.replace({table: frame(table, {"ticker": "OLD"}) for table in tables})
    rebuild_tables(warehouse, make_duplicated_responses(*RESPONSES))
    stored_tickers = [
        collect_sorted_rows(warehouse.spark.table(warehouse.sql_name(t)), "ticker")
        for t in tables
    ]
    assert stored_tickers == [[("AAA",)] * 3, [], [("OLD",)]]


def test_rearchiving_overwrites_only_matching_run(warehouse):
    initial_responses = [
        make_response("income", body=body, run_id=run_id)
        for run_id, body in [("", ""), ("b", "x"), ("b", "y")]
    ]
    assert (
        archive_responses(warehouse, make_duplicated_responses(*initial_responses)) == 3
    )
    archive_responses(
        warehouse,
        make_duplicated_responses(
            make_response("income", body=None, run_id="b", response_id=9)
        ),
    )
    assert collect_sorted_rows(
        warehouse.read(bronze.RAW_PAYLOAD), "run_id", "body"
    ) == [("", ""), ("b", None)]


def test_compaction_deduplicates_refetches_and_is_idempotent(warehouse):
    fetches = [(1, 10), (1, 10), (5, 10), (3, 11)]
    income_df = frame(
        bronze.INCOME_STATEMENT,
        *({"fmp_fetch_date": day(d), "revenue": r} for d, r in fetches)
    )
    compact_income(warehouse, income_df)
    compacted_df = warehouse.read(bronze.COMPACTED_INCOME)
    assert collect_sorted_rows(
        compacted_df, "revenue", "first_fetch_date", "last_fetch_date", "copies"
    ) == [
        (10, day(1), day(5), 3),
        (11, day(3), day(3), 1),
    ]
    assert collect_sorted_rows(
        upkeep.merge_observations(compacted_df)
    ) == collect_sorted_rows(compacted_df)


def test_duplicate_metrics_distinguish_exact_duplicates_reloads_and_conflicts():
    rows = [
        {},
        {},
        {"load_ts": make_timestamp(2)},
        {"period": None},
        {"period": None, "revenue": 1},
    ]
    dfs_by_table = {
        t: frame(t, *table_rows)
        for t, table_rows in [(bronze.INCOME_STATEMENT, rows), (bronze.RATIOS_TTM, [])]
    }
    assert collect_sorted_rows(upkeep.compute_duplicate_metrics(dfs_by_table)) == [
        ("income_statement", 5, 4, 2, 3, 1),
        ("ratios_ttm", 0, 0, 0, 0, 0),
    ]
