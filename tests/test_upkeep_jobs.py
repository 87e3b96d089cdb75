"""Tests for the registry, gap backfill, API key purge and data mart jobs, including reruns."""

from dataclasses import replace

import pytest

from tests.rows import (
    day,
    frame,
    write_input_file,
    make_timestamp,
    make_page,
    make_response,
    collect_sorted_rows,
    make_statements,
)
from worthline import cli
from worthline.operators.responses import fullest_answers
from worthline.operators.statement_audit import find_missing_years
from worthline.operators.statements import accepted
from worthline.plans import gaps
from worthline.plans.bronze import load_days
from worthline.plans.fetch import Pull
from worthline.plans.mart import UNKNOWN_COMPANY_KEY, build_mart
from worthline.plans.purge import purge_api_keys, find_unmasked_copies
from worthline.plans.registry import load_registry
from worthline.queries.bronze import statement_backfill
from worthline.schemas import bronze, gold
from worthline.sources.transport import Pacing, replay_transport

PULL = Pull(day(1), "gaps", "https://p/", pacing=Pacing(pause_seconds=0, lanes=1))
# These API keys are dummy values.
ROWS_WITH_API_KEYS = [
    {"request_url": "u?apikey=one&apikey=two", "error_message": "'apikey=one'"},
    {"request_url": "u?apikey=one", "run_ts": make_timestamp(5)},
    {"request_url": "u?apikey=***"},
]


def warehouse_cli_args(warehouse):
    return ["--warehouse", warehouse.root, "--schema-prefix", warehouse.schema_prefix]


def test_registry_validates_each_row_and_is_insert_only(warehouse):
    warehouse.replace(
        {bronze.INDEX_TICKERS: frame(bronze.INDEX_TICKERS, {"ticker": "OLD"})}
    )
    pages_df = frame(
        bronze.CONSTITUENT_PAGES,
        make_page(
            ("new", "Newest"),
            ("NEW", "Second"),
            ("", "A"),
            ("", "A"),
            fetched_at=make_timestamp(2),
        ),
        make_page(("NEW", "Older"), ("OLD", "x" * 256), ("OLD", "Renamed")),
    )
    files_df = frame(
        bronze.TICKER_FILES, {"file_name": "mine.csv", "csv_text": "Ticker\nnew\na.b"}
    )
    for load_day in (5, 6):
        load_registry(warehouse, pages_df, files_df, make_timestamp(load_day))
        assert collect_sorted_rows(
            warehouse.read(bronze.TICKER_REGISTRY).drop("load_ts")
        ) == [
            ("A-B", None, "mine.csv", day(5), "inserted"),
            ("NEW", "Newest", "Wikipedia", day(5), "inserted"),
            ("OLD", None, "Wikipedia", day(1), "kept"),
        ]
        quarantined_df = warehouse.read(bronze.QUARANTINED_OFFERS)
        assert collect_sorted_rows(quarantined_df, "page_id", "row_pos", "reason") == [
            (1, 3, "null_ticker"),
            (1, 4, "null_ticker"),
            (2, 2, "too_long"),
        ]


def test_fill_gaps_resumes_after_failure_without_duplicate_loads(
    warehouse, monkeypatch
):
    def make_annual_records(*years):
        return [{"fiscalYear": year, "period": " fy"} for year in years]

    income_table = bronze.INCOME_STATEMENT
    warehouse.replace(
        {
            income_table: frame(
                income_table, {"fiscal_year": "2022"}, {"fiscal_year": "2024"}
            )
        }
    )
    responses = make_response(
        "income", *make_annual_records(2024, 2023, 2023)
    ), make_response("balance", *make_annual_records(2024))
    provider = replay_transport(frame(bronze.API_RESPONSES, *responses))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gaps, "_outcomes", lambda *_: 1 / 0)
        gaps.fill_gaps(warehouse, provider, PULL)

    report_df = gaps.fill_gaps(warehouse, replace(provider, connect=None), PULL)
    assert collect_sorted_rows(report_df.drop("ticker")) == [
        *(("balance_sheet", year, 0, "not_offered") for year in (2022, 2023)),
        ("balance_sheet", 2024, 1, "filled"),
        *(("cashflow", year, 0, "no_data") for year in (2022, 2023, 2024)),
        ("income_statement", 2023, 2, "filled"),
    ]
    assert warehouse.read(bronze.OPEN_GAPS).count() == 5
    log_rows = collect_sorted_rows(
        warehouse.read(bronze.API_RUN_LOG), "endpoint_name", "request_url"
    )
    assert {name: url[-1] for name, url in log_rows} == {
        "balance": "4",
        "cashflow": "4",
        "income": "3",
    }
    assert not any(load_days(warehouse, warehouse.read(bronze.API_RESPONSES)).values())
    assert (len(log_rows), warehouse.read(income_table).count()) == (3, 4)


def test_fill_gaps_batches_writes_across_companies(warehouse, save_sizes):
    income_table = bronze.INCOME_STATEMENT
    tickers = "ABCDE"
    existing_rows = [
        {"ticker": ticker, "fiscal_year": year}
        for ticker in tickers
        for year in ("2022", "2024")
    ]
    warehouse.replace({income_table: frame(income_table, *existing_rows)})
    missing_record = {"fiscalYear": 2023, "period": "FY"}
    responses = (
        make_response("income", missing_record, ticker=ticker) for ticker in tickers
    )
    provider = replay_transport(frame(bronze.API_RESPONSES, *responses))

    report_df = gaps.fill_gaps(
        warehouse, provider, replace(PULL, batch_size=1, batches_per_save=1)
    )
    assert save_sizes == [3, 12]
    filled_rows = collect_sorted_rows(
        report_df.filter("result = 'filled'"), "ticker", "fiscal_year", "rows_added"
    )
    assert filled_rows == [(ticker, 2023, 1) for ticker in tickers]


def test_backfill_ranks_only_responses_for_companies_with_gaps(
    spark, tmp_path, monkeypatch
):
    ranked_responses = []
    missing_record = {"fiscalYear": 2023, "period": "FY"}
    monkeypatch.setattr(
        "worthline.queries.bronze.fullest_answers",
        lambda df: ranked_responses.extend(
            collect_sorted_rows(df, "ticker", "endpoint")
        )
        or fullest_answers(df),
    )
    existing_rows = [
        {"ticker": ticker, "fiscal_year": str(y)}
        for ticker in "AB"
        for y in (2023, 2022, 2024)
    ]
    for table in bronze.STATEMENT_TABLES:
        write_input_file(
            tmp_path,
            table,
            existing_rows[1:] if table == bronze.INCOME_STATEMENT else existing_rows,
        )
    responses = [
        make_response("income", missing_record, {}, ticker="A"),
        *[
            make_response(
                "income",
                missing_record,
                missing_record,
                ticker="A",
                run_ts=make_timestamp(2),
                response_id=2,
            )
        ]
        * 2,
        make_response(
            "income", missing_record, 1, 2, ticker="A", run_ts=make_timestamp(3)
        ),
        make_response("income", *[missing_record] * 3, ticker="A", status=500),
        make_response("balance", missing_record, ticker="A"),
        make_response("income", missing_record, ticker="B"),
    ]
    write_input_file(tmp_path, bronze.API_RESPONSES, responses)

    report_df = statement_backfill(spark, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        ("A", "income_statement", 2023, 2, "filled")
    ]
    assert ranked_responses == [("A", "income")] * 5


def test_finds_missing_years_across_wide_year_range():
    years_per_statement = [(1919, 1983, 2048), (1984, 2047, 2047), ()]
    statements = make_statements(
        *(
            [{"fiscal_year": str(year)} for year in years]
            for years in years_per_statement
        )
    )
    assert collect_sorted_rows(
        find_missing_years(statements.map(accepted)).drop("ticker")
    ) == sorted(
        (
            name,
            year,
            not any(year in other_years for other_years in years_per_statement),
        )
        for name, years in zip(statements._fields, years_per_statement)
        for year in range(1919, 2049)
        if year not in years
    )


def test_purge_reports_exposed_keys_and_remaining_unmasked_copies(warehouse):
    log_table = bronze.API_RUN_LOG
    warehouse.replace({log_table: frame(log_table, *ROWS_WITH_API_KEYS)})
    purge_api_keys(warehouse)
    files = warehouse.read(log_table).inputFiles()
    assert cli.main(["purge-keys", *warehouse_cli_args(warehouse)]) == 1

    assert warehouse.read(log_table).inputFiles() == files
    assert collect_sorted_rows(
        warehouse.read(log_table), "log_id", "request_url", "error_message"
    ) == [
        (1, "u?apikey=***&apikey=***", "'apikey=***'"),
        (2, "u?apikey=***", None),
        (3, "u?apikey=***", None),
    ]
    report_df = warehouse.read(bronze.EXPOSED_KEYS).drop("fingerprint")
    assert collect_sorted_rows(report_df) == [
        (1, make_timestamp(1), make_timestamp(1)),
        (2, make_timestamp(1), make_timestamp(5)),
    ]
    assert find_unmasked_copies(warehouse) == warehouse.superseded(log_table) != []


def test_purge_masks_api_keys_when_importing_history(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_input_file(landing_dir, bronze.API_RUN_LOG, ROWS_WITH_API_KEYS)
    write_input_file(
        landing_dir,
        bronze.API_RESPONSES,
        [make_response("income", url="apikey=one", response_id=1)] * 2,
    )
    assert (
        cli.main(
            ["purge-keys", "--input", str(landing_dir), *warehouse_cli_args(warehouse)]
        )
        == 0
    )
    assert (
        collect_sorted_rows(warehouse.read(bronze.API_RESPONSES), "url")
        == [("apikey=***",)] * 2
    )


def test_company_surrogate_keys_are_stable_as_history_grows(warehouse):
    def make_profile(company_name, fetch_day, ticker="BBB"):
        quote = {
            "company_name": company_name,
            "fmp_fetch_date": day(fetch_day),
            "current_price": 1,
        }
        return quote | {"ticker": ticker}

    def build_company_keys(*profiles):
        build_mart(warehouse, frame(bronze.COMPANY_PROFILE, *profiles), statements)
        return dict(
            collect_sorted_rows(
                warehouse.read(gold.DIM_COMPANY), "company_name", "company_key"
            )
        )

    statement_dates = {"2021": None, "2022": day(1), "2023": day(20)}
    income_rows = [
        {"ticker": "BBB", "fiscal_year": y, "statement_date": d}
        for y, d in statement_dates.items()
    ]
    statements = make_statements([*income_rows, {"ticker": "UNKNOWN"}])
    keys_before = build_company_keys(
        make_profile("First", 10), make_profile("Second", 20)
    )
    keys_after = build_company_keys(
        make_profile("First", 10),
        make_profile("Second", 20),
        make_profile("Other", 5, "AAA"),
    )

    assert (
        keys_before.items() < keys_after.items() and len(set(keys_after.values())) == 4
    )
    assert collect_sorted_rows(
        warehouse.read(gold.FACT_STATEMENT), "fiscal_year", "company_key"
    ) == [
        (2021, keys_after["First"]),
        (2022, keys_after["First"]),
        (2023, keys_after["Second"]),
        (2024, UNKNOWN_COMPANY_KEY),
    ]
    assert warehouse.read(gold.DIM_CALENDAR).count() == 20
