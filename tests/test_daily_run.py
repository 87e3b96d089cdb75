"""Test the daily pipeline and CLI using only a constituent page and API responses as input."""

from contextlib import suppress
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    day,
    frame,
    write_input_file,
    make_page,
    make_response,
    collect_sorted_rows,
)
from worthline import cli
from worthline.operators.checks import CheckFailed, require
from worthline.plans import bronze as bronze_plans
from worthline.plans import daily, universe
from worthline.plans.fetch import Pull, fetch_requests
from worthline.schemas import bronze, gold, silver
from worthline.session import get_shared_folder
from worthline.sources.dataset import Dataset
from worthline.sources.transport import replay_transport
from worthline.streaming.responses import ingest, keep_ratios

ANNUAL_RECORD = {"fiscalYear": 2024, "period": "FY", "reportedCurrency": "USD"}
QUOTE = {"price": 5, "currency": "USD", "isEtf": False, "isActivelyTrading": True}
PAGES = [make_page(("a.b", "Listed"))]
RESPONSES = [
    make_response(endpoint, record, ticker=ticker)
    for ticker in ("A-B", "UNLISTED")
    for endpoint, record in [
        ("profile", QUOTE),
        ("income", ANNUAL_RECORD | {"weightedAverageShsOutDil": 100}),
        ("balance", ANNUAL_RECORD | {"netDebt": 0}),
        ("cashflow", ANNUAL_RECORD | {"freeCashFlow": 100}),
    ]
]


def test_interrupted_run_resumes_and_failed_run_preserves_gold(warehouse, monkeypatch):
    pages_df = frame(bronze.CONSTITUENT_PAGES, *PAGES)
    responses_df = frame(bronze.API_RESPONSES, *RESPONSES)
    with monkeypatch.context() as patch, pytest.raises(CheckFailed):
        patch.setattr(daily, "build_silver", lambda *_: require(False, "stopped"))
        daily.run_daily_pipeline(warehouse, "monday", pages_df, responses_df)
    assert not warehouse.exists(gold.RANKING)

    assert daily.run_daily_pipeline(warehouse, "monday", pages_df, responses_df) == [
        "silver",
        "gold",
    ]
    assert daily.run_daily_pipeline(warehouse, "monday", pages_df, responses_df) == []
    with pytest.raises(CheckFailed):
        empty_page_df = frame(bronze.CONSTITUENT_PAGES, make_page(page_id=2))
        daily.run_daily_pipeline(warehouse, "tuesday", empty_page_df, responses_df)

    assert collect_sorted_rows(
        daily.ranked_companies(warehouse), "ticker", "overall_rank"
    ) == [("A-B", 1)]
    assert warehouse.read(bronze.API_RUN_LOG).count() == len(RESPONSES)
    assert warehouse.read(bronze.RAW_PAYLOAD).count() == len(RESPONSES)


def test_universe_failure_keeps_loaded_responses_and_skips_downstream_jobs(
    warehouse, monkeypatch
):
    inputs = frame(bronze.CONSTITUENT_PAGES, *PAGES), frame(
        bronze.API_RESPONSES, *RESPONSES
    )
    executed_jobs = []
    for job in ("load_offer", "build_silver", "silver_inputs", "build_gold"):
        monkeypatch.setattr(
            daily, job, lambda *_, job=job: executed_jobs.append(job) or ()
        )
    monkeypatch.setattr(
        daily, "load_universe", lambda *_: require(False, "no valid page")
    )
    with pytest.raises(CheckFailed, match="no valid page"):
        daily.run_daily_pipeline(warehouse, "monday", *inputs)
    assert executed_jobs == ["load_offer"]

    monkeypatch.setattr(daily, "load_universe", lambda *_: None)
    assert daily.run_daily_pipeline(warehouse, "monday", *inputs) == [
        "universe",
        "silver",
        "gold",
    ]


def test_subsequent_runs_are_incremental_without_data_loss(
    warehouse, tmp_path, monkeypatch
):
    def run_and_get_new_partitions(run_id, *rows):
        existing_paths = set(tmp_path.glob("warehouse/bronze/*/version=*/load=*/*"))
        decoded_counts.clear()
        pages_df = frame(bronze.CONSTITUENT_PAGES, *PAGES)
        assert daily.run_daily_pipeline(
            warehouse, run_id, pages_df, frame(bronze.API_RESPONSES, *rows)
        )
        new_paths = (
            set(tmp_path.glob("warehouse/bronze/*/version=*/load=*/*")) - existing_paths
        )
        return {
            (path.parts[-4], path.name[-10:]) for path in new_paths if path.is_dir()
        }

    def decode_spy(responses_df, *args):
        decoded_counts.append(responses_df.count())
        return original_decode(responses_df, *args)

    decoded_counts = []
    original_decode = bronze_plans.decode_responses
    monkeypatch.setattr(bronze_plans, "decode_responses", decode_spy)
    roe_inputs = [
        make_response("income", {"netIncome": 1}),
        make_response("balance", {"totalEquity": 4}),
    ]
    first_batch = RESPONSES + roe_inputs
    run_and_get_new_partitions("monday", *first_batch)
    assert warehouse.exists(gold.SECTOR_DASHBOARD)
    monkeypatch.setattr(
        universe, "member_lists", lambda _: pytest.fail("a page was parsed again")
    )

    assert (run_and_get_new_partitions("tuesday", *first_batch), decoded_counts) == (
        set(),
        [],
    )
    new_partitions = run_and_get_new_partitions(
        "tuesday", *first_batch, make_response("profile", QUOTE, fetch_date=day(2))
    )
    tables = (
        "raw_payload",
        "company_profile",
        "api_run_log",
        "load_receipts",
        "load_ledger",
    )
    assert (new_partitions, decoded_counts) == (
        {(name, "2025-01-02") for name in tables},
        [1],
    )

    run_and_get_new_partitions("tuesday", make_response("ratios", {}, response_id=99))
    assert collect_sorted_rows(warehouse.read(bronze.RATIOS_TTM), "roe") == [
        (Decimal("0.25"),)
    ]
    archived_ids = collect_sorted_rows(
        warehouse.read(bronze.RAW_PAYLOAD), "response_id"
    )
    assert archived_ids == [
        (response_id,) for response_id in (*range(1, len(first_batch) + 2), 99)
    ]


def test_jobs_do_not_leak_api_key_to_files(spark, warehouse, tmp_path):
    # The API key is a dummy test value.
    api_key = "madeUpKey0451"
    landing_dir = tmp_path / "landing"
    shared_dir = Path(get_shared_folder(spark))
    failed_response = make_response(
        "ratios", ticker="A-B", error=f"no reply to u?apikey={api_key}"
    )
    unmasked_responses = [
        row | {"url": f"u?apikey={api_key}"} for row in (*RESPONSES, failed_response)
    ]
    write_input_file(landing_dir, bronze.API_RESPONSES, unmasked_responses)
    dataset = Dataset(spark, landing_dir)
    existing_paths = set(shared_dir.rglob("*"))

    responses_df = dataset.read(bronze.API_RESPONSES)
    pull_config = Pull.rehearsal(spark, day(2))
    for stream_job in (ingest, keep_ratios):
        stream_job(warehouse, dataset.stream(bronze.API_RESPONSES))
    daily.run_daily_pipeline(
        warehouse, "monday", frame(bronze.CONSTITUENT_PAGES, *PAGES), responses_df
    )
    request_plan = pull_config.plan(warehouse.read(bronze.INDEX_TICKERS))
    fetch_requests(warehouse, request_plan, replay_transport(responses_df), pull_config)

    def read_content(path):
        if path.suffix == ".parquet":
            return str(pq.ParquetFile(path).read().to_pylist())
        # Spark deletes unreferenced checkpoints, so the file may no longer exist.
        with suppress(FileNotFoundError):
            return path.read_text("latin-1")

    written_paths = {
        *shared_dir.rglob("*"),
        *tmp_path.glob("warehouse/**/*"),
    } - existing_paths
    all_content = "".join(
        read_content(path) or "" for path in written_paths if path.is_file()
    )
    assert "apikey=***" in all_content and api_key not in all_content


def test_cli_runs_end_to_end_from_raw_files_to_watchlist(warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    write_input_file(landing_dir, bronze.CONSTITUENT_PAGES, PAGES)
    write_input_file(landing_dir, bronze.API_RESPONSES, RESPONSES)
    source_args = ["--input", str(landing_dir)]
    target_args = [
        "--warehouse",
        warehouse.root,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]

    assert cli.main(["gold", *target_args]) == 1
    for command in (
        ["universe", *source_args, *target_args],
        ["load", *source_args, *target_args, "--days", "2025-01-01"],
        ["silver", *target_args],
        ["gold", *target_args, "--min-quality", "0", "--discount-rate", "0.12"],
        ["backfill", *target_args, "--days", "2025-01-31"],
        ["trades", *target_args, "--min-quality", "0"],
        ["stream", "alerts", "--input", warehouse.root, *target_args],
        [
            "snapshot",
            *source_args,
            "--tickers",
            warehouse.root,
            "--output",
            str(tmp_path),
        ],
        ["query", "data_freshness", "--input", warehouse.root],
    ):
        assert cli.main(command) == 0

    for table in (
        silver.COMPANY_FEATURES,
        gold.WATCHLIST,
        gold.VALUATION_HISTORY,
        gold.TRADES,
        gold.PRICE_ALERTS,
    ):
        assert collect_sorted_rows(warehouse.read(table), "ticker") == [
            ("A-B",),
            ("UNLISTED",),
        ]
    assert list((tmp_path / "company_snapshot.csv").glob("*.csv"))
    assert "fresh" in capsys.readouterr().out


def test_pull_and_daily_commands_share_warehouse(warehouse, tmp_path, monkeypatch):
    recorded_df = frame(
        bronze.API_RESPONSES, *RESPONSES, {"url": "list", "body": PAGES[0]["html"]}
    )

    def make_stub_transport(api_key=None):
        return replay_transport(
            recorded_df, key=["ticker", "endpoint"] if api_key else ["url"]
        )

    monkeypatch.setattr(cli, "http_transport", make_stub_transport)
    monkeypatch.setattr(cli, "provider_transport", make_stub_transport)
    # The API key is a dummy test value.
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up")
    (tmp_path / "lists.csv").write_text("list_id,url\n1,list\n")
    service_args = [
        "--lists",
        str(tmp_path / "lists.csv"),
        "--base-url",
        "https://p.example/",
    ]
    target_args = [
        "--warehouse",
        warehouse.root,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]

    assert (
        cli.main(
            [
                "pull",
                *target_args,
                *service_args,
                "--pause-seconds",
                "0",
                "--lanes",
                "1",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["daily", "--input", warehouse.root, *target_args, "--min-quality", "0"]
        )
        == 0
    )
    assert collect_sorted_rows(warehouse.read(gold.WATCHLIST), "ticker") == [("A-B",)]


def test_pull_requires_api_key_env_var(monkeypatch, tmp_path):
    monkeypatch.delenv(cli.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_ENV_VAR):
        cli.main(
            ["pull", "--warehouse", str(tmp_path), "--lists", "x", "--base-url", "y"]
        )
