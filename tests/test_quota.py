"""Tests for pulls under a daily request quota, using in-process fake transports."""

import random
from contextlib import nullcontext
from dataclasses import replace
from datetime import date

import pytest

from tests.rows import day, frame, make_timestamp, collect_sorted_rows, make_df_from_ddl
from worthline import cli
from worthline.operators import joins
from worthline.operators.ordering import with_sums_before
from worthline.operators.quota import apply_quota
from worthline.operators.rows import keep_first
from worthline.plans import fetch
from worthline.plans.fetch import (
    Pull,
    pull_tickers,
    read_stored_responses,
    update_last_request_dates,
)
from worthline.schemas.bronze import (
    API_RESPONSES,
    API_RUN_LOG,
    INDEX_TICKERS,
    REQUEST_TURNS,
)
from worthline.sources.provider import ENDPOINT_NAMES
from worthline.sources.transport import Pacing, Response, Transport, replay_transport

NO_DELAY_PACING = Pacing(pause_seconds=0, lanes=2)
PULL = Pull(
    day(1), years=0, batch_size=1, batches_per_save=1, pacing=NO_DELAY_PACING, quota=14
)
PLAN_SCHEMA = "ticker string, endpoint string, batch_id bigint"


def tickers(*symbols):
    return frame(INDEX_TICKERS, *({"ticker": symbol} for symbol in symbols))


def make_failing_transport(stop_at=None):
    def send(request, timeout):
        if request["ticker"] == stop_at:
            raise SystemExit("stopped")
        return Response(500)

    return Transport(lambda: nullcontext(send))


def get_requested_tickers(warehouse, config):
    return {
        ticker
        for [ticker] in collect_sorted_rows(
            read_stored_responses(warehouse, config), "ticker"
        )
    }


def reference_quota_allocation(
    endpoints_by_ticker, last_requested, allowance, requests_per_batch
):
    def priority_key(ticker):
        return (
            min(
                last_requested.get((ticker, name), date.min)
                for name in endpoints_by_ticker[ticker]
            ),
            ticker,
        )

    allocated = []
    for ticker in sorted(endpoints_by_ticker, key=priority_key):
        if len(allocated) + len(endpoints_by_ticker[ticker]) > allowance:
            break
        allocated += [
            (ticker, name, len(allocated) // requests_per_batch)
            for name in endpoints_by_ticker[ticker]
        ]
    return sorted(allocated)


@pytest.mark.parametrize("allowance", [-3, 41, 402, 10_000])
def test_quota_allocation_matches_reference_implementation(many_partitions, allowance):
    rng = random.Random(allowance)
    symbols = [f"{prefix}{i}" for prefix in "AaÖ " for i in range(50)]
    endpoints_by_ticker = {
        symbol: rng.sample(ENDPOINT_NAMES, rng.randint(1, 5)) for symbol in symbols
    }
    requests = [
        (symbol, endpoint)
        for symbol in [*symbols, "GONE"]
        for endpoint in ENDPOINT_NAMES
    ]
    last_requested = {
        request: day(rng.randint(1, 9)) for request in rng.sample(requests, 950)
    }

    plan_df = make_df_from_ddl(
        PLAN_SCHEMA,
        [
            (symbol, endpoint, 0)
            for symbol in symbols
            for endpoint in endpoints_by_ticker[symbol]
        ],
    )
    last_requested_df = make_df_from_ddl(
        REQUEST_TURNS.ddl,
        [
            (*request, request_date, 1)
            for request, request_date in last_requested.items()
        ],
    )
    expected = reference_quota_allocation(
        endpoints_by_ticker, last_requested, allowance, requests_per_batch=15
    )
    assert (
        collect_sorted_rows(
            apply_quota(plan_df, last_requested_df, allowance, batch_size=3)
        )
        == expected
    )


def test_queue_sort_excludes_request_payloads(monkeypatch):
    queue_dtypes = []
    monkeypatch.setattr(
        "worthline.operators.quota.with_sums_before",
        lambda df, *args: queue_dtypes.extend(df.dtypes) or with_sums_before(df, *args),
    )
    plan_rows = [(symbol, "income", 0) for symbol in (None, "A", "B")]
    assert (
        collect_sorted_rows(
            apply_quota(
                make_df_from_ddl(PLAN_SCHEMA, plan_rows), frame(REQUEST_TURNS), 2
            )
        )
        == plan_rows[:2]
    )
    assert [dtype for _, dtype in queue_dtypes] == ["string", "date", "bigint"]


@pytest.mark.parametrize(("filter_words", "most"), [(joins.FILTER_WORDS, 20), (1, 199)])
def test_replay_transport_prefilters_unrequested_responses(
    monkeypatch, filter_words, most
):
    dedup_input_counts = []
    symbols = [f"T{i:03}" for i in range(200)]
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(
        "worthline.sources.transport.keep_first",
        lambda df, *args: dedup_input_counts.append(df.count())
        or keep_first(df, *args),
    )
    recorded_responses = (
        {"ticker": symbol, "endpoint": "income", "body": symbol} for symbol in symbols
    )
    plan_df = make_df_from_ddl(
        PLAN_SCHEMA, [(symbol, "income", 0) for symbol in ["NEW", *symbols[:20]]]
    )
    prepared_df = replay_transport(frame(API_RESPONSES, *recorded_responses)).prepare(
        plan_df
    )
    expected = [("NEW", None), *zip(symbols[:20], symbols)]
    assert collect_sorted_rows(prepared_df, "ticker", "prepared.body") == expected
    assert 20 <= sum(dedup_input_counts) <= most


def test_apply_quota_handles_empty_plan():
    assert (
        collect_sorted_rows(
            apply_quota(make_df_from_ddl(PLAN_SCHEMA, []), frame(REQUEST_TURNS), 5)
        )
        == []
    )


def test_same_day_pulls_share_quota_and_next_day_prioritizes_deferred_tickers(
    warehouse,
):
    universe_df = tickers("A", "B", "C", " d.e")
    with pytest.raises(Exception, match="stopped"):
        pull_tickers(warehouse, universe_df, make_failing_transport(stop_at="A"), PULL)
    assert get_requested_tickers(warehouse, PULL) == {" d.e"}

    retry_config = replace(PULL, name="retry")
    next_day_config = replace(PULL, day=day(2), quota=15)
    configs = (retry_config, PULL, next_day_config)
    assert [
        pull_tickers(warehouse, universe_df, make_failing_transport(), config)
        for config in configs
    ] == [5, 0, 15]
    assert get_requested_tickers(warehouse, retry_config) == {"A"}
    assert get_requested_tickers(warehouse, next_day_config) == {"B", "C", " d.e"}
    assert collect_sorted_rows(warehouse.read(API_RUN_LOG), "log_id") == [
        (n,) for n in range(1, 26)
    ]


def test_larger_saves_respect_quota_and_queue_order(warehouse, save_sizes):
    log_rows = [{"ticker": "A", "endpoint_name": name} for name in ENDPOINT_NAMES]
    warehouse.replace({API_RUN_LOG: frame(API_RUN_LOG, *log_rows)})
    config = replace(PULL, day=day(2), quota=34)
    assert (
        pull_tickers(warehouse, tickers(*"ABCDEFGH"), make_failing_transport(), config)
        == 30
    )
    assert save_sizes == [5, 20, 5]
    assert get_requested_tickers(warehouse, config) == set("BCDEFG")


def test_last_request_dates_update_incrementally_and_reset_when_log_is_replaced(
    warehouse, tmp_path
):
    def refresh_request_dates():
        return collect_sorted_rows(
            update_last_request_dates(warehouse), "ticker", "last_asked"
        )

    page_request = {"ticker": None, "endpoint_name": "constituents"}
    history_df = frame(
        API_RUN_LOG,
        {"run_ts": make_timestamp(5)},
        {"run_ts": make_timestamp(2)},
        {"ticker": "B"},
    )
    warehouse.replace({API_RUN_LOG: history_df})
    assert refresh_request_dates() == [("AAA", day(5)), ("B", day(1))]

    # Corrupt the existing log files so that the test fails if they are read again.
    for file in tmp_path.glob("warehouse/bronze/api_run_log/**/*.parquet"):
        file.write_bytes(b"not Parquet")
    late_row = {"log_id": 4, "run_ts": make_timestamp(3)}
    newer_row = {"ticker": "B", "run_ts": make_timestamp(7)}
    increment_df = frame(
        API_RUN_LOG, late_row, newer_row | {"log_id": 5}, page_request | {"log_id": 6}
    )
    warehouse.load({API_RUN_LOG: increment_df})
    assert (
        refresh_request_dates()
        == refresh_request_dates()
        == [("AAA", day(5)), ("B", day(7))]
    )

    warehouse.replace({API_RUN_LOG: frame(API_RUN_LOG, {"ticker": "C"})})
    assert refresh_request_dates() == [("C", day(1))]


@pytest.mark.parametrize("quota", [0, 4])
def test_rejects_quota_too_small_for_one_ticker(quota):
    with pytest.raises(ValueError, match="quota"):
        Pull(day(1), quota=quota)


def test_cli_passes_quota_to_pull_config(warehouse, tmp_path, monkeypatch):
    configs, lists_path = [], tmp_path / "lists.csv"
    lists_path.write_text("list_id,url\n")
    # Dummy API key for the test.
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up")
    monkeypatch.setattr(fetch, "pull_day", lambda *args: configs.append(args[-1]))
    command = [
        "pull",
        "--warehouse",
        warehouse.root,
        "--lists",
        str(lists_path),
        "--base-url",
        "p/",
    ]
    assert cli.main(command) == cli.main([*command, "--quota", "250"]) == 0
    assert [config.quota for config in configs] == [None, 250]
