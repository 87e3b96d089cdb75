"""Tests for the fetch pipeline, using in-process stub transports with no network access."""

import json
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from itertools import pairwise

import pytest
import requests
from pyspark.sql.functions import udf

from tests.rows import (
    day,
    frame,
    make_timestamp,
    make_page,
    make_response,
    collect_sorted_rows,
    make_statements,
    make_df_from_ddl,
)
from worthline.operators.requests import (
    find_pending_requests,
    count_backfill_periods,
    plan_requests,
)
from worthline.plans import fetch
from worthline.plans.daily import run_daily_pipeline
from worthline.plans.fetch import (
    Pull,
    read_request_outcomes,
    fetch_pages,
    fetch_requests,
    pull_day,
    read_stored_responses,
)
from worthline.schemas.bronze import (
    API_RESPONSES,
    API_RUN_LOG,
    COMPANY_PROFILE,
    CONSTITUENT_PAGES,
    INDEX_TICKERS,
)
from worthline.schemas.gold import WATCHLIST
from worthline.sources.folders import HadoopFileSystem
from worthline.sources.transport import (
    Pacing,
    Response,
    Transport,
    http_transport,
    provider_transport,
    replay_transport,
    send_requests,
)
from worthline.sources.warehouse import Warehouse
from worthline.streaming.responses import ingest

PULL = Pull(
    day(1), batch_size=1, batches_per_save=2, pacing=Pacing(pause_seconds=0, lanes=2)
)
# Dummy key for the tests.
API_KEY = "made-up/key"


def tickers(*symbols):
    return frame(INDEX_TICKERS, *({"ticker": symbol} for symbol in symbols))


def make_stub_transport(send):
    return Transport(lambda: nullcontext(send))


def test_plan_url_encodes_tickers_and_batches_in_code_point_order(many_partitions):
    plan = plan_requests(
        tickers("Ö", "KV&TZ", "a b~*"), "https://p/", periods=5, batch_size=2
    )
    assert collect_sorted_rows(
        plan.filter("endpoint = 'income'"), "batch_id", "url"
    ) == [
        (0, "https://p/income-statement?symbol=KV%26TZ&limit=5"),
        (0, "https://p/income-statement?symbol=a+b%7E*&limit=5"),
        (1, "https://p/income-statement?symbol=%C3%96&limit=5"),
    ]
    assert collect_sorted_rows(plan, "request_no") == [
        (number,) for number in range(15)
    ]


def test_only_requests_without_same_day_success_are_pending():
    log_df = frame(
        API_RUN_LOG,
        {"ticker": " a.b", "run_ts": make_timestamp(2)},
        {"ticker": "A-B", "run_ts": make_timestamp(2, 5), "success_flag": False},
        {"ticker": "A-B", "endpoint_name": "income"},
        {
            "ticker": "A-B",
            "endpoint_name": "income",
            "run_ts": make_timestamp(2),
            "success_flag": False,
        },
    )
    assert collect_sorted_rows(
        find_pending_requests(tickers("A-B"), log_df).drop("ticker")
    ) == [
        ("balance", 0, None),
        ("cashflow", 0, None),
        ("income", 1, make_timestamp(1)),
        ("ratios", 0, None),
    ]
    assert find_pending_requests(tickers("A"), frame(API_RUN_LOG)).count() == 5


def test_failed_request_does_not_abort_fetch_or_leak_api_key(warehouse):
    message = f"no reply from https://p/?apikey={API_KEY} in"

    def send(request, timeout):
        if request["endpoint"] == "income":
            raise TimeoutError(f"{message} {timeout}")
        return Response(200, " verbatim\n")

    assert (
        fetch_requests(
            warehouse, PULL.plan(tickers("A")), make_stub_transport(send), PULL
        )
        == 5
    )
    assert set(
        collect_sorted_rows(
            read_stored_responses(warehouse, PULL), "status", "body", "error"
        )
    ) == {
        (None, None, "TimeoutError: no reply from https://p/?apikey=*** in 30.0"),
        (200, " verbatim\n", None),
    }


def test_resumed_pull_sends_only_requests_without_stored_response(warehouse):
    def abort_at_c(request, timeout):
        if request["ticker"] == "C":
            raise SystemExit("stopped")
        return Response(200, "first")

    plan = PULL.plan(tickers("A", "B", "C"))
    resume_transport = make_stub_transport(lambda *_: Response(200, "second"))
    with pytest.raises(Exception, match="stopped"):
        fetch_requests(warehouse, plan, make_stub_transport(abort_at_c), PULL)
    assert warehouse.spark.table(warehouse.sql_name(API_RESPONSES)).count() == 10
    assert fetch_requests(warehouse, plan, resume_transport, PULL) == 5
    assert fetch_requests(warehouse, plan, resume_transport, PULL) == 0

    responses_df = read_stored_responses(warehouse, PULL)
    expected = [("A", "first"), ("B", "first"), ("C", "second")]
    assert collect_sorted_rows(responses_df, "ticker", "body") == sorted(expected * 5)
    assert responses_df.select("response_id").distinct().count() == 15


def test_flush_size_grows_when_responses_are_fast(warehouse, save_sizes):
    plan = PULL.plan(tickers(*(f"T{number}" for number in range(42))))
    echo_transport = make_stub_transport(
        lambda request, _: Response(200, request["url"])
    )
    assert fetch_requests(warehouse, plan, echo_transport, PULL) == 210
    assert save_sizes == [10, 40, 160]
    expected = collect_sorted_rows(plan.selectExpr("request_no + 1 AS id", "url"))
    assert (
        collect_sorted_rows(
            read_stored_responses(warehouse, PULL), "response_id", "body"
        )
        == expected
    )
    assert warehouse.next_id(API_RESPONSES) == 211


def test_interrupted_flush_preserves_earlier_flushes(warehouse):
    def abort_at_m(request, timeout):
        if request["ticker"] == "M":
            raise SystemExit("stopped")
        return Response(200, "first")

    plan = PULL.plan(tickers(*"ABCDEFGHIJKLM"))
    with pytest.raises(Exception, match="stopped"):
        fetch_requests(warehouse, plan, make_stub_transport(abort_at_m), PULL)
    assert (
        fetch_requests(
            warehouse,
            plan,
            make_stub_transport(lambda *_: Response(200, "second")),
            PULL,
        )
        == 15
    )
    expected = [
        (symbol, "first" if symbol < "K" else "second") for symbol in "ABCDEFGHIJKLM"
    ]
    assert collect_sorted_rows(
        read_stored_responses(warehouse, PULL), "ticker", "body"
    ) == sorted(expected * 5)


@pytest.mark.parametrize(
    ("seconds", "group_seconds", "expected"),
    [
        (30, [0.01] * 100, [1, 4, 16, 64, 15]),
        (30, [4] * 20, [1, 4, 7, 7, 1]),
        (30, [1] + [40] * 7, [1, 4, 1, 1, 1]),
        (30, [832] * 3, [1, 1, 1]),
        (0, [0.01] * 3, [1, 1, 1]),
        (30, [], []),
    ],
)
def test_flush_size_adapts_to_response_latency(
    monkeypatch, seconds, group_seconds, expected
):
    durations, flush_sizes = [], []
    monkeypatch.setattr(fetch, "monotonic", lambda: sum(durations))
    for first, last in fetch._iter_flush_ranges(
        dict.fromkeys(range(len(group_seconds)), 3200), seconds
    ):
        durations += group_seconds[first : last + 1]
        flush_sizes.append(last + 1 - first)
    assert flush_sizes == expected


def test_rate_limit_holds_across_concurrent_lanes():
    rate_limit = Pacing(pause_seconds=0.25, lanes=4)
    send_times = []
    for lane, duration in enumerate([0, 0.1, 0.9, 3.3]):
        clock = 1000.0
        for _ in range(20):
            clock += rate_limit.wait(lane, clock)
            send_times.append(clock)
            clock += duration
    assert min(
        later - earlier for earlier, later in pairwise(sorted(send_times))
    ) == pytest.approx(0.26)


def test_executors_respect_rate_limit(warehouse):
    throttled_pull = replace(PULL, pacing=Pacing(pause_seconds=0.1, lanes=2))
    fetch_requests(
        warehouse,
        throttled_pull.plan(tickers("A", "B")),
        make_stub_transport(lambda *_: Response(200)),
        throttled_pull,
    )
    send_times = [
        run_ts
        for [run_ts] in collect_sorted_rows(
            read_stored_responses(warehouse, throttled_pull), "run_ts"
        )
    ]
    assert len(send_times) == 10
    assert all(
        (later - earlier).total_seconds() >= 0.1
        for earlier, later in pairwise(send_times)
    )


def test_http_transport_sends_api_key_but_redacts_it_from_errors(monkeypatch):
    calls = []

    def fake_adapter_send(adapter, request, timeout, **_):
        calls.append((request.url, timeout))
        if "BAD" in request.url:
            raise requests.ConnectionError(f"cannot reach {request.url}")
        response = requests.Response()
        response.status_code, response._content = 402, '"Größe"'.encode()
        response.encoding = "utf-8"
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_adapter_send)
    with http_transport(API_KEY).connect() as send:
        assert send({"url": "https://p.example/?symbol=A"}, 30) == Response(
            402, '"Größe"'
        )
        assert send({"url": "https://p.example/?symbol=BAD"}, 30).error.endswith(
            "&apikey=***"
        )
    assert calls[0] == ("https://p.example/?symbol=A&apikey=made-up%2Fkey", 30)


def test_second_pull_of_day_retries_only_failed_requests(warehouse):
    html = make_page(("a.b", "Listed"))["html"]
    web = make_stub_transport(lambda *_: Response(200, html))
    lists_df = make_df_from_ddl(
        "list_id bigint, url string", [(1, "https://lists.example/1")]
    )
    recorded_responses = (
        make_response(endpoint, {}, ticker="A-B")
        for endpoint in ("profile", "income", "ratios")
    )
    provider = replay_transport(frame(API_RESPONSES, *recorded_responses))

    assert pull_day(warehouse, lists_df, web, provider, PULL) == 5
    retry_pull = replace(PULL, name="retry")
    assert pull_day(warehouse, lists_df, web, provider, retry_pull) == 2
    assert collect_sorted_rows(
        read_stored_responses(warehouse, retry_pull), "endpoint", "error"
    ) == [
        ("balance", "no answer"),
        ("cashflow", "no answer"),
    ]


def test_fast_pull_writes_pages_and_responses_in_few_flushes(warehouse, save_sizes):
    symbols = "ABCDEFGHIJ"
    pages = {symbol: make_page((symbol, "Listed"))["html"] for symbol in symbols}
    web = make_stub_transport(lambda request, _: Response(200, pages[request["url"]]))
    lists_df = make_df_from_ddl("list_id bigint, url string", list(enumerate(symbols)))

    assert (
        pull_day(
            warehouse,
            lists_df,
            web,
            make_stub_transport(lambda *_: Response(404)),
            PULL,
        )
        == 50
    )
    assert save_sizes == [2, 8, 10, 40]
    assert collect_sorted_rows(warehouse.read(CONSTITUENT_PAGES), "html") == [
        (pages[symbol],) for symbol in symbols
    ]
    assert collect_sorted_rows(warehouse.read(API_RUN_LOG), "log_id") == [
        (n,) for n in range(1, 61)
    ]


def test_pull_prepares_each_request_once(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda url: call_count.add(1) or url)
    echo_transport = replace(
        make_stub_transport(lambda request, _: Response(200, request["prepared"])),
        prepare=lambda plan: plan.withColumn("prepared", counting_udf("url")),
    )
    assert (
        fetch_requests(warehouse, PULL.plan(tickers(*"ABCDEFG")), echo_transport, PULL)
        == 35
    )
    assert call_count.value == 35
    assert read_stored_responses(warehouse, PULL).filter("body = url").count() == 35


def test_transport_receives_requests_as_native_python_values():
    columns = ("batch_id", "url", "day", "prepared")
    ddl = "batch_id bigint, url string, day date, prepared struct<status int, body string>"
    rows = [
        (0, "Größe", day(1), {"status": 200, "body": None}),
        (1, None, None, {"status": None, "body": ""}),
        (2**62 + 1, "", day(2), None),
    ] * 200
    echo_transport = make_stub_transport(
        lambda request, _: Response(200, repr(request))
    )
    received = collect_sorted_rows(
        send_requests(make_df_from_ddl(ddl, rows), echo_transport, Pacing(0, lanes=1)),
        "body",
    )
    assert received == sorted((repr(dict(zip(columns, row))),) for row in rows)


def test_rehearsal_config_uses_default_batches_per_save(spark):
    assert (
        Pull.rehearsal(spark, day(1)).batches_per_save == Pull(day(1)).batches_per_save
    )


def test_page_requests_are_logged_with_their_errors(warehouse):
    def send(request, timeout):
        if request["url"] == "down":
            raise TimeoutError("no reply")
        return Response(int(request["url"]), "<p>")

    lists_df = make_df_from_ddl(
        "list_id bigint, url string", list(enumerate(["200", "503", "down", None]))
    )
    for _ in range(2):
        fetch_pages(warehouse, lists_df, make_stub_transport(send), PULL)
    log_df = warehouse.read(API_RUN_LOG)
    assert collect_sorted_rows(
        log_df, "log_id", "request_url", "success_flag", "error_message"
    ) == [
        (1, "200", True, None),
        (2, "503", False, "failed"),
        (3, "down", False, "TimeoutError: no reply"),
    ]
    assert set(collect_sorted_rows(log_df, "ticker", "endpoint_name")) == {
        (None, "constituents")
    }
    assert collect_sorted_rows(warehouse.read(CONSTITUENT_PAGES), "status") == [
        (None,),
        (200,),
        (503,),
    ]


def test_backfill_extends_to_oldest_missing_year():
    def make_year_rows(*years):
        return [{"fiscal_year": str(year)} for year in years]

    statements = make_statements(
        make_year_rows(2022, 2023, 2024),
        make_year_rows(2010, 2022, 2024),
        make_year_rows(2010),
    )
    backfill_df = count_backfill_periods(statements, day(1), years=3)
    assert collect_sorted_rows(backfill_df, "endpoint", "periods") == [
        ("balance", 3),
        ("income", 1),
    ]


def test_initial_pull_populates_watchlist_and_next_pull_requests_one_period(warehouse):
    def send(request, timeout):
        limit = int(request["url"].partition("&limit=")[2] or 1)
        fixed_fields = {
            "price": 1,
            "currency": "USD",
            "isEtf": False,
            "isActivelyTrading": True,
        }
        fixed_fields |= {
            "period": "FY",
            "reportedCurrency": "USD",
            "weightedAverageShsOutDil": 100,
        }
        fixed_fields |= {"totalAssets": 1000, "netDebt": 0, "operatingCashFlow": 200}
        growth_fields = ("revenue", "netIncome", "freeCashFlow")
        records = [
            fixed_fields
            | {"fiscalYear": 2024 - years_ago}
            | dict.fromkeys(growth_fields, 100 - 10 * years_ago)
            for years_ago in range(limit)
        ]
        return Response(200, json.dumps(records))

    def pull_and_collect_limits(pull):
        pull_day(
            warehouse,
            lists_df,
            make_stub_transport(lambda *_: Response(200, html)),
            make_stub_transport(send),
            pull,
        )
        urls = collect_sorted_rows(read_stored_responses(warehouse, pull), "url")
        return {url.partition("&limit=")[2] for [url] in urls}

    html = make_page(("NEW", "Newcomer"))["html"]
    lists_df = make_df_from_ddl(
        "list_id bigint, url string", [(1, "https://lists.example/1")]
    )
    assert pull_and_collect_limits(PULL) == {"", "6"}
    run_daily_pipeline(
        warehouse,
        "first",
        warehouse.read(CONSTITUENT_PAGES),
        warehouse.read(API_RESPONSES),
    )
    assert collect_sorted_rows(warehouse.read(WATCHLIST), "ticker") == [("NEW",)]
    assert pull_and_collect_limits(replace(PULL, day=day(2))) == {"", "1"}


@pytest.fixture
def lookups_of(spark, warehouse, monkeypatch):
    """Count a job's directory listings, catalog SQL statements and files discovered by Spark."""
    calls = Counter()
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )

    def count_calls(key, func):
        return lambda *args: calls.update([key]) or func(*args)

    def measure(job):
        calls.clear()
        files_before = files_discovered.getCount()
        job(Warehouse(spark, warehouse.root, warehouse.schema_prefix))
        return (
            calls["listings"],
            calls["statements"],
            files_discovered.getCount() - files_before,
        )

    monkeypatch.setattr(
        HadoopFileSystem, "children", count_calls("listings", HadoopFileSystem.children)
    )
    monkeypatch.setattr(spark, "sql", count_calls("statements", spark.sql))
    return measure


def test_metadata_lookups_do_not_grow_with_pull_history(lookups_of):
    html = make_page(("A", "Listed"))["html"]
    lists_df = make_df_from_ddl(
        "list_id bigint, url string", [(1, "https://lists.example/1")]
    )
    web = make_stub_transport(lambda *_: Response(200, html))
    provider = make_stub_transport(lambda *_: Response(200, "[{}]"))
    pulls = (replace(PULL, day=day(day_number)) for day_number in range(2, 6))
    _, second_counts, _, fourth_counts = (
        lookups_of(
            lambda fresh_warehouse: pull_day(
                fresh_warehouse, lists_df, web, provider, pull
            )
        )
        for pull in pulls
    )
    assert second_counts == fourth_counts and all(second_counts)


def test_listings_and_sql_statements_do_not_grow_with_flush_count(
    lookups_of, warehouse
):
    def count_lookups(day_number, symbols):
        pull = replace(PULL, day=day(day_number))
        provider = make_stub_transport(lambda *_: Response(200, "[{}]"))
        plan = pull.plan(tickers(*symbols))
        return lookups_of(
            lambda fresh_warehouse: fetch_requests(
                fresh_warehouse, plan, provider, pull
            )
        )[:2]

    assert count_lookups(1, "A") == count_lookups(2, "ABCDEFG")
    assert collect_sorted_rows(warehouse.read(API_RESPONSES), "response_id") == [
        (n,) for n in range(1, 41)
    ]
    ingest(warehouse, warehouse.stream(API_RESPONSES))
    assert warehouse.read(COMPANY_PROFILE).count() == 8


def test_pull_interrupted_during_page_fetch_resumes_and_logs_each_request_once(
    warehouse,
):
    def make_web_transport(symbol, abort_url=None):
        def send(request, timeout):
            if request["url"] == abort_url:
                raise SystemExit("stopped")
            return Response(500 if request["url"] == "b" else 200, html)

        html = make_page((symbol, "Listed"))["html"]
        return make_stub_transport(send)

    url_with_key = f"a?apikey={API_KEY}"
    lists_df = make_df_from_ddl(
        "list_id bigint, url string",
        list(enumerate([url_with_key, "b", "c", "c", None])),
    )
    old_page_df = frame(CONSTITUENT_PAGES, make_page(("GONE", "Departed")))
    existing_tables = {
        INDEX_TICKERS: tickers("OLD"),
        API_RUN_LOG: frame(API_RUN_LOG, {"log_id": 7}),
    }
    warehouse.replace(existing_tables | {CONSTITUENT_PAGES: old_page_df})
    provider = make_stub_transport(lambda *_: Response(404))
    with pytest.raises(Exception, match="stopped"):
        pull_day(
            warehouse,
            lists_df,
            make_web_transport("FIRST", abort_url="c"),
            provider,
            PULL,
        )
    assert [
        pull_day(warehouse, lists_df, make_web_transport("LATER"), provider, PULL)
        for _ in range(2)
    ] == [15, 0]

    outcomes_df = read_request_outcomes(warehouse, PULL)
    page_outcomes = collect_sorted_rows(
        outcomes_df.filter("ticker IS NULL"), "url", "outcome"
    )
    assert page_outcomes == [
        ("a?apikey=***", "success"),
        ("b", "failed"),
        ("c", "success"),
    ]
    assert {symbol for [symbol] in collect_sorted_rows(outcomes_df, "ticker")} == {
        None,
        "FIRST",
        "LATER",
        "OLD",
    }
    assert collect_sorted_rows(warehouse.read(API_RUN_LOG), "log_id") == [
        (n,) for n in range(7, 26)
    ]
    stored_pages = collect_sorted_rows(
        warehouse.read(CONSTITUENT_PAGES), "page_id", "list_id"
    )
    assert stored_pages == [(1, 1), (2, 0), (3, 1), (4, 2), (5, 3)]


@pytest.mark.parametrize("key", [None, "", " "])
def test_provider_transport_requires_api_key(key):
    with pytest.raises(ValueError, match="API key"):
        provider_transport(key)
