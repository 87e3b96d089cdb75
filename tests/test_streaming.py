"""Tests that streaming jobs match batch results despite out-of-order input and a crash."""

import os
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_tables_equal, connect
from tests.rows import (
    collect_by_ticker,
    frame,
    write_input_file,
    make_timestamp,
    make_response,
    collect_sorted_rows,
    make_df_from_ddl,
)
from worthline.plans.bronze import load_days
from worthline.plans.silver import upsert_income
from worthline.queries.gold import dcf_value
from worthline.queries.peers import ratio_screen
from worthline.queries.sql import load_sql
from worthline.schemas import bronze, gold, silver
from worthline.sources.dataset import Dataset
from worthline.streaming import fundamentals, request_log, responses

STREAMS = {
    "bronze_income": (responses.ingest, bronze.API_RESPONSES, bronze.INCOME_STATEMENT),
    "stream_company_snapshot": (
        responses.keep_snapshot,
        bronze.API_RESPONSES,
        silver.LIVE_SNAPSHOT,
    ),
    "bronze_ratios": (responses.keep_ratios, bronze.API_RESPONSES, bronze.RATIOS_TTM),
    "stream_statement_upsert": (
        fundamentals.keep_cashflow_current,
        bronze.CASHFLOW,
        silver.CASHFLOW_CURRENT,
    ),
    "stream_price_alerts": (
        fundamentals.raise_price_alerts,
        bronze.COMPANY_PROFILE,
        gold.PRICE_ALERTS,
    ),
    "stream_pull_completion": (
        request_log.track_pulls,
        bronze.API_RUN_LOG,
        silver.PULL_PROGRESS,
    ),
    "stream_failure_windows": (
        request_log.watch_failures,
        bronze.API_RUN_LOG,
        silver.FAILURE_WINDOWS,
    ),
}


@pytest.mark.parametrize("result", STREAMS)
def test_stream_matches_batch_after_out_of_order_input_and_crash_recovery(
    spark, data_dir, tmp_path, warehouse, monkeypatch, result
):
    job, source, target = STREAMS[result]
    dataset_dir = data_dir / "sf0.001"
    landing_dir = tmp_path / "landing"
    if target is gold.PRICE_ALERTS:
        fundamentals.set_alert_values(warehouse, dcf_value(spark, str(dataset_dir)))
    rows = pq.read_table(dataset_dir / f"{source.name}.parquet")
    first_batch, second_batch = map(
        rows.take, np.array_split(np.random.default_rng(9).permutation(len(rows)), 2)
    )
    original_load = warehouse.load

    def crash_after_commit(contents, label=""):
        counts = original_load(contents, label)
        if target in contents:
            raise OSError("crashed")
        return counts

    write_input_file(landing_dir, source, first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(warehouse, "load", crash_after_commit)
        job(warehouse, Dataset(spark, landing_dir).stream(source))
    old_mtime = 1e9
    os.utime(
        write_input_file(landing_dir, source, second_batch), (old_mtime, old_mtime)
    )
    job(warehouse, Dataset(spark, landing_dir).stream(source, files_per_batch=1))

    expected = connect(dataset_dir).sql(load_sql(result)).to_arrow_table()
    stored_df = warehouse.read(target, lineage=True).select(*expected.column_names)
    assert_tables_equal(stored_df.toArrow(), expected)


def test_ingest_quarantines_unusable_responses_once(spark, tmp_path, warehouse):
    rows = [
        make_response("profile", {}),
        make_response("profile", 1, {}),
        make_response("income", status=500),
    ]
    for _ in range(2):
        write_input_file(tmp_path, bronze.API_RESPONSES, rows)
        responses.ingest(
            warehouse, Dataset(spark, tmp_path).stream(bronze.API_RESPONSES)
        )
    assert warehouse.read(bronze.COMPANY_PROFILE).count() == 1
    assert collect_sorted_rows(
        warehouse.read(bronze.UNUSABLE_RESPONSES), "outcome"
    ) == [
        ("failed",),
        ("success",),
    ]


def test_stream_skips_no_rows_after_checkpoint_loss(spark, tmp_path, warehouse):
    for run in (1, 2):
        write_input_file(tmp_path, bronze.CASHFLOW, [{"ticker": f"T{run}"}])
        stream_df = Dataset(spark, tmp_path).stream(bronze.CASHFLOW)
        fundamentals.keep_cashflow_current(warehouse, stream_df)
        (tmp_path / "warehouse" / "streams").rename(tmp_path / f"progress{run}")
    assert collect_sorted_rows(warehouse.read(silver.CASHFLOW_CURRENT), "ticker") == [
        ("T1",),
        ("T2",),
    ]


def test_warehouse_table_can_be_a_streaming_source(warehouse):
    for second in (1, 2):
        row = {"log_id": second, "run_ts": make_timestamp(1, second)}
        warehouse.load({bronze.API_RUN_LOG: frame(bronze.API_RUN_LOG, row)})
        request_log.track_pulls(warehouse, warehouse.stream(bronze.API_RUN_LOG))
    progress_df = warehouse.read(silver.PULL_PROGRESS)
    assert collect_sorted_rows(
        progress_df, "requests", "endpoints_done", "profile_at"
    ) == [(2, 1, make_timestamp(1, 1))]


def test_ratio_screen_reflects_streamed_ratios_and_late_statements(
    spark, tmp_path, warehouse
):
    all_responses = []

    def ingest_and_screen(*rows):
        rows_with_ids = [
            row | {"response_id": n}
            for n, row in enumerate(rows, len(all_responses) + 1)
        ]
        all_responses.extend(rows_with_ids)
        write_input_file(tmp_path, bronze.API_RESPONSES, rows_with_ids)
        responses.keep_ratios(
            warehouse, Dataset(spark, tmp_path).stream(bronze.API_RESPONSES)
        )
        return collect_by_ticker(ratio_screen(spark, warehouse.root), "tests_passed")[
            "AAA"
        ]

    active_profile = {"is_etf": False, "is_actively_trading": True}
    seed_rows = {
        bronze.COMPANY_PROFILE: active_profile,
        bronze.RATIOS_TTM: {"ticker": "OLD", "roe": 0.5},
    }
    warehouse.replace({table: frame(table, row) for table, row in seed_rows.items()})
    assert (
        ingest_and_screen(make_response("ratios", {"priceToEarningsRatioTTM": 9})) == 1
    )
    statements = make_response("income", {"netIncome": 2}), make_response(
        "balance", {"totalEquity": 8}
    )
    assert ingest_and_screen(*statements) == 2
    assert ingest_and_screen(make_response("income", {"netIncome": -2})) == 1

    added_counts = load_days(warehouse, frame(bronze.API_RESPONSES, *all_responses))
    assert (added_counts[bronze.RATIOS_TTM], added_counts[bronze.INCOME_STATEMENT]) == (
        0,
        2,
    )
    catalog_df = spark.table(warehouse.sql_name(bronze.RATIOS_TTM))
    assert collect_sorted_rows(catalog_df, "ticker", "roe") == [
        ("AAA", Decimal("-0.25")),
        ("OLD", Decimal("0.5")),
    ]


@pytest.mark.parametrize("result", ["stream_pull_completion", "stream_failure_windows"])
def test_redelivered_log_rows_are_deduplicated(spark, tmp_path, warehouse, result):
    job, source, target = STREAMS[result]
    for log_ids in ([1, 1, 2], [2, 3]):
        write_input_file(tmp_path, source, [{"log_id": log_id} for log_id in log_ids])
        job(warehouse, Dataset(spark, tmp_path).stream(source))
    assert set(collect_sorted_rows(warehouse.read(target), "requests")) == {(3,)}


@pytest.mark.parametrize(
    ("job", "source", "target"),
    [
        *(
            stream
            for stream in STREAMS.values()
            if stream[2].upserted and stream[2].key
        ),
        (upsert_income, bronze.INCOME_STATEMENT, silver.INCOME_CURRENT),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_small_batch_upsert_writes_only_affected_keys(
    spark, tmp_path, warehouse, job, source, target
):
    def run_and_count_written_rows(log_ids):
        common_columns = {"endpoint": "profile", "current_price": 1}
        rows = [
            common_columns
            | {
                "ticker": f"T{n % 300}",
                "log_id": n,
                "run_ts": make_timestamp(1, n % 300 * 3600),
            }
            for n in log_ids
        ]
        write_input_file(tmp_path, source, rows)
        stream_df = Dataset(spark, tmp_path).stream(source)
        job(warehouse, frame(source, *rows) if job is upsert_income else stream_df)
        files = tmp_path.glob(f"warehouse/{target.layer}/{target.name}/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    valuations_df = make_df_from_ddl(
        "ticker string, intrinsic_value int", [(f"T{n}", 9) for n in range(300)]
    )
    fundamentals.set_alert_values(warehouse, valuations_df)
    keys_per_row = 2 if target is silver.FAILURE_WINDOWS else 1
    assert run_and_count_written_rows(range(300)) == 300 * keys_per_row
    assert run_and_count_written_rows(range(300, 303)) == 303 * keys_per_row
    assert warehouse.read(target).count() == 300 * keys_per_row
