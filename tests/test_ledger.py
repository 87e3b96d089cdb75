"""Tests for incremental loads across interruptions, late responses, missing files and rebuilds."""

from decimal import Decimal

import pytest

from tests.rows import (
    day,
    frame,
    write_input_file,
    make_timestamp,
    make_response,
    collect_sorted_rows,
)
from worthline import cli
from worthline.operators import joins
from worthline.operators.checks import CheckFailed
from worthline.plans import bronze as bronze_plans
from worthline.plans import ledger as ledger_plans
from worthline.plans.bronze import (
    DAILY_TABLES,
    load_days,
    load_responses,
    log_responses,
    rebuild_tables,
)
from worthline.plans.ledger import Ledger, SourceBatch
from worthline.schemas import bronze
from worthline.sources.folders import HadoopFileSystem
from worthline.sources.warehouse import Warehouse

INCOME = bronze.INCOME_STATEMENT
LOG = bronze.API_RUN_LOG
RESPONSES = [
    make_response("income", {"netIncome": 1}, {"revenue": "N/A"}),
    make_response("income", status=429),
    make_response("balance", {"totalEquity": 4}),
    make_response("ratios", {}),
    make_response(
        "income", {"revenue": 2}, fetch_date=day(2), run_ts=make_timestamp(2)
    ),
    make_response(
        "unheard of", {}, fetch_date=day(2), run_ts=make_timestamp(2), run_id=""
    ),
]
LATE_RESPONSE = make_response("income", {"revenue": 3}, run_ts=make_timestamp(3))


def make_responses_df(*rows):
    return frame(bronze.API_RESPONSES, *rows)


def entries(warehouse, table):
    entries_df = Ledger(warehouse, [table]).entries()
    return collect_sorted_rows(
        entries_df, "load_no", "fetch_date", "responses", "rows_added"
    )


def read_daily_tables(warehouse):
    return [
        collect_sorted_rows(warehouse.read(table, lineage=True))
        for table in DAILY_TABLES
    ]


@pytest.fixture(scope="module")
def loaded_at_once(spark):
    warehouse = Warehouse.scratch(spark)
    load_days(warehouse, make_responses_df(*RESPONSES))
    return read_daily_tables(warehouse)


@pytest.mark.parametrize(
    "log",
    [log_responses, lambda *args: load_responses(*args, [LOG])],
    ids=["job", "stream"],
)
def test_logging_before_load_matches_single_load(warehouse, loaded_at_once, log):
    log(warehouse, make_responses_df(*RESPONSES))
    rows_added = load_days(warehouse, make_responses_df(*RESPONSES))
    assert (rows_added[LOG], rows_added[INCOME]) == (0, 3)
    assert read_daily_tables(warehouse) == loaded_at_once
    assert set(
        collect_sorted_rows(Ledger(warehouse, DAILY_TABLES).audit(), "verdict")
    ) == {("balanced",)}


def test_roe_is_derived_when_ratios_load_before_statements(warehouse):
    load_days(warehouse, make_responses_df(*RESPONSES), tables=[bronze.RATIOS_TTM])
    assert collect_sorted_rows(warehouse.read(bronze.RATIOS_TTM), "roe") == [
        (Decimal("0.25"),)
    ]
    assert not warehouse.exists(INCOME)


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_late_responses_are_loaded_exactly_once(warehouse, monkeypatch, broadcast_rows):
    for module in (joins, ledger_plans):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows)
    load_days(warehouse, make_responses_df(*RESPONSES), [day(1)], [INCOME])
    duplicated_df = make_responses_df(*RESPONSES, LATE_RESPONSE).union(
        make_responses_df(*RESPONSES, LATE_RESPONSE)
    )
    assert [
        load_days(warehouse, duplicated_df, tables=[INCOME])[INCOME] for _ in range(2)
    ] == [2, 0]
    assert entries(warehouse, INCOME) == [
        (1, day(1), 2, 2),
        (2, day(1), 1, 1),
        (2, day(2), 1, 1),
    ]
    assert warehouse.read(INCOME).count() == 4


def test_ids_are_compared_only_for_changed_partitions(warehouse, monkeypatch):
    def load_and_track_partitions(*rows):
        scanned_partitions.clear()
        load_days(
            warehouse, make_responses_df(*rows), tables=[INCOME, bronze.RAW_PAYLOAD]
        )
        return scanned_partitions

    def spy_read(table, partitions=None, lineage=False):
        scanned_partitions.update([] if table == bronze.LOAD_LEDGER else partitions)
        return original_read(table, partitions, lineage)

    scanned_partitions = set()
    original_read = warehouse.read
    monkeypatch.setattr(warehouse, "read", spy_read)
    assert load_and_track_partitions(*RESPONSES[:4]) == {day(1)}
    assert load_and_track_partitions(*RESPONSES) == {day(2)}
    assert load_and_track_partitions(*RESPONSES) == set()

    # A duplicate response marks its run as changed for one load only, and nothing is decoded.
    monkeypatch.setattr(bronze_plans, "decode_answers", None)
    duplicate = RESPONSES[0] | {"response_id": 1}
    assert load_and_track_partitions(*RESPONSES, duplicate) == {day(1)}
    assert load_and_track_partitions(*RESPONSES, duplicate) == set()
    assert (
        original_read(INCOME).count(),
        original_read(bronze.RAW_PAYLOAD).count(),
    ) == (3, len(RESPONSES))


def test_runs_are_fully_pending_until_partially_loaded(warehouse):
    def get_backlog(*rows):
        backlog = Ledger(warehouse, [INCOME, LOG]).debt(
            SourceBatch.of(make_responses_df(*rows))
        )
        pending_df = backlog.address(make_responses_df(*rows)).filter(
            "endpoint = 'income' AND owed_to IS NOT NULL"
        )
        return backlog.is_whole, {
            row.response_id: set(row.owed_to) for row in pending_df.collect()
        }

    load_days(warehouse, make_responses_df(*RESPONSES), [day(1)], [LOG])
    expected = {1: {INCOME.name}, 2: {INCOME.name}, 5: {INCOME.name, LOG.name}}
    assert get_backlog(*RESPONSES) == (True, expected)
    assert get_backlog(*RESPONSES, LATE_RESPONSE) == (
        False,
        expected | {7: {INCOME.name, LOG.name}},
    )


@pytest.mark.parametrize(
    "stop", [LOG, bronze.LOAD_RECEIPTS, bronze.LOAD_LEDGER], ids=str
)
def test_interrupted_load_writes_no_ledger_entries_and_resumes(
    warehouse, monkeypatch, stop
):
    original_rename = HadoopFileSystem.rename

    def failing_rename(fs, source, target):
        if f"/{stop.name}/" in target:
            raise OSError("stopped")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "rename", failing_rename)
        load_days(warehouse, make_responses_df(*RESPONSES), tables=[INCOME, LOG])
    ledger = Ledger(warehouse, [INCOME, LOG])
    assert set(collect_sorted_rows(ledger.audit(), "verdict")) == {("unrecorded",)}

    load_days(
        warehouse, make_responses_df(*RESPONSES, LATE_RESPONSE), tables=[INCOME, LOG]
    )
    assert entries(warehouse, INCOME) == [(1, day(1), 3, 3), (1, day(2), 1, 1)]
    assert collect_sorted_rows(warehouse.read(LOG), "log_id") == [
        (number,) for number in range(1, 8)
    ]
    assert set(collect_sorted_rows(ledger.audit(), "verdict")) == {("balanced",)}


def test_replaced_table_is_fully_reloaded_and_rebuilt_table_is_skipped(
    warehouse, monkeypatch
):
    load_days(warehouse, make_responses_df(*RESPONSES), tables=[INCOME, LOG])
    warehouse.replace({INCOME: frame(INCOME)})
    assert load_days(
        warehouse, make_responses_df(*RESPONSES), tables=[INCOME, LOG]
    ) == {INCOME: 3, LOG: 0}

    rebuild_tables(warehouse, make_responses_df(*RESPONSES[:4]))
    assert entries(warehouse, INCOME) == [(3, day(1), 2, 2)]
    monkeypatch.setattr(bronze_plans, "decode_answers", None)
    assert load_days(warehouse, make_responses_df(*RESPONSES[:4]), tables=[INCOME]) == {
        INCOME: 0
    }


def test_missing_rows_fail_audit_and_are_reloaded_after_reopen(warehouse, tmp_path):
    write_input_file(tmp_path, bronze.API_RESPONSES, RESPONSES)
    target_args = [
        "--warehouse",
        warehouse.root,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]
    target_args += ["--tables", INCOME.name]
    load_args = ["load", "--input", str(tmp_path), *target_args]
    assert cli.main(load_args) == cli.main(["ledger", *target_args]) == 0

    for file in tmp_path.glob(
        "warehouse/bronze/income_statement/**/*=2025-01-01/*.parquet"
    ):
        file.unlink()
    assert cli.main(["ledger", *target_args, "--output", str(tmp_path)]) == 1
    assert "mismatch" in "".join(
        f.read_text() for f in tmp_path.glob("ledger_audit.csv/*.csv")
    )
    with pytest.raises(CheckFailed, match="income_statement 2025-01-01 daily"):
        load_days(
            warehouse, make_responses_df(*RESPONSES, LATE_RESPONSE), tables=[INCOME]
        )

    assert cli.main(["ledger", *target_args, "--reopen"]) == cli.main(load_args) == 0
    stored_ids = collect_sorted_rows(
        warehouse.read(INCOME, lineage=True), "response_id"
    )
    assert stored_ids == [(1,), (1,), (5,), (7,)] and not warehouse.exists(LOG)


def test_empty_batch_writes_no_entry_and_unsupported_tables_are_rejected(warehouse):
    assert load_days(warehouse, make_responses_df(), tables=[LOG]) == {LOG: 0}
    assert Ledger(warehouse, [LOG]).audit().isEmpty()
    with pytest.raises(ValueError, match="index_tickers"):
        load_days(warehouse, make_responses_df(), tables=[bronze.INDEX_TICKERS])
