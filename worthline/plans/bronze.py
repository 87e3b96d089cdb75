"""Load raw responses into the bronze tables.

Loads are idempotent: every row carries its response id, and each table skips responses it already
contains. A load can be interrupted at any point, even between two tables, and safely rerun. The
ledger tracks the responses processed for each table, so a daily load reads only the pending ones.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    lit,
    zeroifnull,
)

from worthline.operators.checks import require_count
from worthline.operators.joins import LookupKeys, semi_join_keys
from worthline.operators.ledger import RUN_KEY
from worthline.operators.ordering import with_row_index
from worthline.operators.records import (
    PULL_KEY,
    to_bronze_rows,
    find_changed_ratios,
    decode_answers,
    decode_responses,
    newest_operands,
    own_rows,
    extract_return_operands,
    get_stored_operands,
    value_violations,
    with_return_ratios,
    without_records,
)
from worthline.operators.responses import log_entries, mask_api_keys
from worthline.operators.rows import union_by_name
from worthline.operators.upkeep import to_observations, merge_observations
from worthline.plans.ledger import PendingLoad, Ledger, SourceBatch
from worthline.schemas.bronze import (
    API_RUN_LOG,
    COMPACTED_INCOME,
    DATA_TABLES,
    RAW_PAYLOAD,
    RETURN_OPERANDS,
    UNUSABLE_RESPONSES,
    VALUE_VIOLATIONS,
)
from worthline.schemas.table import Table
from worthline.session import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_scratch,
    run_concurrently,
)
from worthline.sources.provider import BALANCE, ENDPOINTS, INCOME, RATIOS
from worthline.sources.warehouse import TableData, RowCounts, Warehouse

DAILY_TABLES = (*DATA_TABLES, API_RUN_LOG, VALUE_VIOLATIONS)
LOADABLE_TABLES = (*DAILY_TABLES, RAW_PAYLOAD)
RATIO_ENDPOINTS = (RATIOS, INCOME, BALANCE)

# Maps each table to the function that builds its rows from the decoded responses.
_ROW_BUILDERS = {
    **{endpoint.table: partial(own_rows, endpoint=endpoint) for endpoint in ENDPOINTS},
    API_RUN_LOG: log_entries,
    VALUE_VIOLATIONS: value_violations,
    UNUSABLE_RESPONSES: without_records,
}
_REQUEST_ORDER = ("run_ts", "response_id")
_DAILY_REQUEST_ORDER = ("pull_date", *_REQUEST_ORDER)
_OPERAND_TABLES = {INCOME.table, BALANCE.table}

RowFilters = Mapping[Table, Callable[[DataFrame], DataFrame]]


def archive_responses(warehouse: Warehouse, responses: DataFrame) -> int:
    """Archive full runs verbatim, with API keys masked. Re-archiving a run overwrites only that run."""
    deduplicated = mask_api_keys(responses).dropDuplicates(["response_id"])
    return warehouse.load({RAW_PAYLOAD: deduplicated})[RAW_PAYLOAD]


def list_pull_dates(responses: DataFrame) -> list[date]:
    """Return the distinct fetch dates of the responses in ascending order."""
    return sorted(day for [day] in responses.select("fetch_date").distinct().collect())


def load_days(
    warehouse: Warehouse,
    responses: DataFrame,
    days: Iterable[date] | None = None,
    tables: Collection[Table] = DAILY_TABLES,
) -> RowCounts:
    """Incrementally load responses into ``tables``, tracking each table independently.

    ``days`` defaults to all days in ``responses``. Log ids are assigned day by day, oldest first.
    Returns the number of rows added to each table.
    """
    return load_offer(warehouse, SourceBatch.of(responses, days), tables)


def log_responses(warehouse: Warehouse, responses: DataFrame) -> int:
    """Log new responses in request order and return their count.

    The responses remain pending for all other tables.
    """
    row_counts = load_offer(
        warehouse, SourceBatch.of(responses), [API_RUN_LOG], log_order=_REQUEST_ORDER
    )
    return row_counts[API_RUN_LOG]


def load_offer(
    warehouse: Warehouse,
    batch: SourceBatch,
    tables: Collection[Table],
    row_filters: RowFilters | None = None,
    log_order: Sequence[str] = _DAILY_REQUEST_ORDER,
) -> RowCounts:
    """Load pending responses into a subset of ``LOADABLE_TABLES`` and record them in the ledger.

    ``row_filters`` can restrict a table's rows. The response is still marked as processed for that
    table, so later loads won't add the excluded rows.
    """
    if unsupported_tables := [
        str(table) for table in tables if table not in LOADABLE_TABLES
    ]:
        raise ValueError(
            f"responses can't be loaded into {', '.join(unsupported_tables)}"
        )
    warehouse.create(*tables)
    ledger = Ledger(warehouse, tables)
    row_counts = dict.fromkeys(tables, 0)
    if not (pending := ledger.debt(batch)):
        return row_counts

    table_data = {}
    if parsed_tables := [table for table in pending.tables if table != RAW_PAYLOAD]:
        # Ratios loaded before their statements read their operands from the source batch.
        needs_batch_operands = (
            RATIOS.table in parsed_tables and not _OPERAND_TABLES <= set(tables)
        )
        responses_for_days = batch.responses.filter(
            col("fetch_date").isin(pending.days)
        )
        decoded = _decode_for_tables(
            parsed_tables,
            responses_for_days if needs_batch_operands else pending.responses,
            pending,
        )
        table_data = _build_new_rows(
            warehouse,
            decoded,
            parsed_tables,
            pending.days,
            log_order,
            row_filters or {},
        )
    if RAW_PAYLOAD in pending.tables:
        table_data[RAW_PAYLOAD] = _get_full_runs(warehouse, pending)
    return row_counts | ledger.settle(pending, table_data)


def load_responses(
    warehouse: Warehouse, responses: DataFrame, tables: Collection[Table]
) -> RowCounts:
    """Append a batch's rows to each of ``tables``, skipping responses the table already contains.

    Intended for streams, which track new data without the ledger. The next :func:`load_days` call
    with the same responses records them in the ledger without creating duplicates.
    """
    days = list_pull_dates(responses) if any(map(warehouse.exists, tables)) else []
    decoded = _decode_for_tables(tables, responses)
    return warehouse.load(
        _build_new_rows(warehouse, decoded, tables, days, _REQUEST_ORDER, {})
    )


def rebuild_tables(warehouse: Warehouse, responses: DataFrame) -> RowCounts:
    """Drop and rebuild the five data tables from ``responses``, discarding all existing rows."""
    decoded = _decode_for_tables(DATA_TABLES, responses)
    ledger = Ledger(warehouse, DATA_TABLES)
    table_data = {
        endpoint.table: to_bronze_rows(decoded, endpoint) for endpoint in ENDPOINTS
    }
    row_counts = warehouse.replace(table_data, redeclare=True)
    if pending := ledger.debt(SourceBatch.of(responses)):
        ledger.settle(pending, {})
    return row_counts


def complete_ratios(warehouse: Warehouse, responses: DataFrame, label: str = "") -> int:
    """Load a batch's ratios and update the stored return ratios affected by its statements.

    Operands are also persisted, so ratios and statements can arrive in either order. Lookups are
    limited to the batch's tickers and days. Returns the number of new or corrected rows written.
    """
    decoded = checkpoint(decode_answers(responses, RATIO_ENDPOINTS))
    warehouse.merge(
        RETURN_OPERANDS, extract_return_operands(decoded), newest_operands, label
    )
    pull_keys, metrics = checkpoint_with_metrics(
        decoded.select(*PULL_KEY).distinct(),
        count=count("*"),
        days=collect_set("fmp_fetch_date"),
    )
    keys = LookupKeys(pull_keys, metrics["count"])
    stored_ratios, *statements = (
        warehouse.find(e.table, keys, metrics["days"]) for e in RATIO_ENDPOINTS
    )
    operands = union_by_name(
        [get_stored_operands(*statements), warehouse.find(RETURN_OPERANDS, keys)]
    )
    changed_ratios = find_changed_ratios(
        stored_ratios, own_rows(decoded, RATIOS), newest_operands(operands)
    )
    return warehouse.load({RATIOS.table: changed_ratios}, label)[RATIOS.table]


def compact_income(warehouse: Warehouse, income: DataFrame) -> int:
    """Publish a compacted copy of the income table, merging unchanged refetches into one row."""

    def validate_row_count(staged: TableData) -> None:
        [total_copies] = (
            staged[COMPACTED_INCOME].agg(zeroifnull(F.sum("copies"))).first()
        )
        require_count(COMPACTED_INCOME, income.count(), total_copies)

    compacted = merge_observations(to_observations(income))
    return warehouse.replace({COMPACTED_INCOME: compacted}, validate_row_count)[
        COMPACTED_INCOME
    ]


def _get_full_runs(warehouse: Warehouse, pending: PendingLoad) -> DataFrame:
    """Combine pending responses with the rest of their runs, since the archive overwrites whole runs."""
    affected_runs = pending.runs_of(RAW_PAYLOAD)
    incoming = mask_api_keys(pending.responses).select(*RAW_PAYLOAD.columns)
    combined = warehouse.read(RAW_PAYLOAD, pending.days).unionByName(incoming)
    return semi_join_keys(
        combined, affected_runs, pending.account_count
    ).dropDuplicates(["response_id"])


def _decode_for_tables(
    tables: Collection[Table], responses: DataFrame, pending: PendingLoad | None = None
) -> DataFrame:
    """Read the raw responses once and decode only what ``tables`` require.

    ``owed_to`` lists each response's target tables: all of them, unless restricted by ``pending``.
    """
    audit = VALUE_VIOLATIONS in tables
    operand_endpoints = (INCOME, BALANCE) if RATIOS.table in tables else ()
    endpoints = [
        e for e in ENDPOINTS if audit or e.table in tables or e in operand_endpoints
    ]
    if set(tables) <= set(DATA_TABLES):
        decoded = decode_answers(responses, endpoints)
    else:
        unused_columns = () if API_RUN_LOG in tables else ("url", "error")
        decoded = decode_responses(responses, endpoints, audit).drop(*unused_columns)
    if pending is None:
        decoded = decoded.withColumn("owed_to", lit([table.name for table in tables]))
    else:
        decoded = pending.address(decoded)
    has_multiple_consumers = len(tables) > 1 or operand_endpoints
    return materialize_to_scratch(decoded) if has_multiple_consumers else decoded


def _build_new_rows(
    warehouse: Warehouse,
    decoded: DataFrame,
    tables: Collection[Table],
    days: Collection[date],
    log_order: Sequence[str],
    row_filters: RowFilters,
) -> dict[Table, DataFrame]:
    """Build each table's new rows, scanning only ``days`` for previously loaded responses."""

    def build_table_rows(table: Table) -> DataFrame:
        existing = warehouse.read(table, days, lineage=True)
        pending_responses = decoded.filter(array_contains("owed_to", table.name))
        new_rows = _ROW_BUILDERS[table](pending_responses).join(
            existing, "response_id", "left_anti"
        )
        new_rows = row_filters[table](new_rows) if table in row_filters else new_rows
        if table == RATIOS.table:
            return with_return_ratios(
                new_rows, _merge_stored_operands(warehouse, days, decoded)
            )
        return assign_log_ids(new_rows) if table == API_RUN_LOG else new_rows

    def assign_log_ids(entries: DataFrame) -> DataFrame:
        # The load validates that the new ids are unique, and they are all greater than the stored ids.
        log_id = col("place") + warehouse.next_id(API_RUN_LOG)
        value_columns = (name for name in API_RUN_LOG.columns if name != "log_id")
        log_rows = entries.select("response_id", "pull_date", *value_columns)
        return with_row_index(log_rows, log_order, "place").withColumn("log_id", log_id)

    dfs = run_concurrently(
        warehouse.spark, *(partial(build_table_rows, table) for table in tables)
    )
    return dict(zip(tables, dfs))


def _merge_stored_operands(
    warehouse: Warehouse, days: Collection[date], decoded: DataFrame
) -> DataFrame:
    """Merge the decoded return-ratio operands with those stored by batch or streaming loads."""
    statements = (
        warehouse.read(e.table, days, lineage=True) for e in (INCOME, BALANCE)
    )
    streamed_operands = warehouse.read(RETURN_OPERANDS).filter(
        col("fmp_fetch_date").isin(list(days))
    )
    operands = [
        get_stored_operands(*statements),
        streamed_operands,
        extract_return_operands(decoded),
    ]
    return newest_operands(union_by_name(operands))
