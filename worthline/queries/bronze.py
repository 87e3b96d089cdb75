"""Queries for bronze-layer ingestion and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
)

from worthline.functions.conditions import any_null
from worthline.functions.times import utc_now
from worthline.operators import upkeep
from worthline.operators.responses import fullest_answers
from worthline.operators.rows import union_by_name
from worthline.plans import setup
from worthline.plans.bronze import (
    compact_income,
    load_days,
    load_responses,
    log_responses,
    rebuild_tables,
)
from worthline.plans.fetch import Pull
from worthline.plans.gaps import fill_gaps
from worthline.plans.ledger import Ledger
from worthline.plans.purge import PURGE_COLUMNS, purge_api_keys
from worthline.schemas import bronze
from worthline.schemas.table import Table
from worthline.sources.dataset import TableSource, open_tables
from worthline.sources.transport import replay_transport
from worthline.sources.warehouse import Warehouse
from worthline.streaming.responses import ingest

_DATA_AND_LOG_TABLES = (*bronze.DATA_TABLES, bronze.API_RUN_LOG)


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the seven bronze tables and return their columns with row and null counts."""
    warehouse = Warehouse.scratch(spark)
    setup.initialize_warehouse(warehouse, open_tables(spark, folder).read)
    return setup.describe_tables(warehouse)


def bronze_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return data and log table row counts before and after loading the new daily pulls."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.migrate_history(warehouse, source.read, _DATA_AND_LOG_TABLES)
    load_days(warehouse, source.read(bronze.API_RESPONSES))
    return union_by_name(
        warehouse.read(table, lineage=True).agg(
            lit(table.name).alias("table_name"),
            count_if(isnull("response_id")).alias("rows_before"),
            count("response_id").alias("rows_added"),
            count("*").alias("rows_after"),
            count_distinct("ticker").alias("tickers_after"),
        )
        for table in _DATA_AND_LOG_TABLES
    )


def bronze_load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after three loads: the log, the data tables, then late responses."""
    responses = open_tables(spark, folder).read(bronze.API_RESPONSES)
    warehouse = Warehouse.scratch(spark)
    load_days(
        warehouse, _filter_on_time_responses(responses), tables=[bronze.API_RUN_LOG]
    )
    load_days(
        warehouse, _filter_on_time_responses(responses), tables=bronze.DATA_TABLES
    )
    load_days(warehouse, responses, tables=_DATA_AND_LOG_TABLES)
    ledger = Ledger(warehouse, _DATA_AND_LOG_TABLES)
    ledger.require_balanced()
    entries = ledger.entries().filter(col("responses") > 0)
    return entries.select(
        "load_no", "table_name", "fetch_date", "run_id", "responses", "rows_added"
    )


def bronze_ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile ledger and table row counts when only the stream has loaded late responses."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, source.stream(bronze.API_RESPONSES))
    load_days(
        warehouse,
        _filter_on_time_responses(source.read(bronze.API_RESPONSES)),
        tables=_DATA_AND_LOG_TABLES,
    )
    return Ledger(warehouse, _DATA_AND_LOG_TABLES).audit()


def table_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the data tables from raw responses only and return counts per table and day."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.migrate_history(warehouse, source.read, bronze.DATA_TABLES)
    rebuild_tables(warehouse, source.read(bronze.API_RESPONSES))
    rows = union_by_name(
        warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            "fmp_fetch_date",
            "ticker",
            (~any_null(table.columns)).alias("is_complete"),
        )
        for table in bronze.DATA_TABLES
    )
    return rows.groupBy("table_name", "fmp_fetch_date").agg(
        count("*").alias("row_count"),
        count_distinct("ticker").alias("tickers"),
        count_if("is_complete").alias("complete_rows"),
    )


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile rows loaded from raw responses."""
    return _load_and_read_table(spark, folder, bronze.COMPANY_PROFILE).drop(
        "record_pos"
    )


def bronze_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return the income statement rows loaded from raw responses, one per reported period."""
    return _load_and_read_table(spark, folder, bronze.INCOME_STATEMENT)


def bronze_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balance sheet rows loaded from raw responses, one per reported period."""
    return _load_and_read_table(spark, folder, bronze.BALANCE_SHEET)


def bronze_cashflow(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cash flow rows loaded from raw responses, one per reported period."""
    return _load_and_read_table(spark, folder, bronze.CASHFLOW)


def bronze_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio rows loaded from raw responses, enriched with ROE and ROA."""
    return _load_and_read_table(spark, folder, bronze.RATIOS_TTM).drop("record_pos")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return provider values that violate a bronze column's type, range or length constraint."""
    return _load_and_read_table(spark, folder, bronze.VALUE_VIOLATIONS)


def api_run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request log rows appended for raw responses, continuing the log's ID sequence."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    log = bronze.API_RUN_LOG
    setup.migrate_history(warehouse, source.read, [log])
    log_responses(warehouse, source.read(bronze.API_RESPONSES))
    return (
        warehouse.read(log, lineage=True)
        .filter(isnotnull("pull_date"))
        .select(*log.columns)
    )


def statement_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backfill outcome per missing year, replaying the most complete responses."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.migrate_history(warehouse, source.read, bronze.STATEMENT_TABLES)
    transport = replay_transport(
        source.read(bronze.API_RESPONSES), choose=fullest_answers
    )
    return fill_gaps(warehouse, transport, Pull.rehearsal(spark, utc_now().date()))


def api_key_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge exposed API keys and return the affected log rows and responses after redaction."""
    warehouse = Warehouse.scratch(spark)
    purge_api_keys(warehouse, open_tables(spark, folder))
    redacted = union_by_name(
        warehouse.read(table)
        .select(lit(table.name), id_col, "run_ts", *text_cols)
        .toDF("table_name", "row_id", "run_ts", "url", "error")
        for table, (id_col, *text_cols) in PURGE_COLUMNS.items()
    )
    join_keys = ["table_name", "row_id"]
    removed_count = F.sum("occurrences").cast("int").alias("keys_removed")
    exposures = (
        warehouse.read(bronze.KEY_EXPOSURES).groupBy(*join_keys).agg(removed_count)
    )
    return redacted.dropDuplicates(join_keys).join(exposures, join_keys)


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the income table with unchanged refetches deduplicated."""
    warehouse = Warehouse.scratch(spark)
    compact_income(warehouse, open_tables(spark, folder).read(bronze.INCOME_STATEMENT))
    return warehouse.read(bronze.COMPACTED_INCOME)


def dedup_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicates, duplicate keys and conflicting keys in each data table."""
    return upkeep.compute_duplicate_metrics(
        _read_data_tables(open_tables(spark, folder))
    )


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age of the latest row per universe ticker and data table."""
    source = open_tables(spark, folder)
    return upkeep.compute_freshness(
        source.read(bronze.INDEX_TICKERS), _read_data_tables(source)
    )


def load_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged successes with no stored rows, and stored rows with no log entry."""
    source = open_tables(spark, folder)
    return upkeep.find_unmatched_loads(
        source.read(bronze.API_RUN_LOG), _read_data_tables(source)
    )


def _filter_on_time_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(to_date("run_ts") <= col("fetch_date"))


def _load_and_read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_responses(
        warehouse, open_tables(spark, folder).read(bronze.API_RESPONSES), [table]
    )
    return warehouse.read(table, lineage=True).select(
        "response_id", "record_pos", *table.columns
    )


def _read_data_tables(source: TableSource) -> upkeep.DataTables:
    return {table: source.read(table) for table in bronze.DATA_TABLES}
