"""Queries that run individual pipeline steps in isolation, for debugging load results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    map_keys,
    sort_array,
    when,
)

from worthline.functions import text
from worthline.functions.json_values import decode_json, json_type
from worthline.functions.times import load_stamp, utc_now
from worthline.operators import checks, requests, snapshot, universe
from worthline.operators.pages import member_lists
from worthline.operators.records import count_fallback_usage
from worthline.operators.responses import is_http_ok, mask_api_keys
from worthline.operators.rows import union_by_name
from worthline.plans.bronze import log_responses
from worthline.plans.setup import migrate_history
from worthline.plans.universe import refresh_tickers
from worthline.schemas import bronze
from worthline.session import new_scratch_folder
from worthline.sources.csv_export import read_csv, write_csv
from worthline.sources.dataset import open_tables
from worthline.sources.provider import (
    BALANCE,
    CASHFLOW,
    INCOME,
    PROFILE,
    RATIOS,
    Endpoint,
)
from worthline.sources.ticker_lists import read_ticker_texts
from worthline.sources.transport import Pacing
from worthline.sources.warehouse import Warehouse


def universe_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned rows from each list's latest valid page, before deduplication."""
    pages = open_tables(spark, folder).read(bronze.CONSTITUENT_PAGES)
    return universe.get_listed_members(member_lists(pages))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated universe, with the source page and row of each ticker."""
    return universe.deduplicate_members(universe_project(spark, folder))


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the universe with audit columns, using the latest page fetch as the load time."""
    pages = open_tables(spark, folder).read(bronze.CONSTITUENT_PAGES)
    [last_fetch] = pages.agg(F.max("fetched_at")).first()
    audited = dedup_keep_first(spark, folder).withColumns(
        load_stamp(last_fetch or utc_now())
    )
    return audited.select(*bronze.INDEX_TICKERS.columns)


def normalize_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw ticker in the profile table with its normalized form."""
    spellings = _count_spellings(spark, folder, "ticker")
    return spellings.withColumn("ticker", text.normalize_ticker("spelling"))


def clean_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw company name in the profile table with its cleaned form."""
    spellings = _count_spellings(spark, folder, "company_name")
    return spellings.withColumn("company_name", text.clean_text("spelling"))


def request_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batches of a full pull and the request budget each one uses."""
    plan = requests.plan_requests(open_tables(spark, folder).read(bronze.INDEX_TICKERS))
    return requests.summarise_batches(plan, Pacing.pause_seconds)


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON type of each response body, or ``text`` if it is not valid JSON."""
    body_type = coalesce(
        json_type(decode_json("body")), when(isnotnull("body"), "text")
    )
    return (
        _responses(spark, folder)
        .select("response_id", body_type.alias("body_type"))
        .distinct()
    )


def first_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON keys of each response's first record, or null if it has no records."""
    record = get(decode_json("body", "array<map<string,variant>>"), 0)
    keys = when(is_http_ok(), array_join(sort_array(map_keys(record)), ","))
    return (
        _responses(spark, folder)
        .select("response_id", keys.alias("json_keys"))
        .distinct()
    )


def first_truthy(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each column with two JSON keys uses its fallback key."""
    return count_fallback_usage(_responses(spark, folder))


def profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot fields from each ticker's latest profile response."""
    return _fields(spark, folder, PROFILE)


def income_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot fields from each ticker's latest income response."""
    return _fields(spark, folder, INCOME)


def balance_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot fields from each ticker's latest balance-sheet response."""
    return _fields(spark, folder, BALANCE)


def cashflow_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot fields from each ticker's latest cash-flow response."""
    return _fields(spark, folder, CASHFLOW)


def ratio_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot fields from each ticker's latest ratios response."""
    return _fields(spark, folder, RATIOS)


def shares_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provider's three share counts per ticker and the one the snapshot uses."""
    return _read_latest_responses(spark, folder, PROFILE, INCOME).select(
        "ticker",
        "profile.listed_shares",
        "income.weighted_avg_shares_diluted",
        "income.weighted_avg_shares_basic",
        snapshot.shares_outstanding().alias("shares_outstanding"),
    )


def return_on_equity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return on equity per ticker, alongside net income and total equity."""
    roe = snapshot.return_on_equity().alias("roe")
    responses = _read_latest_responses(spark, folder, INCOME, BALANCE)
    return responses.select("ticker", "income.net_income", "balance.total_equity", roe)


def return_on_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return on assets per ticker, alongside net income and total assets."""
    roa = snapshot.return_on_assets().alias("roa")
    responses = _read_latest_responses(spark, folder, INCOME, BALANCE)
    return responses.select("ticker", "income.net_income", "balance.total_assets", roa)


def api_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the request log from the raw responses alone, with log IDs starting at 1."""
    warehouse = Warehouse.scratch(spark)
    log_responses(warehouse, _responses(spark, folder))
    return warehouse.read(bronze.API_RUN_LOG)


def layered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append the masked responses, creating their layer and table, and read them back via SQL."""
    table = bronze.API_RESPONSES
    warehouse = Warehouse.scratch(spark)
    warehouse.load({table: mask_api_keys(_responses(spark, folder))})
    return spark.table(warehouse.sql_name(table))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticker table after a full refresh from the manual lists, keeping known names."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    table = bronze.INDEX_TICKERS
    migrate_history(warehouse, data.read, [table])
    tickers = read_ticker_texts(data.read(bronze.TICKER_FILES))
    refresh_tickers(
        warehouse, universe.build_manual_universe(tickers, warehouse.read(table))
    )
    return warehouse.read(table).select("ticker", "company_name", "source")


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full profile history to CSV and read it back."""
    table = bronze.COMPANY_PROFILE
    profiles = open_tables(spark, folder).read(table)
    export = write_csv(profiles, new_scratch_folder(spark, "exports"), table.name)
    return read_csv(spark, export, table.schema)


def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the seven core bronze tables."""
    return checks.count_table_rows(open_tables(spark, folder).read, bronze.CORE_TABLES)


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each member list has at least one row for a universe load."""
    pages = open_tables(spark, folder).read(bronze.CONSTITUENT_PAGES)
    return universe.count_list_members(member_lists(pages)).withColumn(
        "ok", col("row_count") > 0
    )


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each core bronze table whose ticker is null after normalization."""
    data = open_tables(spark, folder)
    ticker = text.normalize_ticker("ticker").alias("ticker")
    return union_by_name(
        checks.key_report(data.read(table).select(ticker), ["ticker"]).select(
            lit(table.name).alias("table_name"), "row_count", "null_keys"
        )
        for table in bronze.CORE_TABLES
    )


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each core bronze table's source row count with its SQL row count after loading."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    migrate_history(warehouse, data.read)
    expected = checks.count_table_rows(data.read, bronze.CORE_TABLES).toDF(
        "table_name", "expected"
    )
    actual = checks.count_table_rows(
        lambda t: spark.table(warehouse.sql_name(t)), bronze.CORE_TABLES
    )
    counts = expected.join(actual.toDF("table_name", "actual"), "table_name")
    return counts.withColumn("ok", col("expected") == col("actual"))


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return open_tables(spark, folder).read(bronze.API_RESPONSES)


def _read_latest_responses(
    spark: SparkSession, folder: str, *endpoints: Endpoint
) -> DataFrame:
    fields = {endpoint: snapshot.FIELDS[endpoint] for endpoint in endpoints}
    return snapshot.get_latest_responses(_responses(spark, folder), fields)


def _fields(spark: SparkSession, folder: str, endpoint: Endpoint) -> DataFrame:
    return _read_latest_responses(spark, folder, endpoint).select(
        "ticker", f"{endpoint.name}.*"
    )


def _count_spellings(spark: SparkSession, folder: str, column: str) -> DataFrame:
    profiles = open_tables(spark, folder).read(bronze.COMPANY_PROFILE)
    return profiles.groupBy(col(column).alias("spelling")).agg(
        count("*").alias("row_count")
    )
