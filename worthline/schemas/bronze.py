"""Bronze: raw inputs, and the provider's data flattened but not cleaned."""

from dataclasses import replace

from worthline.schemas.table import Table

_PAGE_DDL = """page_id bigint not null, list_id bigint not null, fetched_at timestamp_ntz not null,
    status int, html string"""
_RESPONSE_DDL = """response_id bigint not null, run_id string not null, ticker string not null,
    endpoint string not null, url string not null, status int, body string, error string,
    run_ts timestamp_ntz not null, fetch_date date not null"""
_TICKER_DDL = """ticker varchar(20) not null, company_name varchar(255), source varchar(100) not null,
    load_date date not null, load_ts timestamp_ntz not null"""
_PERIOD_DDL = "statement_date date, fiscal_year varchar(20), period varchar(20)"

FETCH_AUDIT_DDL = "fmp_fetch_date date not null, load_ts timestamp_ntz not null"
PROFILE_VALUES_DDL = """company_name varchar(255), sector varchar(255), industry varchar(255),
    current_price decimal(18,4), market_cap bigint, beta decimal(18,6), country varchar(100),
    currency varchar(50), website varchar(500), ceo varchar(255), ipo_date date, is_etf boolean,
    is_actively_trading boolean"""
INCOME_AMOUNTS_DDL = """revenue bigint, gross_profit bigint, operating_income bigint, net_income bigint,
    eps decimal(18,6), weighted_avg_shares_diluted bigint"""
BALANCE_AMOUNTS_DDL = """cash_and_short_term_investments bigint, total_assets bigint, total_debt bigint,
    net_debt bigint, total_equity bigint"""
CASH_FLOWS_DDL = (
    "operating_cash_flow bigint, capital_expenditure bigint, free_cash_flow bigint"
)
CASHFLOW_AMOUNTS_DDL = f"{CASH_FLOWS_DDL}, net_income bigint"
_RATIOS_DDL = """pe_ratio decimal(18,6), pb_ratio decimal(18,6), ps_ratio decimal(18,6),
    current_ratio decimal(18,6), debt_to_equity decimal(18,6), gross_margin decimal(18,6),
    operating_margin decimal(18,6), net_margin decimal(18,6), roe decimal(18,6),
    roa decimal(18,6)"""


def _table_with_lineage(
    name: str, ddl: str, numbered_by: str = "", observed: str | None = None
) -> Table:
    """Define an append-only table that tracks each row's source response for idempotent loads.

    Rows are partitioned by pull date. Migrated history has no lineage, so it is partitioned by
    the month of its ``observed`` column.
    """
    return Table(
        "bronze",
        name,
        ddl,
        key=(numbered_by,) if numbered_by else (),
        dated_by=f"coalesce(pull_date, trunc(date({observed or 'NULL'}), 'month'))",
        append_only=True,
        lineage_ddl="response_id bigint, record_pos int, pull_date date",
        numbered_by=numbered_by,
    )


def _date_partitioned_table(name: str, ddl: str, numbered_by: str = "") -> Table:
    return Table(
        "bronze",
        name,
        ddl,
        dated_by="fetch_date",
        append_only=True,
        numbered_by=numbered_by,
    )


def _data_table(name: str, values_ddl: str) -> Table:
    ddl = f"ticker varchar(20) not null, {values_ddl}, {FETCH_AUDIT_DDL}"
    return _table_with_lineage(name, ddl, observed="fmp_fetch_date")


def _statement_table(name: str, amounts_ddl: str) -> Table:
    return _data_table(
        name, f"{_PERIOD_DDL}, {amounts_ddl}, reported_currency varchar(20)"
    )


CONSTITUENT_PAGES = Table(
    "bronze",
    "constituent_pages",
    _PAGE_DDL,
    ("page_id",),
    append_only=True,
    numbered_by="page_id",
)
TICKER_FILES = Table(
    "bronze",
    "ticker_files",
    "file_id bigint not null, file_name string not null, csv_text string",
    key=("file_id",),
)
MEMBER_LISTS = Table(
    "bronze", "member_lists", "list_id bigint, url varchar(1000)", ("list_id",)
)
API_RESPONSES = _date_partitioned_table(
    "api_responses", _RESPONSE_DDL, numbered_by="response_id"
)
PAGE_RESPONSES = _date_partitioned_table(
    "page_responses",
    """run_id string not null, url_sha256 string not null, url string not null, status int,
    body string, error string, run_ts timestamp_ntz not null, fetch_date date not null""",
)
RAW_PAYLOAD = Table(
    "bronze",
    "raw_payload",
    _RESPONSE_DDL,
    ("response_id",),
    partition_by=("fetch_date", "run_id"),
)

DEFAULT_SOURCE = "Wikipedia"
INDEX_TICKERS = Table(
    "bronze",
    "index_tickers",
    _TICKER_DDL,
    key=("ticker",),
    defaults=(("source", DEFAULT_SOURCE),),
)
TICKER_REGISTER = Table(
    "bronze",
    "ticker_register",
    f"{_TICKER_DDL}, previous_name varchar(255), action string not null, is_member boolean not null",
    key=("ticker",),
)

COMPANY_PROFILE = _data_table("company_profile", PROFILE_VALUES_DDL)
INCOME_STATEMENT = _statement_table("income_statement", INCOME_AMOUNTS_DDL)
BALANCE_SHEET = _statement_table("balance_sheet", BALANCE_AMOUNTS_DDL)
CASHFLOW = _statement_table("cashflow", CASHFLOW_AMOUNTS_DDL)
# Ratio rows are upserted because late-arriving statements can correct their ROE and ROA.
RATIOS_TTM = replace(
    _data_table("ratios_ttm", _RATIOS_DDL),
    append_only=False,
    upserted=True,
    identified_by="response_id",
    sorted_by=("ticker",),
)
API_RUN_LOG = _table_with_lineage(
    "api_run_log",
    """log_id bigint not null, run_ts timestamp_ntz not null, ticker varchar(20),
    endpoint_name varchar(100) not null, request_url varchar(1000), http_status_code int,
    success_flag boolean not null, error_message varchar(2000)""",
    numbered_by="log_id",
    observed="run_ts",
)

STATEMENT_TABLES = (INCOME_STATEMENT, BALANCE_SHEET, CASHFLOW)
DATA_TABLES = (COMPANY_PROFILE, *STATEMENT_TABLES, RATIOS_TTM)
CORE_TABLES = (INDEX_TICKERS, *DATA_TABLES, API_RUN_LOG)

REJECTED_PAGES = Table(
    "bronze",
    "rejected_pages",
    """page_id bigint, list_id bigint, fetched_at timestamp_ntz, verdict string not null,
    missing_columns string, data_rows bigint, null_tickers bigint""",
    key=("page_id",),
)
PARSED_PAGES = Table(
    "bronze",
    "parsed_pages",
    f"{REJECTED_PAGES.ddl}, members array<struct<ticker string, company_name string>>",
    append_only=True,
)
REJECTED_TICKERS = Table(
    "bronze",
    "rejected_tickers",
    "ticker string, company_name string, source string, too_long string not null",
)
UNEXPORTED_TICKERS = replace(REJECTED_TICKERS, name="unexported_tickers")
REJECTED_FILES = Table(
    "bronze",
    "rejected_files",
    "file_path string, problem string not null",
    key=("file_path",),
)
VALUE_VIOLATIONS = _table_with_lineage(
    "value_violations",
    """json_key string not null, ticker string not null, endpoint string not null,
    violation string not null""",
)
COMPACTED_INCOME = Table(
    "bronze",
    "compacted_income_statement",
    f"""ticker varchar(20) not null, {_PERIOD_DDL}, {INCOME_AMOUNTS_DDL}, reported_currency varchar(20),
    first_fetch_date date not null, last_fetch_date date not null, copies bigint not null""",
)

RETURN_OPERANDS = Table(
    "bronze",
    "return_operands",
    """ticker string, fmp_fetch_date date,
    income struct<load_ts timestamp_ntz, response_id bigint, net_income bigint>,
    balance struct<load_ts timestamp_ntz, response_id bigint, total_equity bigint,
        total_assets bigint>""",
    key=("fmp_fetch_date", "ticker"),
    upserted=True,
)
UNUSABLE_RESPONSES = _table_with_lineage(
    "unusable_responses",
    """ticker string not null, endpoint string not null, run_ts timestamp_ntz not null, status int,
    outcome string not null""",
)

_LEDGER_KEY_DDL = (
    "table_name string not null, fetch_date date not null, run_id string not null"
)
LOAD_LEDGER = _date_partitioned_table(
    "load_ledger",
    f"""load_no int not null, {_LEDGER_KEY_DDL}, responses bigint not null, rows_added bigint not null,
    deliveries bigint not null, delivery_hash decimal(38,0) not null, table_version int not null,
    attempt string not null, loaded_at timestamp_ntz not null""",
    numbered_by="load_no",
)
LOAD_RECEIPTS = _date_partitioned_table(
    "load_receipts",
    f"{_LEDGER_KEY_DDL}, response_id bigint not null, attempt string not null",
)

REQUEST_TURNS = Table(
    "bronze",
    "request_turns",
    "ticker string, endpoint string, last_asked date not null, log_id bigint not null",
    key=("ticker", "endpoint"),
    numbered_by="log_id",
)

RUN_STAGES = Table(
    "bronze",
    "run_stages",
    "run_id string not null, stage string not null, finished_at timestamp_ntz not null",
    append_only=True,
)

TICKER_REGISTRY = replace(
    INDEX_TICKERS, name="ticker_registry", ddl=f"{_TICKER_DDL}, verdict string not null"
)
QUARANTINED_OFFERS = Table(
    "bronze",
    "quarantined_offers",
    """ticker string, company_name string, source string not null, reason string not null,
    page_id bigint, row_pos int, file_id bigint""",
)

_GAP_DDL = "ticker string, table_name string, fiscal_year int"
REQUESTED_GAPS = Table(
    "bronze",
    "requested_gaps",
    f"{_GAP_DDL}, endpoint string not null",
    key=("ticker", "table_name", "fiscal_year"),
)
OPEN_GAPS = replace(
    REQUESTED_GAPS, name="open_gaps", ddl=f"{_GAP_DDL}, result string not null"
)

KEY_EXPOSURES = Table(
    "bronze",
    "key_exposures",
    """table_name string, row_id bigint, fingerprint string, run_ts timestamp_ntz not null,
    occurrences int not null""",
    key=("table_name", "row_id", "fingerprint"),
)
EXPOSED_KEYS = Table(
    "bronze",
    "exposed_keys",
    """fingerprint string, row_count bigint not null, first_used timestamp_ntz not null,
    last_used timestamp_ntz not null""",
    key=("fingerprint",),
)
