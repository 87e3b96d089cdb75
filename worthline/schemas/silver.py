"""Silver: cleaned, current versions of the bronze rows, and the features derived from them."""

from dataclasses import replace

from worthline.schemas.bronze import (
    BALANCE_AMOUNTS_DDL,
    CASH_FLOWS_DDL,
    CASHFLOW_AMOUNTS_DDL,
    FETCH_AUDIT_DDL,
    INCOME_AMOUNTS_DDL,
    PROFILE_VALUES_DDL,
)
from worthline.schemas.table import Table

PERIOD_KEY = ("ticker", "fiscal_year", "period")


def _statement_ddl(amounts_ddl: str) -> str:
    return f"""ticker string not null, statement_date date, fiscal_year int not null,
        period string not null, {amounts_ddl}, reported_currency string, {FETCH_AUDIT_DDL}"""


def _per_period_table(name: str, values_ddl: str) -> Table:
    ddl = f"ticker string, fiscal_year int, period string, {values_ddl}"
    return Table("silver", name, ddl, PERIOD_KEY)


CLEAN_INCOME = Table("silver", "income_statement", _statement_ddl(INCOME_AMOUNTS_DDL))
CLEAN_BALANCE = Table("silver", "balance_sheet", _statement_ddl(BALANCE_AMOUNTS_DDL))
CLEAN_CASHFLOW = Table("silver", "cashflow", _statement_ddl(CASHFLOW_AMOUNTS_DDL))
CLEAN_STATEMENTS = (CLEAN_INCOME, CLEAN_BALANCE, CLEAN_CASHFLOW)

REJECTED_ROWS = Table(
    "silver",
    "rejected_rows",
    f"table_name string not null, reject_reason string not null, raw_values string, {FETCH_AUDIT_DDL}",
)
REJECTED_STATEMENTS = replace(REJECTED_ROWS, name="rejected_statements")
REJECTED_UPSERTS = replace(REJECTED_ROWS, name="rejected_upserts", append_only=True)

PROFILE_CURRENT = Table(
    "silver",
    "profile_current",
    f"ticker string, {PROFILE_VALUES_DDL}, fmp_fetch_date date not null",
    key=("ticker",),
)
PROFILE_CHANGES = Table(
    "silver",
    "profile_change_history",
    """ticker string, valid_from date, valid_to date, company_name string, sector string,
    industry string, ceo string, is_actively_trading boolean, fetch_days bigint not null""",
    key=("ticker", "valid_from"),
)
STATEMENT_HISTORY = _per_period_table(
    "statement_history",
    f"""company_name string, sector string, statement_date date, reported_currency string,
    {INCOME_AMOUNTS_DDL}, {BALANCE_AMOUNTS_DDL}, {CASH_FLOWS_DDL}""",
)
STATEMENT_RATIOS = _per_period_table(
    "statement_ratios",
    """stmt_gross_margin double, stmt_operating_margin double, stmt_net_margin double,
    stmt_fcf_margin double, stmt_debt_to_equity double, stmt_debt_to_assets double,
    stmt_asset_turnover double, stmt_roe double, stmt_roa double""",
)
GROWTH_METRICS = _per_period_table(
    "growth_metrics",
    """revenue_yoy double, revenue_cagr3 double, net_income_yoy double, net_income_cagr3 double,
    eps_yoy double, eps_cagr3 double, free_cash_flow_yoy double, free_cash_flow_cagr3 double""",
)
QUALITY_SCORE = _per_period_table(
    "quality_score", "quality_score int not null, signals_known int not null"
)
COMPANY_FEATURES = Table(
    "silver",
    "company_features",
    """ticker string, company_name string, sector string, current_price decimal(18,4),
    fiscal_year int, years_known bigint not null, revenue bigint, free_cash_flow bigint,
    net_debt bigint, stmt_net_margin double, stmt_roe double, revenue_yoy double,
    revenue_cagr3 double, quality_score int, signals_known int""",
    key=("ticker",),
)

INCOME_CURRENT = Table(
    "silver",
    "income_current",
    f"""{_statement_ddl(INCOME_AMOUNTS_DDL)}, action string not null,
    first_stored struct<revenue bigint, net_income bigint, eps decimal(18,6)>""",
    key=PERIOD_KEY,
    upserted=True,
)
CASHFLOW_CURRENT = Table(
    "silver",
    "cashflow_current",
    _statement_ddl(CASHFLOW_AMOUNTS_DDL),
    key=PERIOD_KEY,
    upserted=True,
)

_RESPONSE_VERSION_DDL = "run_ts timestamp_ntz, response_id bigint"
LIVE_SNAPSHOT = Table(
    "silver",
    "live_snapshot",
    f"""ticker string, company_name string, current_price double, shares_outstanding bigint,
    revenue bigint, free_cash_flow bigint, total_equity bigint, pe_ratio double, roe double,
    roa double, endpoints_seen int not null, updated_at timestamp_ntz not null,
    profile struct<{_RESPONSE_VERSION_DDL}, company_name string, current_price double, listed_shares bigint>,
    income struct<{_RESPONSE_VERSION_DDL}, revenue bigint, net_income bigint, weighted_avg_shares_diluted bigint,
        weighted_avg_shares_basic bigint>,
    balance struct<{_RESPONSE_VERSION_DDL}, total_assets bigint, total_equity bigint>,
    cashflow struct<{_RESPONSE_VERSION_DDL}, free_cash_flow bigint>,
    ratios struct<{_RESPONSE_VERSION_DDL}, pe_ratio double>""",
    key=("ticker",),
    upserted=True,
)
PULL_PROGRESS = Table(
    "silver",
    "pull_progress",
    """ticker string, run_date date, requests bigint not null, endpoints_done int not null,
    completed_at timestamp_ntz, profile_at timestamp_ntz, income_at timestamp_ntz,
    balance_at timestamp_ntz, cashflow_at timestamp_ntz, ratios_at timestamp_ntz""",
    key=("run_date", "ticker"),
    upserted=True,
)
FAILURE_WINDOWS = Table(
    "silver",
    "failure_windows",
    """window_start timestamp_ntz, endpoint_name string, requests bigint not null,
    failures bigint not null, failure_rate double, outage boolean not null""",
    key=("window_start", "endpoint_name"),
    upserted=True,
)
COUNTED_IN_PROGRESS = Table(
    "silver", "counted_in_pull_progress", "log_id bigint not null", append_only=True
)
COUNTED_IN_WINDOWS = replace(COUNTED_IN_PROGRESS, name="counted_in_failure_windows")
