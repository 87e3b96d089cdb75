"""Gold: valuations, rankings and dashboard tables."""

from worthline.schemas.silver import STATEMENT_HISTORY
from worthline.schemas.table import Table


def _per_ticker_table(name: str, values_ddl: str) -> Table:
    return Table("gold", name, f"ticker string, {values_ddl}", key=("ticker",))


def _fact_table(name: str, ddl: str, key: tuple[str, ...]) -> Table:
    return Table("gold", name, f"company_key bigint not null, {ddl}", key)


DCF_VALUE = _per_ticker_table(
    "dcf_value",
    """fiscal_year int, growth double not null, enterprise_value double, intrinsic_value double,
    reason string""",
)
REVERSE_DCF = _per_ticker_table(
    "reverse_dcf", "implied_growth double, growth_gap double, reason string"
)
MARGIN_OF_SAFETY = _per_ticker_table(
    "margin_of_safety",
    """current_price decimal(18,4), intrinsic_value double, margin_of_safety double,
    buy_below double""",
)
RANKING = _per_ticker_table(
    "ranking_table",
    """sector string, margin_of_safety double not null, quality_score int,
    overall_rank bigint not null, sector_rank bigint not null""",
)
WATCHLIST = _per_ticker_table(
    "watchlist",
    """position int not null, company_name string, sector string, current_price decimal(18,4),
    intrinsic_value double, margin_of_safety double, quality_score int""",
)
DECISIONS = _per_ticker_table(
    "decisions",
    """sector string, intrinsic_value double, reason string, implied_growth double,
    margin_of_safety double, overall_rank bigint, sector_rank bigint,
    on_watchlist boolean not null""",
)
VALUATION_HISTORY = Table(
    "gold",
    "valuation_history",
    """as_of date, ticker string, fiscal_year int, current_price decimal(18,4),
    intrinsic_value double, margin_of_safety double""",
    key=("as_of", "ticker"),
    partition_by=("as_of",),
)
TRADES = Table(
    "gold",
    "trades",
    """ticker string, entry_date date, entry_price decimal(18,4) not null,
    entry_value double not null, exit_date date not null, exit_price decimal(18,4) not null,
    exit_reason string not null, trade_return double not null""",
    key=("ticker", "entry_date"),
)
SECTOR_DASHBOARD = Table(
    "gold",
    "sector_dashboard",
    """group_level string, sector string, industry string, companies bigint not null,
    ranked bigint not null, undervalued bigint not null, median_margin double,
    mean_quality double""",
    key=("group_level", "sector", "industry"),
)
ALERT_VALUES = _per_ticker_table("alert_values", "intrinsic_value double not null")
PRICE_ALERTS = Table(
    "gold",
    "price_alerts",
    """ticker string, alert_date date, lowest_price decimal(18,4) not null,
    margin_of_safety double not null, first_load_ts timestamp_ntz not null""",
    key=("alert_date", "ticker"),
    upserted=True,
)

DIM_COMPANY = Table(
    "gold",
    "dim_company",
    """company_key bigint, ticker string, valid_from date, valid_to date, company_name string,
    sector string, industry string, ceo string, is_actively_trading boolean, fetch_days bigint""",
    key=("company_key",),
    numbered_by="company_key",
)
DIM_CALENDAR = Table(
    "gold",
    "dim_calendar",
    "calendar_date date, year int, quarter int, month int, iso_weekday int",
    key=("calendar_date",),
)
FACT_QUOTE = _fact_table(
    "fact_quote",
    """ticker string, price_date date, price decimal(18,4), fiscal_year int, eps decimal(18,6),
    eps_fetch_date date, pe_ratio double""",
    ("ticker", "price_date"),
)
FACT_STATEMENT = _fact_table(
    "fact_statement", STATEMENT_HISTORY.ddl, STATEMENT_HISTORY.key
)
FACT_VALUATION = _fact_table(
    "fact_valuation", VALUATION_HISTORY.ddl, VALUATION_HISTORY.key
)
