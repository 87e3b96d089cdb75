"""Synthetic company data with valid defaults for valuation, which tests can override."""

from tests.rows import frame
from worthline.operators.profiles import get_current_profiles
from worthline.operators.statements import Statements, build_yearly_history
from worthline.operators.valuation import Assumptions, value_companies
from worthline.schemas.bronze import COMPANY_PROFILE

VALID_COMPANY = {
    "current_price": 10,
    "currency": "USD",
    "reported_currency": "USD",
    "is_etf": False,
    "is_actively_trading": True,
    "weighted_avg_shares_diluted": 100,
    "net_debt": 0,
    "free_cash_flow": 100,
}


def make_bronze_tables(*companies):
    """Build the profile and statement tables, each with one row per dict of overrides."""
    rows = [VALID_COMPANY | company for company in companies]
    return frame(COMPANY_PROFILE, *rows), Statements.of(
        lambda table: frame(table, *rows)
    )


def make_silver_tables(*companies):
    profiles, statements = make_bronze_tables(*companies)
    return get_current_profiles(profiles), build_yearly_history(statements)


def value(*companies, assumptions=Assumptions()):
    return value_companies(*make_silver_tables(*companies), assumptions)
