"""The data provider's five endpoints and their mappings from JSON keys to bronze columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from worthline.schemas import bronze
from worthline.schemas.table import Table

BASE_URL = "https://api.provider.example/stable/"


@dataclass(frozen=True, eq=False)
class Endpoint:
    """A provider API endpoint and the bronze table it populates.

    Attributes:
        fields: The source JSON keys for each column, in order of preference.
        per_period: Whether the response has one record per period, latest first, up to a limit set
            in the request. Otherwise, only the first record of the response is used.
    """

    name: str
    path: str
    table: Table
    fields: Mapping[str, tuple[str, ...]]
    per_period: bool = False


# The provider's endpoint paths and JSON keys.
_PERIOD_FIELDS = {
    "statement_date": ("date",),
    "fiscal_year": ("fiscalYear",),
    "period": ("period",),
    "reported_currency": ("reportedCurrency",),
}
PROFILE = Endpoint(
    "profile",
    "profile",
    bronze.COMPANY_PROFILE,
    {
        "company_name": ("companyName", "name"),
        "sector": ("sector",),
        "industry": ("industry",),
        "current_price": ("price",),
        "market_cap": ("marketCap", "mktCap"),
        "beta": ("beta",),
        "country": ("country",),
        "currency": ("currency",),
        "website": ("website",),
        "ceo": ("ceo",),
        "ipo_date": ("ipoDate",),
        "is_etf": ("isEtf",),
        "is_actively_trading": ("isActivelyTrading",),
    },
)
INCOME = Endpoint(
    "income",
    "income-statement",
    bronze.INCOME_STATEMENT,
    {
        **_PERIOD_FIELDS,
        "revenue": ("revenue",),
        "gross_profit": ("grossProfit",),
        "operating_income": ("operatingIncome",),
        "net_income": ("netIncome",),
        "eps": ("eps",),
        "weighted_avg_shares_diluted": ("weightedAverageShsOutDil",),
    },
    per_period=True,
)
BALANCE = Endpoint(
    "balance",
    "balance-sheet-statement",
    bronze.BALANCE_SHEET,
    {
        **_PERIOD_FIELDS,
        "cash_and_short_term_investments": (
            "cashAndShortTermInvestments",
            "cashAndCashEquivalents",
        ),
        "total_assets": ("totalAssets",),
        "total_debt": ("totalDebt",),
        "net_debt": ("netDebt",),
        "total_equity": ("totalStockholdersEquity", "totalEquity"),
    },
    per_period=True,
)
CASHFLOW = Endpoint(
    "cashflow",
    "cash-flow-statement",
    bronze.CASHFLOW,
    {
        **_PERIOD_FIELDS,
        "operating_cash_flow": (
            "operatingCashFlow",
            "netCashProvidedByOperatingActivities",
        ),
        "capital_expenditure": ("capitalExpenditure",),
        "free_cash_flow": ("freeCashFlow",),
        "net_income": ("netIncome",),
    },
    per_period=True,
)
RATIOS = Endpoint(
    "ratios",
    "ratios-ttm",
    bronze.RATIOS_TTM,
    {
        "pe_ratio": ("priceToEarningsRatioTTM",),
        "pb_ratio": ("priceToBookRatioTTM",),
        "ps_ratio": ("priceToSalesRatioTTM",),
        "current_ratio": ("currentRatioTTM",),
        "debt_to_equity": ("debtToEquityRatioTTM",),
        "gross_margin": ("grossProfitMarginTTM",),
        "operating_margin": ("operatingProfitMarginTTM",),
        "net_margin": ("netProfitMarginTTM",),
    },
)
# Share counts that the provider sends but no bronze table stores.
UNSTORED_FIELDS = {
    PROFILE: {"listed_shares": ("sharesOutstanding",)},
    INCOME: {"weighted_avg_shares_basic": ("weightedAverageShsOut",)},
}

ENDPOINTS = (PROFILE, INCOME, BALANCE, CASHFLOW, RATIOS)
ENDPOINT_NAMES = [endpoint.name for endpoint in ENDPOINTS]
