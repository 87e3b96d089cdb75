import csv

import pytest

from tests.rows import frame, make_timestamp, make_response, collect_sorted_rows
from worthline.operators import responses, snapshot
from worthline.schemas.bronze import API_RESPONSES, INDEX_TICKERS

# A large company's published figures under a fictitious name: (column, endpoint, JSON key, value).
FULL_SNAPSHOT = [
    ("company_name", "profile", "companyName", "Example Inc."),
    ("sector", "profile", "sector", "Technology"),
    ("industry", "profile", "industry", "Consumer Electronics"),
    ("current_price", "profile", "price", 294.3),
    ("market_cap", "profile", "marketCap", 4322488870800),
    ("shares_outstanding", "income", "weightedAverageShsOutDil", 15004697000),
    ("revenue", "income", "revenue", 416161000000),
    ("gross_profit", "income", "grossProfit", 195201000000),
    ("operating_income", "income", "operatingIncome", 133050000000),
    ("net_income", "income", "netIncome", 112010000000),
    ("eps", "income", "eps", 7.49),
    ("weighted_avg_shares_diluted", "income", "weightedAverageShsOutDil", 15004697000),
    ("operating_cash_flow", "cashflow", "operatingCashFlow", 111482000000),
    ("free_cash_flow", "cashflow", "freeCashFlow", 98767000000),
    ("capital_expenditure", "cashflow", "capitalExpenditure", -12715000000),
    (
        "cash_and_short_term_investments",
        "balance",
        "cashAndShortTermInvestments",
        54697000000,
    ),
    ("total_debt", "balance", "totalDebt", 112377000000),
    ("net_debt", "balance", "netDebt", 76443000000),
    ("total_equity", "balance", "totalStockholdersEquity", 73733000000),
    ("pe_ratio", "ratios", "priceToEarningsRatioTTM", 35.500603136308804),
    ("price_to_book", "ratios", "priceToBookRatioTTM", 40.65474366284475),
    ("price_to_sales", "ratios", "priceToSalesRatioTTM", 9.574848753106712),
    ("current_ratio", "ratios", "currentRatioTTM", 1.07035746912159),
    ("debt_to_equity", "ratios", "debtToEquityRatioTTM", 0.7954756740006198),
    ("gross_margin", "ratios", "grossProfitMarginTTM", 0.47862405358827936),
    ("operating_margin", "ratios", "operatingProfitMarginTTM", 0.32643396050876966),
    ("net_margin", "ratios", "netProfitMarginTTM", 0.2715188219084622),
]


def make_snapshot(*rows):
    return snapshot.build_company_snapshot(
        frame(INDEX_TICKERS, {}), frame(API_RESPONSES, *rows)
    )


def test_five_endpoint_responses_populate_all_snapshot_columns():
    records = {"balance": {"totalAssets": 359241000000}}
    for _, endpoint, key, value in FULL_SNAPSHOT:
        records.setdefault(endpoint, {})[key] = value
    row = make_snapshot(*(make_response(*item) for item in records.items())).first()
    assert list(row.asDict().items()) == [
        ("ticker", "AAA"),
        *((column, value) for column, _, _, value in FULL_SNAPSHOT),
        ("roe", 1.5191298333175105),
        ("roa", 0.3117962593356549),
    ]


def test_ticker_without_usable_responses_gets_row_of_nulls():
    snapshot_df = make_snapshot(
        make_response("profile", {"price": 1}),
        make_response("profile", {"price": 2}, status=429, run_ts=make_timestamp(2)),
        make_response("income", "n/a", {"revenue": 1}),
        make_response("balance", body='{"totalDebt": 1}'),
        make_response("cashflow", {"freeCashFlow": 1}, error="reset"),
        make_response("ratios", {"currentRatioTTM": 1}, ticker="aaa"),
    )
    assert collect_sorted_rows(snapshot_df) == [("AAA", *[None] * 29)]
    assert snapshot.unpivot_snapshot(snapshot_df).count() == 26


def test_snapshot_uses_first_record_and_falls_back_on_zero_or_empty_values():
    row = make_snapshot(
        make_response(
            "profile", {"companyName": "", "name": " B ", "marketCap": 0}, {"mktCap": 9}
        ),
        make_response(
            "income",
            {
                "weightedAverageShsOutDil": 0,
                "weightedAverageShsOut": 90,
                "netIncome": -4,
            },
        ),
        make_response(
            "balance",
            {"totalStockholdersEquity": 0.4, "totalEquity": -2, "totalAssets": 0},
        ),
    ).first()
    assert (row.company_name, row.market_cap, row.shares_outstanding) == (
        " B ",
        None,
        90,
    )
    assert (row.weighted_avg_shares_diluted, row.roe, row.roa) == (0, 2.0, None)


@pytest.mark.parametrize(
    ("expected", "rows"),
    [
        (("error", False, 0), [{"body": "[{}]", "error": ""}]),
        (
            ("failed", False, 0),
            [{"body": "[{}]", "status": s} for s in (None, 201, 404, 429)],
        ),
        (
            ("empty", False, 0),
            [{"body": b} for b in (None, "", "[ ]\n", "{}", "null", "-0.0e1", '""')],
        ),
        (
            ("success", False, 0),
            [{"body": b} for b in (" ", "0 left", "[{}", '{"a": 1}', "[[{}]]")],
        ),
        (("success", False, 2), [{"body": '[null, {}, "{}", {"_": "x"}]'}]),
        (("success", True, 1), [{"body": " [{}] "}, {"body": '[{"a": 1, "a": 2}]'}]),
    ],
    ids=lambda value: str(value) if isinstance(value, tuple) else "",
)
def test_classifies_response_outcomes(expected, rows):
    responses_df = frame(API_RESPONSES, *rows)
    classified_df = responses.classify_responses(responses_df.union(responses_df))
    assert collect_sorted_rows(
        classified_df, "outcome", "has_record", "record_count"
    ) == [expected] * len(rows)
