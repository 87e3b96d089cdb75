import json

import pytest

from tests.rows import day, frame, make_timestamp, collect_sorted_rows, make_statements
from worthline.operators import metrics, prices, profiles, statement_audit
from worthline.operators.statements import (
    accepted,
    accepted_years,
    build_period_history,
    build_yearly_history,
)
from worthline.plans.silver import (
    build_silver,
    initialize_current_income,
    upsert_income,
)
from worthline.schemas import silver
from worthline.schemas.bronze import COMPANY_PROFILE, INCOME_STATEMENT

MAX_BIGINT = 2**63 - 1


def year(fiscal_year, **values):
    return {"fiscal_year": str(fiscal_year)} | values


def make_fetched_row(day_number, **values):
    return {"fmp_fetch_date": day(day_number)} | values


def test_current_profile_uses_entire_latest_fetched_row_regardless_of_load_order():
    profiles_df = frame(
        COMPANY_PROFILE,
        make_fetched_row(
            1, ticker="a.b", load_ts=make_timestamp(9), sector="Old", ceo="Kept nowhere"
        ),
        make_fetched_row(2, ticker=" A-B", sector=" Zinc ", currency="usd"),
        make_fetched_row(2, ticker="A.B", sector="Mining"),
        make_fetched_row(2, ticker="A-B", sector=" "),
        make_fetched_row(3, ticker="\t"),
    )
    current_df = profiles.get_current_profiles(profiles_df)
    assert collect_sorted_rows(current_df, "ticker", "sector", "currency", "ceo") == [
        ("A-B", "Zinc", "USD", None)
    ]
    assert collect_sorted_rows(
        profiles.get_current_profiles(profiles_df, "sector")
    ) == [("A-B", "Zinc")]


def test_profile_change_history_forward_fills_nulls():
    ceos = [None, "A", None, "B", "A"]
    profiles_df = frame(
        COMPANY_PROFILE,
        *(make_fetched_row(n, ceo=c, current_price=n) for n, c in enumerate(ceos, 1))
    )
    assert collect_sorted_rows(
        profiles.build_change_history(profiles_df),
        "valid_from",
        "valid_to",
        "ceo",
        "fetch_days",
    ) == [
        (day(1), day(2), None, 1),
        (day(2), day(4), "A", 2),
        (day(4), day(5), "B", 1),
        (day(5), None, "A", 1),
    ]


def test_period_history_keeps_periods_present_in_only_one_statement():
    history_df = build_period_history(
        make_statements(
            income=[year(2024, net_income=1, reported_currency="usd"), year("FY2023")],
            balance=[year(2022, period=" fy", total_assets=5)],
            cashflow=[
                year(2024, net_income=2, reported_currency="eur"),
                year(2021, net_income=3),
            ],
        )
    )
    assert collect_sorted_rows(
        history_df, "fiscal_year", "net_income", "total_assets", "reported_currency"
    ) == [
        (2021, None, None, None),
        (2022, None, 5, None),
        (2024, 1, None, "EUR"),
    ]


def test_growth_never_skips_a_missing_year_or_mixes_periods():
    income = [
        year(2020, revenue=100, net_income=-10),
        year(2021, revenue=0, net_income=-5),
        year(2023, revenue=800, net_income=5),
        year(2022, period="Q1", revenue=1),
    ]
    growth_df = metrics.with_growth(
        build_period_history(make_statements(income))
    ).filter("period = 'FY'")
    assert collect_sorted_rows(
        growth_df, "fiscal_year", "revenue_yoy", "revenue_cagr3", "net_income_yoy"
    ) == [
        (2020, None, None, None),
        (2021, -1.0, None, 0.5),
        (2023, None, pytest.approx(1.0), None),
    ]


def test_quality_score_requires_strict_increases_and_ignores_null_signals():
    def make_two_years(**values):
        return [year(2023, **values), year(2024, **values)]

    history_df = build_period_history(
        make_statements(
            make_two_years(
                revenue=10, gross_profit=5, net_income=1, weighted_avg_shares_diluted=7
            ),
            make_two_years(total_assets=20, total_debt=3),
            make_two_years(operating_cash_flow=2),
        )
    )
    scores = collect_sorted_rows(
        metrics.with_quality_score(history_df),
        "fiscal_year",
        "quality_score",
        "signals_known",
    )
    assert scores == [(2023, 3, 3), (2024, 5, 8)]


def test_ttm_sums_are_exact_and_require_four_consecutive_quarters():
    quarters = [
        (2023, "Q2"),
        (2023, "Q3"),
        (2023, "Q4"),
        (2024, "Q1"),
        (2024, "Q3"),
        (2024, "FY"),
    ]
    income = [
        year(y, period=q, revenue=MAX_BIGINT, net_income=1 if y == 2024 else None)
        for y, q in quarters
    ]
    ttm_df = metrics.trailing_twelve_months(
        build_period_history(make_statements(income))
    )
    assert collect_sorted_rows(ttm_df) == [
        ("AAA", 2024, "Q1", 4 * MAX_BIGINT, None, None, None)
    ]


def test_missing_year_breaks_growth_streak():
    years = [2015, 2016, 2017, 2018, 2020, 2021]
    statements = make_statements(
        [year(y, revenue=y) for y in years],
        [],
        [year(y, free_cash_flow=1) for y in years],
    )
    assert collect_sorted_rows(
        metrics.compute_growth_streaks(build_yearly_history(statements))
    ) == [("AAA", 2021, 4, 3, 1)]


def test_one_percent_consistency_tolerance_is_inclusive():
    cash_flows = [
        (2021, 101, 100, 0),
        (2022, 102, 100, 0),
        (2023, -MAX_BIGINT, MAX_BIGINT, MAX_BIGINT),
    ]
    cashflow = [
        year(y, free_cash_flow=fcf, operating_cash_flow=ocf, capital_expenditure=capex)
        for y, fcf, ocf, capex in cash_flows
    ]
    income, _, cashflow = make_statements(cashflow=cashflow).map(accepted)
    inconsistencies_df = statement_audit.find_inconsistencies(income, cashflow)
    assert collect_sorted_rows(inconsistencies_df, "fiscal_year", "expected") == [
        (2022, 100),
        (2023, 2 * MAX_BIGINT),
    ]


def test_as_of_join_ignores_earnings_fetched_after_price_date():
    quotes_df = frame(
        COMPANY_PROFILE, *(make_fetched_row(n, current_price=12) for n in (1, 2, 4, 6))
    )
    reports = [(2, 2024, 2), (3, 2023, 9), (5, 2024, -1)]
    income_df = frame(
        INCOME_STATEMENT,
        *(make_fetched_row(n) | year(y, eps=eps) for n, y, eps in reports)
    )
    joined_df = prices.join_earnings_as_of(quotes_df, accepted_years(income_df))
    assert collect_sorted_rows(joined_df, "price_date", "eps", "pe_ratio") == [
        (day(1), None, None),
        (day(2), 2, 6.0),
        (day(4), 2, 6.0),
        (day(6), -1, None),
    ]


def test_build_silver_quarantines_rejected_rows_with_raw_values(warehouse):
    profiles_df = frame(COMPANY_PROFILE, {"ticker": " "}, {"ticker": "ONLY"})
    build_silver(
        warehouse,
        profiles_df,
        make_statements([year("FY2021", revenue=7), year(2024, revenue=8)]),
    )

    features_df = warehouse.read(silver.COMPANY_FEATURES)
    assert collect_sorted_rows(features_df, "ticker", "years_known", "revenue") == [
        ("AAA", 1, 8),
        ("ONLY", 0, None),
    ]
    rejects = dict(
        collect_sorted_rows(
            warehouse.read(silver.REJECTED_ROWS), "reject_reason", "raw_values"
        )
    )
    assert json.loads(rejects["no_ticker"]) == {"ticker": " "}
    assert json.loads(rejects["no_year"])["fiscal_year"] == "FY2021"


@pytest.mark.parametrize("order", [(2, 3), (3, 2)], ids=str)
def test_income_upserts_are_commutative_and_idempotent(warehouse, order):
    rows_by_day = {
        2: [year(2022, revenue=5), year(2023, revenue=5), year("N/A")],
        3: [year(2022, revenue=1), year(2024)],
    }
    initialize_current_income(
        warehouse,
        frame(INCOME_STATEMENT, year(2021), year(2022, revenue=1), year(2023)),
    )
    for day_number in (*order, order[0]):
        upsert_income(
            warehouse,
            frame(
                INCOME_STATEMENT,
                *(make_fetched_row(day_number) | row for row in rows_by_day[day_number])
            ),
        )
    assert collect_sorted_rows(
        warehouse.read(silver.INCOME_CURRENT), "fiscal_year", "fmp_fetch_date", "action"
    ) == [
        (2021, day(1), "unchanged"),
        (2022, day(3), "unchanged"),
        (2023, day(2), "updated"),
        (2024, day(3), "inserted"),
    ]
    assert warehouse.read(silver.REJECTED_UPSERTS).count() == 1
