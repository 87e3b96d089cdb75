from dataclasses import replace
from datetime import date

import pytest

from tests.companies import make_bronze_tables, make_silver_tables, value
from tests.rows import collect_by_ticker, day, frame, collect_sorted_rows
from worthline.operators import hindsight, screening, valuation
from worthline.operators.screening import Screen
from worthline.operators.valuation import Assumptions
from worthline.plans.gold import backfill_valuations, build_gold
from worthline.schemas import gold
from worthline.schemas.bronze import COMPANY_PROFILE


def test_valuation_matches_worked_example():
    valuations_df = value(
        {
            "current_price": 294.3,
            "free_cash_flow": 98767000000,
            "net_debt": 76443000000,
            "weighted_avg_shares_diluted": 15004697000,
        }
    )
    assert collect_sorted_rows(
        valuations_df, "growth", "intrinsic_value", "margin_of_safety"
    ) == [pytest.approx((0.05, 94.882591, -2.101728), abs=1e-6)]
    assert valuation.implied_growth(
        valuations_df
    ).first().implied_growth == pytest.approx(0.336411, abs=1e-6)


def test_null_implied_growth_reports_first_applicable_reason():
    companies = {
        "missing_input": {"net_debt": None, "free_cash_flow": -1},
        "fcf_not_positive": {"free_cash_flow": 0, "weighted_avg_shares_diluted": 0},
        "shares_not_positive": {"weighted_avg_shares_diluted": 0, "currency": "EUR"},
        "currency_mismatch": {"currency": "EUR", "current_price": None},
        "no_price": {"current_price": 0, "currency": " usd"},
        "below_range": {"current_price": 0.01},
        "above_range": {"current_price": 10_000},
    }
    implied_growth_df = valuation.implied_growth(
        value(*({"ticker": t} | c for t, c in companies.items()))
    )
    assert collect_by_ticker(implied_growth_df, "reason") == {
        reason.upper(): reason for reason in companies
    }
    assert implied_growth_df.dropna(subset="implied_growth").count() == 0


def test_valuation_does_not_fall_back_to_earlier_fiscal_year():
    valuations_df = value(
        {"fiscal_year": "2021", "revenue": 1}, {"revenue": 1000, "free_cash_flow": None}
    )
    assert collect_sorted_rows(
        valuations_df, "fiscal_year", "growth", "intrinsic_value"
    ) == [(2024, 0.15, None)]


def test_implied_rates_reproduce_current_price():
    company = {"current_price": 37.5, "net_debt": -250}
    assumptions = Assumptions(forecast_years=8)
    valuations_df = value(company, assumptions=assumptions)
    growth = valuation.implied_growth(valuations_df, assumptions).first().implied_growth
    rate = valuation.implied_return(valuations_df, assumptions).first().implied_return
    for overrides in (
        {"default_growth": growth, "max_growth": 1.0},
        {"discount_rate": rate},
    ):
        revalued_df = value(company, assumptions=replace(assumptions, **overrides))
        assert revalued_df.first().intrinsic_value == pytest.approx(37.5, rel=1e-10)


def test_discount_rate_must_exceed_terminal_growth():
    with pytest.raises(ValueError, match="discount rate"):
        Assumptions(discount_rate=0.025)


def test_ranking_breaks_ties_by_quality_then_ticker_and_groups_null_sectors(
    many_partitions,
):
    valuations_df = value(
        {"ticker": "Ö", "sector": "S"},
        {"ticker": "B"},
        {"ticker": "Z", "net_income": 1},
        {"ticker": "DEAR", "sector": "S", "current_price": 99},
        {"ticker": "FREE", "current_price": 0},
    )
    assert collect_sorted_rows(
        screening.rank_companies(valuations_df), "overall_rank", "ticker", "sector_rank"
    ) == [
        (1, "Z", 1),
        (2, "B", 2),
        (3, "Ö", 1),
        (4, "DEAR", 2),
    ]


def test_build_gold_applies_screen_criteria(warehouse):
    inputs = make_silver_tables(
        {"ticker": "FUND", "current_price": 1, "is_etf": True},
        {"ticker": "UNSURE", "current_price": 2, "is_actively_trading": None},
        {"ticker": "BEST", "current_price": 3},
        {"ticker": "NEXT", "current_price": 4},
    )
    build_gold(warehouse, *inputs, screen=Screen(min_margin=0.5, min_quality=0, size=1))
    decisions_df = warehouse.read(gold.DECISIONS)
    assert collect_sorted_rows(
        decisions_df.filter("on_watchlist"), "ticker", "overall_rank"
    ) == [("BEST", 3)]
    row = warehouse.read(gold.MARGIN_OF_SAFETY).first()
    assert row.buy_below == row.intrinsic_value / 2


def test_quarter_ends_fall_within_fetch_date_range():
    profiles_df = frame(
        COMPANY_PROFILE,
        {"fmp_fetch_date": date(2024, 9, 30)},
        {"fmp_fetch_date": day(89)},
    )
    assert hindsight.list_quarter_ends(profiles_df) == [
        date(2024, 9, 30),
        date(2024, 12, 31),
    ]
    assert hindsight.list_quarter_ends(frame(COMPANY_PROFILE)) == []


def test_backfill_is_point_in_time_and_can_recompute_single_date(warehouse):
    inputs = make_bronze_tables({}, {"fmp_fetch_date": day(20), "free_cash_flow": 200})

    def read_values_by_date():
        return dict(
            warehouse.read(gold.VALUATION_HISTORY)
            .select("as_of", "intrinsic_value")
            .collect()
        )

    backfill_valuations(warehouse, *inputs, [day(0), day(10), day(19), day(20)])
    before = read_values_by_date()
    assert before == {
        day(10): before[day(10)],
        day(19): before[day(10)],
        day(20): 2 * before[day(10)],
    }
    backfill_valuations(warehouse, *inputs, [day(19)], Assumptions(discount_rate=0.2))
    assert {
        d
        for d, intrinsic_value in read_values_by_date().items()
        if intrinsic_value == before[d]
    } == {day(10), day(20)}
