"""Tests for trade backtesting and the sector index, using hand-calculated expected values."""

import pytest

from tests.rows import day, frame, make_timestamp, collect_sorted_rows, make_statements
from worthline.operators.price_index import build_sector_index
from worthline.operators.screening import Screen
from worthline.operators.trades import compute_daily_valuations, replay_trades
from worthline.operators.valuation import Assumptions
from worthline.schemas.bronze import COMPANY_PROFILE

# With zero growth and a 10% discount rate, a share is worth ten times its free cash flow.
ZERO_GROWTH = Assumptions(terminal_growth=0, min_growth=0, max_growth=0)
ACTIVE_PROFILE = {
    "currency": "USD",
    "is_etf": False,
    "is_actively_trading": True,
    "market_cap": 100,
}


def make_quote(day_number, price, **columns):
    return (
        ACTIVE_PROFILE
        | {"fmp_fetch_date": day(day_number), "current_price": price}
        | columns
    )


def make_cash_flow(day_number, amount, **columns):
    row = {
        "fmp_fetch_date": day(day_number),
        "free_cash_flow": amount,
        "reported_currency": "USD",
    }
    return row | columns


def compute_valuations(quotes, *cash_flows):
    statements = make_statements(
        [{"weighted_avg_shares_diluted": 1}], [{"net_debt": 0}], cash_flows
    )
    return compute_daily_valuations(
        frame(COMPANY_PROFILE, *quotes, *quotes), statements, ZERO_GROWTH
    )


def trades(*valuation_inputs):
    trades_df = replay_trades(
        compute_valuations(*valuation_inputs), Screen(min_quality=0)
    )
    return collect_sorted_rows(
        trades_df, "entry_date", "exit_date", "exit_reason", "trade_return"
    )


def test_position_is_held_until_exit_signal_and_can_be_reopened():
    quotes = [
        *(
            make_quote(1, 120),
            make_quote(2, 80),
            make_quote(3, 50),
            make_quote(4, 40),
            make_quote(5, 99),
        ),
        make_quote(6, 0, is_actively_trading=False),
        make_quote(7, 125),
        make_quote(8, 60, is_etf=None),
        make_quote(9, 60),
        make_quote(10, 500, currency=None, is_actively_trading=None),
        make_quote(11, 120, is_actively_trading=False),
        *(make_quote(12, 64), make_quote(13, 32), make_quote(14, None)),
    ]
    assert trades(quotes, make_cash_flow(1, 10)) == [
        (day(3), day(7), "value_reached", 1.5),
        (day(9), day(11), "inactive", 1.0),
        (day(12), day(13), "open", -0.5),
    ]


def test_entry_on_last_day_stays_open_with_zero_return():
    assert trades([make_quote(1, 50)], make_cash_flow(1, 10)) == [
        (day(1), day(1), "open", 0.0)
    ]
    assert trades([]) == []


def test_daily_valuations_use_point_in_time_statements():
    cash_flows = [
        make_cash_flow(2, 10, load_ts=make_timestamp(90)),
        make_cash_flow(3, 77, fiscal_year="2023"),
        make_cash_flow(5, 4),
        make_cash_flow(7, 9, fiscal_year="2025"),
    ]
    quotes = [make_quote(n, 50) for n in (1, 2, 4, 6, 7)]
    values = [
        value
        for _, value in collect_sorted_rows(
            compute_valuations(quotes, *cash_flows), "as_of", "intrinsic_value"
        )
    ]
    assert values == pytest.approx([None, 100, 100, 40, None])
    assert trades(quotes, *cash_flows) == [(day(2), day(6), "value_reached", 0.0)]


def test_index_forward_fills_quotes_for_ninety_days():
    # A's first quote is valid through day 91, so its move on day 92 counts. B's on day 93 doesn't.
    quotes = [
        make_quote(1, 10, ticker="A"),
        make_quote(92, 15, ticker="A"),
        make_quote(94, 30, ticker="A"),
    ]
    quotes += [
        make_quote(n, price, ticker="B", market_cap=300)
        for n, price in ((1, 10), (93, 1))
    ]
    index_df = build_sector_index(frame(COMPANY_PROFILE, *quotes))
    assert collect_sorted_rows(index_df, "index_date", "members", "index_level") == [
        *((day(n), 2, 100.0) for n in range(2, 92)),
        (day(92), 1, 150.0),
        (day(93), 1, 150.0),
        (day(94), 2, 187.5),
    ]
