"""Tests for the sector price index, using hand-calculated expected values."""

import pytest

from tests.rows import day, frame
from worthline.operators.price_index import build_sector_index
from worthline.schemas.bronze import COMPANY_PROFILE


def make_quote(ticker, day_number, price, market_cap):
    values = {
        "current_price": price,
        "market_cap": market_cap,
        "fmp_fetch_date": day(day_number),
    }
    return {"ticker": ticker, "sector": "Energy", "currency": "USD", **values}


def compute_index_by_date(*quotes):
    rows = build_sector_index(frame(COMPANY_PROFILE, *quotes)).collect()
    return {
        row.index_date: (row.members, row.day_factor, row.index_level) for row in rows
    }


def test_quote_expires_after_ninety_days():
    index = compute_index_by_date(
        *(
            make_quote("AAA", 1, 10, 100),
            make_quote("AAA", 92, 20, 200),
            make_quote("AAA", 94, 10, 100),
        ),
        *(make_quote("BBB", 1, 10, 300), make_quote("BBB", 93, 50, 600)),
    )
    assert sorted(index) == [day(n) for n in range(2, 95)]
    assert index[day(91)] == (2, 1, 100)
    # The first quotes are now 91 days old. AAA has a new one and doubles, while BBB drops out.
    assert index[day(92)] == pytest.approx((1, 2, 200))
    # BBB had no valid quote the day before, so its price jump is excluded from the index.
    assert index[day(93)] == pytest.approx((1, 1, 200))
    assert index[day(94)] == pytest.approx((2, (200 * 0.5 + 600) / 800, 175))


def test_days_without_members_are_omitted_and_index_level_carries_forward():
    prices = {1: 10, 2: 11, 200: 40, 201: 20}
    index = compute_index_by_date(
        *(make_quote("AAA", n, price, 5) for n, price in prices.items())
    )
    assert sorted(index) == [day(n) for n in (*range(2, 93), 201)]
    assert index[day(92)] == pytest.approx((1, 1, 110))
    assert index[day(201)] == pytest.approx((1, 0.5, 55))
