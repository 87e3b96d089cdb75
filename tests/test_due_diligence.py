import pytest

from tests.companies import VALID_COMPANY, value
from tests.rows import (
    collect_by_ticker,
    day,
    write_input_file,
    make_timestamp,
    make_page,
    collect_sorted_rows,
    make_df_from_ddl,
)
from worthline.operators import due_diligence
from worthline.operators.screening import Screen
from worthline.operators.valuation import Assumptions
from worthline.queries import due_diligence as queries
from worthline.queries.gold import dcf_value, watchlist
from worthline.queries.peers import issuer_groups
from worthline.schemas import bronze

NO_MIN_QUALITY_SCREEN = Screen(min_quality=0)


def test_forecast_growth_applies_only_to_base_year_and_is_capped():
    forecasts_df = make_df_from_ddl(
        "ticker string, fiscal_year int, predicted_growth double",
        [("A", 2024, 0.4), ("B", 2023, 0.1), ("C", 2024, 0.1)],
    )
    valuations_df = value(
        {"ticker": "A"}, {"ticker": "B"}, {"ticker": "C", "net_debt": None}
    )
    matched, unmatched = sorted(
        due_diligence.value_at_forecast_growth(valuations_df, forecasts_df).collect()
    )
    assert (unmatched.ticker, unmatched.intrinsic_value, unmatched.reason) == (
        "B",
        None,
        "no_forecast",
    )
    at_max_growth = value({}, assumptions=Assumptions(default_growth=0.15)).first()
    assert (matched.ticker, matched.trend_growth, matched.growth) == ("A", 0.05, 0.15)
    assert (
        matched.intrinsic_value
        == at_max_growth.intrinsic_value
        > matched.trend_intrinsic_value
    )


def test_returns_every_qualifying_company_with_its_warnings():
    valuations_df = value(
        {"ticker": "FINE"},
        {"ticker": "TRAP"},
        {"ticker": "OLD", "fiscal_year": "2022"},
        {"ticker": "DEAR", "current_price": 99},
    )
    loss_predictions_df = make_df_from_ddl(
        "ticker string, fiscal_year int, loss_probability double",
        [("FINE", 2024, 0.1), ("FINE", 2023, 0.9), ("TRAP", 2024, 0.6)],
    )
    anomalies_df = make_df_from_ddl(
        "ticker string, fiscal_year int, period string, anomaly string",
        [("FINE", 2024, "Q1", "unit_error"), ("TRAP", 2024, "FY", "flipped_sign")],
    )
    warnings_df = due_diligence.flag_screen_warnings(
        valuations_df, loss_predictions_df, anomalies_df, NO_MIN_QUALITY_SCREEN
    )
    assert collect_by_ticker(warnings_df, "warnings") == {
        "FINE": None,
        "TRAP": "likely_loss,suspect_statement",
        "OLD": "old_statement",
    }


def test_watchlist_keeps_top_qualifying_listing_per_issuer():
    valuations_df = value(
        {"ticker": "A", "current_price": 1, "is_actively_trading": False},
        {"ticker": "A-B", "current_price": 3},
        {"ticker": "A-C", "current_price": 2},
        {"ticker": "B", "current_price": 4},
    )
    issuers_df = make_df_from_ddl(
        "ticker string, issuer string", [(t, t[0]) for t in ("A", "A-B", "A-C", "B")]
    )
    watchlist_df = due_diligence.build_issuer_watchlist(
        valuations_df, issuers_df, NO_MIN_QUALITY_SCREEN
    )
    assert collect_sorted_rows(watchlist_df, "position", "ticker") == [
        (1, "A-C"),
        (2, "B"),
    ]


def test_index_valuation_deduplicates_members_and_floors_values_at_zero():
    valuations_df = value({"ticker": "A"}, {"ticker": "DEBTOR", "net_debt": 10**9})
    members_df = make_df_from_ddl(
        "list_id int, ticker string", [(1, t) for t in ("A", "A", "DEBTOR", "NEW")]
    )
    equity_value = 100 * collect_by_ticker(valuations_df, "intrinsic_value")["A"]
    assert collect_sorted_rows(
        due_diligence.value_indexes(members_df, valuations_df)
    ) == [pytest.approx((1, "USD", 2, 1, 2000, equity_value, 1 - 2000 / equity_value))]


def test_due_diligence_queries_are_consistent_with_base_watchlist(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    base_watchlist = collect_by_ticker(watchlist(spark, input_dir), "intrinsic_value")
    issuer_by_ticker = collect_by_ticker(issuer_groups(spark, input_dir), "issuer")

    watchlist_issuers = [
        issuer_by_ticker[row.ticker]
        for row in queries.issuer_watchlist(spark, input_dir).collect()
    ]
    assert len(set(watchlist_issuers)) == len(watchlist_issuers) and set(
        map(issuer_by_ticker.get, base_watchlist)
    ) <= set(watchlist_issuers)
    assert (
        base_watchlist.keys()
        <= collect_by_ticker(
            queries.watchlist_warnings(spark, input_dir), "warnings"
        ).keys()
    )
    trend_values = collect_by_ticker(
        queries.forecast_dcf_value(spark, input_dir), "trend_intrinsic_value"
    )
    assert trend_values == collect_by_ticker(
        dcf_value(spark, input_dir).filter("reason IS NULL"), "intrinsic_value"
    )


def test_backtest_uses_point_in_time_index_membership(spark, tmp_path):
    # Each company's intrinsic value is about 15 per share. Day 90 is 31 March; day 181 is 30 June.
    prices = {"STAYS": (10, 12), "LEAVES": (10, 5), "JOINS": (10, 30), "DEAR": (20, 22)}
    quotes = [
        VALID_COMPANY
        | {"ticker": ticker, "current_price": price, "fmp_fetch_date": day(day_of_year)}
        for ticker, price_pair in prices.items()
        for day_of_year, price in zip((90, 181), price_pair)
    ]
    for table in (bronze.COMPANY_PROFILE, *bronze.STATEMENT_TABLES):
        write_input_file(tmp_path, table, quotes)
    members_by_day = {1: ("STAYS", "LEAVES", "DEAR"), 100: ("STAYS", "JOINS", "DEAR")}
    pages = [
        make_page(*zip(tickers, tickers), fetched_at=make_timestamp(n))
        for n, tickers in members_by_day.items()
    ]
    write_input_file(tmp_path, bronze.CONSTITUENT_PAGES, pages)

    backtest_df = queries.member_backtest(spark, str(tmp_path))
    assert collect_sorted_rows(
        backtest_df, "as_of", "bucket", "companies", "gainers", "mean_return"
    ) == [
        (day(90), "dear", 1, 1, pytest.approx(0.1)),
        (day(90), "safe", 2, 1, pytest.approx((0.2 - 0.5) / 2)),
    ]
