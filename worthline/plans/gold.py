"""Build the gold layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from worthline.operators import screening
from worthline.operators.hindsight import list_quarter_ends, valuations_as_of
from worthline.operators.screening import Screen
from worthline.operators.statements import Statements, filter_full_years
from worthline.operators.trades import compute_daily_valuations, replay_trades
from worthline.operators.valuation import Assumptions, implied_growth, value_companies
from worthline.schemas import gold, silver
from worthline.session import checkpoint, run_concurrently
from worthline.sources.warehouse import RowCounts, Warehouse


def silver_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the current profiles and annual statement history written by the silver build."""
    history = warehouse.read_built(silver.STATEMENT_HISTORY).drop(
        "company_name", "sector"
    )
    return warehouse.read_built(silver.PROFILE_CURRENT), filter_full_years(history)


def build_gold(
    warehouse: Warehouse,
    profiles: DataFrame,
    annual_history: DataFrame,
    assumptions: Assumptions = Assumptions(),
    screen: Screen = Screen(),
) -> RowCounts:
    """Overwrite the valuation, ranking, watchlist, decision and dashboard tables.

    All are derived from a single valuation of the current ``profiles`` and ``annual_history``.
    No table changes unless all pass validation.
    """
    valuations = checkpoint(value_companies(profiles, annual_history, assumptions))
    reverse_dcf, rankings, watchlist, sector_summary = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(implied_growth(valuations, assumptions)),
        lambda: checkpoint(screening.rank_companies(valuations)),
        lambda: checkpoint(screening.build_watchlist(valuations, screen)),
        lambda: screening.summarise_sectors(valuations, screen),
    )
    return warehouse.replace(
        {
            gold.DCF_VALUE: valuations,
            gold.REVERSE_DCF: reverse_dcf,
            gold.MARGIN_OF_SAFETY: screening.with_buy_price(valuations, screen),
            gold.RANKING: rankings,
            gold.WATCHLIST: watchlist,
            gold.DECISIONS: screening.build_decisions(
                valuations, reverse_dcf, rankings, watchlist
            ),
            gold.SECTOR_DASHBOARD: sector_summary,
        }
    )


def publish_dashboard(
    warehouse: Warehouse, valuations: DataFrame, screen: Screen = Screen()
) -> RowCounts:
    """Overwrite the dashboard table with industry, sector and market aggregates."""
    return warehouse.replace(
        {gold.SECTOR_DASHBOARD: screening.summarise_sectors(valuations, screen)}
    )


def backfill_valuations(
    warehouse: Warehouse,
    profiles: DataFrame,
    statements: Statements,
    as_of_dates: Sequence[date] | None = None,
    assumptions: Assumptions = Assumptions(),
) -> RowCounts:
    """Backfill point-in-time valuations from bronze rows.

    Only ``as_of_dates`` (all quarter ends by default) are overwritten; other dates are unchanged.
    """
    as_of_dates = list_quarter_ends(profiles) if as_of_dates is None else as_of_dates
    valuations = valuations_as_of(profiles, statements, as_of_dates, assumptions)
    return warehouse.load({gold.VALUATION_HISTORY: valuations})


def publish_trades(
    warehouse: Warehouse,
    profiles: DataFrame,
    statements: Statements,
    assumptions: Assumptions = Assumptions(),
    screen: Screen = Screen(),
) -> RowCounts:
    """Backtest the screen over all bronze quotes and overwrite the trades table."""
    valuations = compute_daily_valuations(profiles, statements, assumptions)
    return warehouse.replace({gold.TRADES: replay_trades(valuations, screen)})
