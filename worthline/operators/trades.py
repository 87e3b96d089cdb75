"""Backtest the screen: buy when a company qualifies and sell when it reaches intrinsic value.

Repeated fetches are first deduplicated to one row per company and day, so window sizes are bounded
by the date range regardless of how often a company was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    explode,
    ifnull,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from worthline.functions.conditions import first_matching_label
from worthline.functions.finance import as_double, ratio
from worthline.operators.ordering import exact_median
from worthline.operators.profiles import clean_profiles
from worthline.operators.rows import union_by_name
from worthline.operators.screening import Screen
from worthline.operators.statements import (
    Statements,
    accepted_years,
    flatten,
    align_statements,
)
from worthline.operators.valuation import Assumptions, get_base_years, value_base_years
from worthline.operators.versions import select_latest_version
from worthline.schemas.silver import PERIOD_KEY

_QUOTE_COLUMNS = ("current_price", "currency", "is_etf", "is_actively_trading")


def compute_daily_valuations(
    profiles: DataFrame,
    statements: Statements,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Value each company ``as_of`` each profile fetch date, using only data fetched by that date."""
    quotes = select_latest_version(
        clean_profiles(profiles), ["ticker", "fmp_fetch_date"]
    ).select(
        "ticker",
        col("fmp_fetch_date").alias("as_of"),
        struct(*_QUOTE_COLUMNS).alias("quote"),
    )
    # As-of join: rows with the same date are window peers, so a quote matches same-day statements.
    latest_base = last("base", ignorenulls=True).over(
        Window.partitionBy("ticker").orderBy("as_of")
    )
    combined = union_by_name([quotes, _base_years_as_of(statements)]).withColumn(
        "base", latest_base
    )
    valuation_inputs = combined.filter(isnotnull("quote")).select(
        "ticker", "as_of", "quote.*", "base.*"
    )
    return value_base_years(valuation_inputs, assumptions)


def replay_trades(valuations: DataFrame, criteria: Screen = Screen()) -> DataFrame:
    """Backtest the screen on :func:`compute_daily_valuations` output, returning one row per trade.

    A position is opened when a company qualifies, isn't already held and has no exit signal. It is
    closed on ``inactive`` or ``value_reached``, in that priority; nulls never trigger an exit. An
    ``open`` position is marked at its last price. Days without a positive price are ignored.

    An exit signal always closes any position, so these signals split a company's history into
    segments with at most one trade each, from the first qualifying day to the segment's last day.
    """
    exit_signal = first_matching_label(
        {
            "inactive": ~col("is_actively_trading"),
            "value_reached": as_double("current_price") >= col("intrinsic_value"),
        }
    )
    date_window = Window.partitionBy("ticker").orderBy("as_of")
    segment_id = count("signal").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_entry_signal = criteria.qualifies() & isnull("signal")
    entry_candidate = when(
        has_entry_signal, struct("as_of", "current_price", "intrinsic_value")
    )
    segments = (
        valuations.filter(col("current_price") > 0)
        .withColumn("signal", exit_signal)
        .withColumn("stretch", segment_id)
        .groupBy("ticker", "stretch")
        .agg(
            F.min(entry_candidate).alias("entry"),
            F.max(struct("as_of", "current_price", "signal")).alias("exit"),
        )
    )
    return segments.filter(isnotnull("entry")).select(
        "ticker",
        col("entry.as_of").alias("entry_date"),
        col("entry.current_price").alias("entry_price"),
        col("entry.intrinsic_value").alias("entry_value"),
        col("exit.as_of").alias("exit_date"),
        col("exit.current_price").alias("exit_price"),
        ifnull("exit.signal", lit("open")).alias("exit_reason"),
        (ratio("exit.current_price", "entry.current_price") - 1).alias("trade_return"),
    )


def summarise_trade_outcomes(trades: DataFrame) -> DataFrame:
    """Summarise stored trades by entry quarter and exit reason."""
    group_cols = ["entry_quarter", "exit_reason"]
    trade_return = col("trade_return")
    with_quarter = trades.withColumn("entry_quarter", trunc("entry_date", "quarter"))
    totals = with_quarter.groupBy(*group_cols).agg(
        count("*").alias("trades"),
        count_if(trade_return > 0).alias("gainers"),
        avg(datediff("exit_date", "entry_date")).alias("mean_days_held"),
        avg(trade_return).alias("mean_return"),
    )
    medians = exact_median(with_quarter, group_cols, "trade_return", "median_return")
    return totals.join(medians, group_cols).select(*totals.columns, "median_return")


def _base_years_as_of(statements: Statements) -> DataFrame:
    """Return each company's ``base`` year ``as_of`` each of its statement fetch dates.

    There are far fewer of these dates than quotes, and the base cannot change between them.
    """
    as_of = col("fmp_fetch_date")
    annual_statements = statements.map(
        lambda rows: accepted_years(rows).withColumn("as_of", as_of)
    )
    ticker_window = Window.partitionBy("ticker")
    state_key = ["ticker", "state"]
    state_window = Window.partitionBy(*PERIOD_KEY).orderBy("state")
    forward_filled = {
        name: F.max(name).over(state_window) for name in Statements._fields
    }
    valid_to = coalesce(
        lead("state").over(state_window) - 1, F.max("state").over(ticker_window)
    )
    years_by_state = (
        align_statements(annual_statements._asdict(), [*PERIOD_KEY, "as_of"])
        .withColumn("state", dense_rank().over(ticker_window.orderBy("as_of")))
        .withColumns({**forward_filled, "until": valid_to})
        .withColumn("state", explode(sequence("state", "until")))
        .drop("until")
    )
    snapshots = flatten(years_by_state).withColumn(
        "as_of", F.max("as_of").over(Window.partitionBy(*state_key))
    )
    base_years = get_base_years(snapshots, state_key)
    base_struct = struct(*base_years.drop(*state_key, "as_of").columns)
    return base_years.select("ticker", "as_of", base_struct.alias("base"))
