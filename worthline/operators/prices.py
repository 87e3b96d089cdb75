"""Price history derived from repeated profile fetches.

Rows are first deduplicated to one per company and day, so the number of days bounds window size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lag,
    log,
    max_by,
    min_by,
    sqrt,
    struct,
    when,
)

from worthline.functions.finance import ratio
from worthline.operators.rows import union_by_name
from worthline.operators.universe import with_normalized_ticker
from worthline.operators.versions import version
from worthline.schemas.silver import PERIOD_KEY

_TICKER_DAY_KEY = ("ticker", "fmp_fetch_date")


def price_risk(profiles: DataFrame) -> DataFrame:
    """Compute total return, maximum drawdown and annualized volatility per company.

    Companies with fewer than two daily prices are excluded.
    """
    daily_prices = (
        _extract_quotes(profiles)
        .groupBy(*_TICKER_DAY_KEY)
        .agg(F.max("quote")["price"].alias("price"))
    )
    window = Window.partitionBy("ticker").orderBy("fmp_fetch_date")
    returns = daily_prices.withColumns(
        {
            "fall": 1 - ratio("price", F.max("price").over(window)),
            "log_return": log(ratio("price", lag("price").over(window))),
        }
    )
    first_price = min_by("price", "fmp_fetch_date")
    last_price = max_by("price", "fmp_fetch_date")
    elapsed_days = datediff(F.max("fmp_fetch_date"), F.min("fmp_fetch_date"))
    realized_variance = F.sum(col("log_return") * col("log_return"))
    return (
        returns.groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            (ratio(last_price, first_price) - 1).alias("total_return"),
            F.max("fall").alias("max_drawdown"),
            sqrt(ratio(365 * realized_variance, elapsed_days)).alias("volatility"),
        )
        .filter(col("observations") >= 2)
    )


def join_earnings_as_of(profiles: DataFrame, yearly_income: DataFrame) -> DataFrame:
    """Join each daily price to the latest annual earnings fetched on or before that date.

    The as-of join unions both sides into one timeline and forward-fills the latest earnings, which
    avoids matching each price against the company's full history.
    """
    report = version(yearly_income, PERIOD_KEY, ["eps"]).alias("report")
    reports = yearly_income.select(
        *_TICKER_DAY_KEY, struct("fiscal_year", report).alias("earnings")
    )
    timeline = (
        union_by_name([_extract_quotes(profiles), reports])
        .groupBy(*_TICKER_DAY_KEY)
        .agg(
            F.max("quote")["price"].alias("price"), F.max("earnings").alias("earnings")
        )
    )
    latest_earnings = F.max("earnings").over(
        Window.partitionBy("ticker").orderBy("fmp_fetch_date")
    )
    eps = col("known.report.eps")
    return (
        timeline.withColumn("known", latest_earnings)
        .filter(isnotnull("price"))
        .select(
            "ticker",
            col("fmp_fetch_date").alias("price_date"),
            "price",
            "known.fiscal_year",
            eps,
            col("known.report.fmp_fetch_date").alias("eps_fetch_date"),
            when(eps > 0, ratio("price", eps)).alias("pe_ratio"),
        )
    )


def _extract_quotes(profiles: DataFrame) -> DataFrame:
    """Return positive prices as ``quote`` structs whose daily maximum is the last one loaded."""
    valid_profiles = with_normalized_ticker(profiles.filter(col("current_price") > 0))
    quote = struct("load_ts", col("current_price").alias("price"))
    return valid_profiles.select(*_TICKER_DAY_KEY, quote.alias("quote"))
