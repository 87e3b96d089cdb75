"""Valuation cross-checks: forecast growth, risk warnings, and issuer- and index-level results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
    year,
)

from worthline.functions.conditions import clamp
from worthline.functions.finance import as_double, margin_of_safety
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.rows import keep_first
from worthline.operators.screening import Screen, build_watchlist
from worthline.operators.valuation import Assumptions, with_share_value


def value_at_forecast_growth(
    valuations: DataFrame,
    forecasts: DataFrame,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Revalue each valued company at the growth forecast for its base year and return both values.

    Companies without a matching forecast are kept, with ``reason`` set to "no_forecast".
    """
    trend_names = {name: f"trend_{name}" for name in ("growth", "intrinsic_value")}
    growth = clamp(
        col("predicted_growth"), assumptions.min_growth, assumptions.max_growth
    )
    inputs = (
        valuations.filter(isnull("reason"))
        .withColumnsRenamed(trend_names)
        .join(forecasts, ["ticker", "fiscal_year"], "left")
        .withColumns({"growth": growth, "reason": when(growth.isNull(), "no_forecast")})
    )
    revalued = with_share_value(inputs, assumptions.enterprise_value(col("growth")))
    value_cols = (*trend_names.values(), *trend_names, "margin_of_safety")
    return revalued.select("ticker", "fiscal_year", *value_cols, "reason")


def flag_screen_warnings(
    valuations: DataFrame,
    loss_predictions: DataFrame,
    anomalies: DataFrame,
    screen: Screen = Screen(),
    max_loss_probability: float = 0.25,
    max_statement_age: int = 2,
) -> DataFrame:
    """Return every company that passes the screen, with any risk warnings.

    ``warnings`` is a comma-separated list of whichever apply: ``likely_loss``, ``suspect_statement``
    and ``old_statement`` (the base year is over ``max_statement_age`` years older than the price).
    """
    join_key = ["ticker", "fiscal_year"]
    statement_age = year("fmp_fetch_date") - col("fiscal_year")
    warnings = concat_ws(
        ",",
        when(col("loss_probability") > max_loss_probability, "likely_loss"),
        when(isnotnull("anomaly"), "suspect_statement"),
        when(statement_age > max_statement_age, "old_statement"),
    )
    return (
        valuations.filter(screen.qualifies())
        .join(loss_predictions, join_key, "left")
        .join(anomalies, [*join_key, "period"], "left")
        .withColumn("warnings", nullif(warnings, lit("")))
        .select(
            *join_key, "margin_of_safety", "loss_probability", "anomaly", "warnings"
        )
    )


def build_issuer_watchlist(
    valuations: DataFrame, issuers: DataFrame, screen: Screen = Screen()
) -> DataFrame:
    """Build the watchlist, deduplicated to the top-ranked qualifying listing per issuer."""
    listings = valuations.filter(screen.qualifies()).join(issuers, "ticker")
    sort_key = struct(-col("margin_of_safety"), -col("quality_score"))
    top_listings = keep_first(
        listings.withColumn("merit", sort_key), ["issuer"], ["merit", "ticker"]
    )
    return build_watchlist(top_listings, screen)


def value_indexes(
    members: DataFrame, valuations: DataFrame, screen: Screen = Screen()
) -> DataFrame:
    """Aggregate valuations by index and currency, over the members with a price and a valuation.

    Negative intrinsic values are floored at zero because shareholders have limited liability.
    """
    shares = as_double("weighted_avg_shares_diluted")
    company_values = valuations.filter(
        isnull("reason") & (col("current_price") > 0)
    ).select(
        "ticker",
        "currency",
        "margin_of_safety",
        (shares * as_double("current_price")).alias("price"),
        (shares * greatest("intrinsic_value", lit(0))).alias("value"),
    )
    holdings = skew_safe_left_join(
        members.select("list_id", "ticker").distinct(), company_values, ["ticker"]
    )
    market_value = F.sum("price")
    intrinsic_value = F.sum("value")
    return (
        holdings.filter(isnotnull("currency"))
        .groupBy("list_id", "currency")
        .agg(
            count("*").alias("companies"),
            count_if(screen.is_undervalued()).alias("undervalued"),
            market_value.alias("market_value"),
            intrinsic_value.alias("intrinsic_value"),
            margin_of_safety(intrinsic_value, market_value).alias("margin_of_safety"),
        )
    )
