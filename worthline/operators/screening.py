"""Rank and screen the companies returned by ``valuation.value_companies``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from worthline.functions.conditions import count_true, first_matching_label
from worthline.operators.ordering import exact_median, with_sums_before
from worthline.session import checkpoint

UNKNOWN = "(unknown)"
ALL = "(all)"


@dataclass(frozen=True)
class Screen:
    """Screening thresholds and the maximum watchlist size."""

    min_margin: float = 0.25
    min_quality: int = 4
    size: int = 25

    def is_undervalued(self) -> Column:
        """Check whether the margin of safety meets ``min_margin``; null if the margin is null."""
        return col("margin_of_safety") >= self.min_margin

    def qualifies(self) -> Column:
        """Check whether a company passes the screen. Any null input counts as a failure."""
        meets_min_quality = col("quality_score") >= self.min_quality
        return (
            self.is_undervalued() & meets_min_quality & is_traded_company()
        ).eqNullSafe(True)


def is_traded_company() -> Column:
    """Check whether a profile is an actively traded company and not an ETF."""
    return col("is_actively_trading") & ~col("is_etf")


def with_buy_price(valuations: DataFrame, criteria: Screen = Screen()) -> DataFrame:
    """Add ``buy_below``, the highest price that meets the minimum margin of safety."""
    value = col("intrinsic_value")
    return valuations.withColumn(
        "buy_below", when(value > 0, (1 - criteria.min_margin) * value)
    )


def rank_companies(valuations: DataFrame) -> DataFrame:
    """Rank companies with a non-null margin of safety, overall and within their sector."""
    columns = ("ticker", "sector", "margin_of_safety", "quality_score")
    groupings = {"overall_rank": (), "sector_rank": ("sector",)}
    eligible = valuations.filter(isnotnull("margin_of_safety")).select(*columns)
    preceding_counts = with_sums_before(eligible, _ranking_order(), lit(1), groupings)
    return preceding_counts.select(
        *columns, *((col(name) + 1).alias(name) for name in groupings)
    )


def build_watchlist(valuations: DataFrame, criteria: Screen = Screen()) -> DataFrame:
    """Select and rank the top N qualifying companies. Each task keeps only its local top N."""
    output_cols = ("company_name", "sector", "current_price", "intrinsic_value")
    output_cols += ("margin_of_safety", "quality_score")
    qualifying = valuations.filter(criteria.qualifies()).select("ticker", *output_cols)
    top_companies = qualifying.orderBy(*_ranking_order()).limit(criteria.size)
    position = row_number().over(Window.orderBy(*_ranking_order()))
    return top_companies.select("ticker", position.alias("position"), *output_cols)


def build_decisions(
    valuations: DataFrame,
    implied_growth: DataFrame,
    ranks: DataFrame,
    watchlist: DataFrame,
) -> DataFrame:
    """Join the gold tables into one row per company."""
    return (
        valuations.select(
            "ticker", "sector", "intrinsic_value", "reason", "margin_of_safety"
        )
        .join(implied_growth.select("ticker", "implied_growth"), "ticker", "left")
        .join(ranks.select("ticker", "overall_rank", "sector_rank"), "ticker", "left")
        .join(
            watchlist.select("ticker", lit(True).alias("on_watchlist")),
            "ticker",
            "left",
        )
        .fillna({"on_watchlist": False})
    )


def summarise_sectors(valuations: DataFrame, criteria: Screen = Screen()) -> DataFrame:
    """Summarise margins and quality for each industry, each sector and the whole market."""

    def rollup_key(level: str, sector: Column, industry: Column) -> Column:
        dimensions = sector.alias("sector"), industry.alias("industry")
        return struct(lit(level).alias("group_level"), *dimensions)

    sector, industry = (coalesce(name, lit(UNKNOWN)) for name in ("sector", "industry"))
    rollup_keys = array(
        rollup_key("industry", sector, industry),
        rollup_key("sector", sector, lit(ALL)),
        rollup_key("market", lit(ALL), lit(ALL)),
    )
    group_cols = ["group_level", "sector", "industry"]
    companies = checkpoint(
        valuations.select("sector", "industry", "margin_of_safety", "quality_score")
    )
    exploded = companies.select(
        inline(rollup_keys), "margin_of_safety", "quality_score"
    )
    ranked_quality = when(isnotnull("margin_of_safety"), col("quality_score"))
    counts = exploded.groupBy(*group_cols).agg(
        count("*").alias("companies"),
        count("margin_of_safety").alias("ranked"),
        count_if(criteria.is_undervalued()).alias("undervalued"),
        avg(ranked_quality).alias("mean_quality"),
    )
    medians = exact_median(exploded, group_cols, "margin_of_safety", "median_margin")
    return counts.join(medians, group_cols, "left").select(
        *group_cols,
        "companies",
        "ranked",
        "undervalued",
        "median_margin",
        "mean_quality",
    )


def default_value_criteria() -> dict[str, Column]:
    """Return :func:`apply_ratio_screen` defaults: valuation, liquidity, leverage, profitability."""
    pe, pb = col("pe_ratio"), col("pb_ratio")
    return {
        "pe_ratio": (pe > 0) & (pe <= 20),
        "pb_ratio": (pb > 0) & (pb <= 3),
        "current_ratio": col("current_ratio") >= 1,
        "debt_to_equity": col("debt_to_equity").between(0, 1),
        "roe": col("roe") >= 0.1,
    }


def apply_ratio_screen(
    profiles: DataFrame, ratios: DataFrame, criteria: Mapping[str, Column] | None = None
) -> DataFrame:
    """Screen each traded company's current ratios and report the first criterion it fails."""
    checks = {
        name: rule.eqNullSafe(True)
        for name, rule in (criteria or default_value_criteria()).items()
    }
    first_failed = first_matching_label(
        {name: ~passed for name, passed in checks.items()}
    )
    return (
        profiles.filter(is_traded_company())
        .join(ratios, "ticker", "left")
        .select(
            "ticker",
            "sector",
            count_true(checks.values()).alias("tests_passed"),
            first_failed.alias("first_failed"),
            first_failed.isNull().alias("passes"),
        )
    )


def _ranking_order() -> list[Column]:
    return [desc("margin_of_safety"), desc("quality_score"), asc("ticker")]
