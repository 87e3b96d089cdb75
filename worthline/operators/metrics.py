"""Financial ratios, growth rates and quality scores, computed from the merged statement history.

Each window partition has one row per fiscal year or quarter of one company, so it stays small
regardless of how often that company was fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    max_by,
    struct,
    when,
)

from worthline.functions.conditions import count_true
from worthline.functions.finance import compound_growth_rate, ratio, relative_change
from worthline.operators.statements import QUARTERS, quarter_number
from worthline.schemas.silver import PERIOD_KEY

# Ratio name -> (numerator, denominator). The prefix distinguishes them from the provider's ratios.
RATIOS = {
    "stmt_gross_margin": ("gross_profit", "revenue"),
    "stmt_operating_margin": ("operating_income", "revenue"),
    "stmt_net_margin": ("net_income", "revenue"),
    "stmt_fcf_margin": ("free_cash_flow", "revenue"),
    "stmt_debt_to_equity": ("total_debt", "total_equity"),
    "stmt_debt_to_assets": ("total_debt", "total_assets"),
    "stmt_asset_turnover": ("revenue", "total_assets"),
    "stmt_roe": ("net_income", "total_equity"),
    "stmt_roa": ("net_income", "total_assets"),
}
GROWTH_AMOUNTS = ("revenue", "net_income", "eps", "free_cash_flow")
PERIOD_SERIES_KEY = ("ticker", "period")


def fiscal_year_window(series_key: Sequence[str] = PERIOD_SERIES_KEY) -> WindowSpec:
    """Return a window over each series, ordered by fiscal year. Assumes at most one row per year."""
    return Window.partitionBy(*series_key).orderBy("fiscal_year")


def lag_years(
    value: Column | str, years: int, series_key: Sequence[str] = PERIOD_SERIES_KEY
) -> Column:
    """Return the value exactly ``years`` earlier. Unlike ``lag``, a missing year yields null."""
    return F.max(value).over(
        fiscal_year_window(series_key).rangeBetween(-years, -years)
    )


def with_ratios(history: DataFrame) -> DataFrame:
    """Add row-level margin, leverage, turnover and return ratios."""
    return history.withColumns(
        {name: ratio(*operands) for name, operands in RATIOS.items()}
    )


def with_growth(
    history: DataFrame,
    series_key: Sequence[str] = PERIOD_SERIES_KEY,
    amount_cols: Sequence[str] = GROWTH_AMOUNTS,
) -> DataFrame:
    """Add year-on-year growth (``_yoy``) and three-year CAGR (``_cagr3``) for each amount column."""
    lag_cols = {
        f"_back{n}": lag_years(struct(*amount_cols), n, series_key) for n in (1, 3)
    }
    growth_cols = {}
    for name in amount_cols:
        growth_cols[f"{name}_yoy"] = relative_change(col(name), col(f"_back1.{name}"))
        growth_cols[f"{name}_cagr3"] = compound_growth_rate(
            col(name), col(f"_back3.{name}"), 3
        )
    return history.withColumns(lag_cols).withColumns(growth_cols).drop(*lag_cols)


def with_quality_score(
    history: DataFrame, series_key: Sequence[str] = PERIOD_SERIES_KEY
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 8, and the number of non-null signals as ``signals_known``.

    The signals follow Piotroski (2000), without liquidity, for which the balance table has no data.
    """
    should_rise = ("stmt_roa", "stmt_gross_margin", "stmt_asset_turnover")
    should_not_rise = ("stmt_debt_to_assets", "weighted_avg_shares_diluted")
    prior_year = lag_years(struct(*should_rise, *should_not_rise), 1, series_key)
    signals = [
        expr("net_income > 0"),
        expr("operating_cash_flow > 0"),
        expr("operating_cash_flow > net_income"),
        *(expr(f"{name} > _before.{name}") for name in should_rise),
        *(expr(f"{name} <= _before.{name}") for name in should_not_rise),
    ]
    return (
        with_ratios(history)
        .withColumn("_before", prior_year)
        .select(
            *history.columns,
            count_true(signals).alias("quality_score"),
            count_true(map(isnotnull, signals)).alias("signals_known"),
        )
    )


def get_latest_year(
    annual_history: DataFrame, company_key: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return each company's latest annual record, with its number of years as ``years_known``.

    Add growth or quality first, with ``company_key`` as the series key, so they share one shuffle.
    """
    window = fiscal_year_window(company_key)
    annotated = annual_history.withColumns(
        {
            "years_known": count("*").over(window),
            "_next": lead("fiscal_year").over(window),
        }
    )
    return annotated.filter(isnull("_next")).drop("_next")


def build_company_features(profiles: DataFrame, scored_years: DataFrame) -> DataFrame:
    """Join current profiles with each company's latest year. Either side may be missing."""
    quotes = profiles.select("ticker", "company_name", "sector", "current_price")
    latest = get_latest_year(scored_years).drop("company_name", "sector")
    return quotes.join(latest, "ticker", "full").fillna({"years_known": 0})


def trailing_twelve_months(history: DataFrame) -> DataFrame:
    """Sum revenue, net income and free cash flow over every four consecutive quarters."""
    ttm_window = Window.partitionBy("ticker").orderBy("quarter").rangeBetween(-3, 0)
    ttm_sums = {
        f"ttm_{name}": when(
            count(name).over(ttm_window) == 4,
            F.sum(col(name).cast("decimal(28,0)")).over(ttm_window),
        )
        for name in ("revenue", "net_income", "free_cash_flow")
    }
    return (
        history.filter(col("period").isin(*QUARTERS))
        .withColumn("quarter", quarter_number())
        .withColumns({**ttm_sums, "quarters": count("*").over(ttm_window)})
        .filter(col("quarters") == 4)
        .select(
            *PERIOD_KEY,
            *ttm_sums,
            ratio("ttm_net_income", "ttm_revenue").alias("ttm_net_margin"),
        )
    )


def compute_growth_streaks(annual_history: DataFrame) -> DataFrame:
    """Compute each company's streaks of years with rising revenue and positive free cash flow."""
    company_key = ["ticker"]
    revenue_grew = col("revenue") > lag_years("revenue", 1, company_key)
    flagged = annual_history.withColumn(
        "good", (revenue_grew & (col("free_cash_flow") > 0)).eqNullSafe(True)
    )
    # A year qualifies only if the prior year exists, so every streak follows a non-qualifying row.
    last_reset_year = F.max(when(~col("good"), col("fiscal_year"))).over(
        fiscal_year_window(company_key)
    )
    return (
        flagged.withColumn("streak", col("fiscal_year") - last_reset_year)
        .groupBy("ticker")
        .agg(
            F.max("fiscal_year").alias("latest_year"),
            count_if("good").cast("int").alias("good_years"),
            F.max("streak").alias("longest_streak"),
            max_by("streak", "fiscal_year").alias("current_streak"),
        )
    )
