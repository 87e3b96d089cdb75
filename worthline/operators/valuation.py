"""Discounted cash flow (DCF) valuation, reverse DCF and sensitivity analysis."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, when, zeroifnull

from worthline.functions.conditions import any_null, clamp, first_matching_label
from worthline.functions.finance import (
    as_double,
    bisect,
    cash_flow_multiple,
    margin_of_safety,
    ratio,
)
from worthline.operators.metrics import get_latest_year, with_growth, with_quality_score
from worthline.operators.profiles import get_current_profiles
from worthline.operators.rows import with_columns_evaluated_once
from worthline.operators.statements import Statements, build_yearly_history
from worthline.schemas.bronze import COMPANY_PROFILE
from worthline.schemas.table import Table


@dataclass(frozen=True)
class Assumptions:
    """Valuation parameters. Rates are annual and expressed as fractions.

    Forecast growth is the company's three-year revenue CAGR, or ``default_growth`` if that is
    unknown, clamped between ``min_growth`` and ``max_growth``.
    """

    discount_rate: float = 0.10
    terminal_growth: float = 0.025
    forecast_years: int = 5
    default_growth: float = 0.05
    min_growth: float = -0.05
    max_growth: float = 0.15

    def __post_init__(self) -> None:
        _require_finite_value(self.discount_rate, self.terminal_growth)
        if self.forecast_years < 1:
            raise ValueError("the forecast must cover at least one year")
        if self.min_growth > self.max_growth:
            raise ValueError("min_growth must not exceed max_growth")

    def enterprise_value(
        self,
        growth: Column,
        discount_rate: Column | None = None,
        terminal_growth: Column | None = None,
    ) -> Column:
        """Compute enterprise value from ``free_cash_flow``. Omitted rates default to these assumptions."""
        return as_double("free_cash_flow") * cash_flow_multiple(
            growth,
            self.discount_rate if discount_rate is None else discount_rate,
            self.terminal_growth if terminal_growth is None else terminal_growth,
            self.forecast_years,
        )


def _require_finite_value(discount_rate: float, terminal_growth: float) -> None:
    if not discount_rate > terminal_growth:
        raise ValueError("the discount rate must exceed terminal growth")


def value_companies(
    profiles: DataFrame,
    yearly_history: DataFrame,
    assumptions: Assumptions = Assumptions(),
    company_key: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Value every company that has a current profile, using its latest full year.

    The result has the profile and base-year columns, ``quality_score``, ``growth``,
    ``enterprise_value``, ``intrinsic_value`` per share and ``margin_of_safety``. If a company
    can't be valued, ``reason`` says why; there is no fallback to an earlier year.
    """
    valuation_inputs = profiles.join(
        get_base_years(yearly_history, company_key), list(company_key), "left"
    )
    return value_base_years(valuation_inputs, assumptions)


def get_base_years(
    yearly_history: DataFrame, company_key: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return each company's latest full year, with its revenue growth and quality score."""
    return get_latest_year(
        with_quality_score(
            with_growth(yearly_history, company_key, ["revenue"]), company_key
        ),
        company_key,
    )


def value_base_years(
    df: DataFrame, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Value rows from :func:`get_base_years` that have been joined to a price and its currency."""
    revenue_growth = coalesce("revenue_cagr3", lit(assumptions.default_growth))
    required_columns = ("free_cash_flow", "net_debt", "weighted_avg_shares_diluted")
    validated = with_columns_evaluated_once(
        df,
        growth=clamp(revenue_growth, assumptions.min_growth, assumptions.max_growth),
        reason=first_matching_label(
            {
                "missing_input": any_null(
                    [*required_columns, "reported_currency", "currency"]
                ),
                "fcf_not_positive": col("free_cash_flow") <= 0,
                "shares_not_positive": col("weighted_avg_shares_diluted") <= 0,
                "currency_mismatch": col("reported_currency") != col("currency"),
            }
        ),
    )
    enterprise_value = when(
        isnull("reason"), assumptions.enterprise_value(col("growth"))
    )
    return with_share_value(validated, enterprise_value)


def value_from_bronze(
    read_table: Callable[[Table], DataFrame],
    assumptions: Assumptions = Assumptions(),
    needed: Sequence[str] | None = None,
) -> DataFrame:
    """Run :func:`value_companies` directly on the bronze tables of a dataset or a warehouse.

    ``needed`` prunes the profile to the given columns, plus the price and its currency.
    """
    columns = () if needed is None else ("current_price", "currency", *needed)
    profiles = get_current_profiles(read_table(COMPANY_PROFILE), *columns)
    return value_companies(
        profiles, build_yearly_history(Statements.of(read_table)), assumptions
    )


def implied_growth(
    valuations: DataFrame,
    assumptions: Assumptions = Assumptions(),
    low: float = -0.5,
    high: float = 1.0,
) -> DataFrame:
    """Solve for the growth rate implied by each company's price, and compare it with the forecast."""
    enterprise_value = assumptions.enterprise_value
    solved = _find_root(
        valuations,
        lambda growth: enterprise_value(growth) - _market_enterprise_value(),
        low,
        high,
    )
    return solved.select(
        "ticker",
        col("root").alias("implied_growth"),
        (col("root") - col("growth")).alias("growth_gap"),
        "reason",
    )


def implied_return(
    valuations: DataFrame,
    assumptions: Assumptions = Assumptions(),
    low: float = 0.03,
    high: float = 0.5,
) -> DataFrame:
    """Solve for the discount rate at which each company is worth its price."""
    _require_finite_value(low, assumptions.terminal_growth)
    enterprise_value = assumptions.enterprise_value
    solved = _find_root(
        valuations,
        lambda rate: _market_enterprise_value() - enterprise_value(col("growth"), rate),
        low,
        high,
    )
    return solved.select("ticker", col("root").alias("implied_return"), "reason")


def run_sensitivity_analysis(
    valuations: DataFrame,
    assumptions: Assumptions = Assumptions(),
    discount_bp: Sequence[int] = (800, 900, 1000, 1100, 1200),
    terminal_bp: Sequence[int] = (150, 250, 350),
    growth_shift_bp: Sequence[int] = (-200, 0, 200),
) -> DataFrame:
    """Recompute each successful valuation for every combination of rates, given in basis points."""
    _require_finite_value(min(discount_bp), max(terminal_bp))
    param_grid = {
        "discount_bp": discount_bp,
        "terminal_bp": terminal_bp,
        "growth_shift_bp": growth_shift_bp,
    }
    scenarios = valuations.filter(isnull("reason"))
    for name, values in param_grid.items():
        scenarios = scenarios.withColumn(name, explode(lit(list(values))))
    discount_rate, terminal_growth, growth_shift = (
        col(name) / 10_000 for name in param_grid
    )
    enterprise_value = assumptions.enterprise_value(
        col("growth") + growth_shift, discount_rate, terminal_growth
    )
    return with_share_value(scenarios, enterprise_value).select(
        "ticker", *param_grid, "intrinsic_value", "margin_of_safety"
    )


def with_share_value(df: DataFrame, enterprise_value: Column) -> DataFrame:
    """Set ``enterprise_value`` and derive the intrinsic value per share and margin of safety."""
    equity_value = col("enterprise_value") - as_double("net_debt")
    value_per_share = ratio(equity_value, "weighted_avg_shares_diluted")
    margin = margin_of_safety(value_per_share, col("current_price"))
    return df.withColumn("enterprise_value", enterprise_value).withColumns(
        {"intrinsic_value": value_per_share, "margin_of_safety": margin}
    )


def _market_enterprise_value() -> Column:
    """Return market capitalization at the current price plus net debt."""
    market_cap = as_double("current_price") * as_double("weighted_avg_shares_diluted")
    return market_cap + as_double("net_debt")


def _find_root(
    valuations: DataFrame, residual: Callable[[Column], Column], low: float, high: float
) -> DataFrame:
    """Add the ``root`` of an increasing function, or fill in a null ``reason`` if there is no root."""
    failure_reason = first_matching_label(
        {
            "no_price": zeroifnull("current_price") <= 0,
            "below_range": residual(lit(low)) > 0,
            "above_range": residual(lit(high)) < 0,
        }
    )
    root = bisect(lambda x: residual(x) <= 0, low, high)
    return valuations.withColumn(
        "reason", coalesce("reason", failure_reason)
    ).withColumn("root", when(isnull("reason"), root))
