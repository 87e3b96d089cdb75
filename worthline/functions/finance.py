"""Ratios, growth rates and discounted cash flows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, try_divide, when

from worthline.functions.reuse import built_once

BISECTION_STEPS = 48


@built_once
def as_double(value: Column | str) -> Column:
    """Cast a numeric column to double."""
    return (col(value) if isinstance(value, str) else value).cast("double")


@built_once
def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide, returning null for a null operand or a zero divisor. Operands may be negative."""
    return try_divide(as_double(dividend), as_double(divisor))


def decimal_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide whole amounts into a ``decimal(18,6)``, giving null if undefined or too large."""
    quotient = try_divide(dividend.cast("decimal(19,0)"), divisor.cast("decimal(19,0)"))
    return quotient.try_cast("decimal(18,6)")


def relative_change(now: Column, before: Column) -> Column:
    """Return the change relative to ``abs(before)``, so that a shrinking loss counts as growth."""
    return try_divide(as_double(now) - as_double(before), F.abs(as_double(before)))


def compound_growth_rate(now: Column, before: Column, years: int) -> Column:
    """Return the compound annual growth rate (CAGR), or null unless both values are positive."""
    return when((now > 0) & (before > 0), F.pow(ratio(now, before), 1 / years) - 1)


def cash_flow_multiple(
    growth: Column | float,
    discount_rate: Column | float,
    terminal_growth: Column | float,
    years: int,
) -> Column:
    """Return the present value of one unit of annual cash flow.

    The cash flow grows at ``growth`` for ``years``, then at ``terminal_growth`` in perpetuity
    (Gordon and Shapiro, 1956). The series is summed with Horner's method to avoid exponentiation.
    """
    annual_factor = (lit(growth) + 1) / (lit(discount_rate) + 1)
    multiple = (lit(terminal_growth) + 1) / (lit(discount_rate) - terminal_growth)
    for _ in range(years):
        multiple = annual_factor * (multiple + 1)
    return multiple


def margin_of_safety(value: Column, price: Column) -> Column:
    """Return the discount of price to value as a fraction, or null unless both are positive."""
    return when((value > 0) & (price > 0), try_divide(value - as_double(price), value))


def bisect(
    is_below_root: Callable[[Column], Column], low: float, high: float
) -> Column:
    """Bisect ``[low, high]`` per row to find the point where ``is_below_root`` becomes false."""
    step_sizes = lit([(high - low) / 2**i for i in range(1, BISECTION_STEPS + 1)])

    def update_estimate(estimate: Column, step: Column) -> Column:
        return when(is_below_root(estimate + step), estimate + step).otherwise(estimate)

    return aggregate(step_sizes, lit(float(low)), update_estimate)
