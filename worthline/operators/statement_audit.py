"""Audit financial statements for freshness, restatements, missing years and inconsistencies.

These functions expect cleaned statements, as returned by ``statements.accepted``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_min,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    flatten,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from worthline.functions.bits import WORD_BITS, bit_mask, is_bit_set, word_index
from worthline.operators.metrics import get_latest_year, with_ratios
from worthline.operators.rows import union_by_name
from worthline.operators.statements import (
    FULL_YEAR,
    QUARTERS,
    Statements,
    filter_full_years,
    align_statements,
)
from worthline.operators.versions import select_latest_version
from worthline.schemas.silver import PERIOD_KEY

HEADLINE_AMOUNTS = {
    "income_statement": "revenue",
    "balance_sheet": "total_assets",
    "cashflow": "free_cash_flow",
}
WATCHED_AMOUNTS = {
    "revenue": "income_statement",
    "net_income": "income_statement",
    "total_assets": "balance_sheet",
    "total_equity": "balance_sheet",
    "free_cash_flow": "cashflow",
}
COMPARED_RATIOS = (
    "gross_margin",
    "operating_margin",
    "net_margin",
    "debt_to_equity",
    "roe",
    "roa",
)


def get_latest_periods(statements: Statements) -> DataFrame:
    """Return the latest period per company and table, ignoring superseded versions."""
    latest_versions = union_by_name(
        select_latest_version(df, PERIOD_KEY).select(
            lit(name).alias("table_name"),
            *PERIOD_KEY,
            "statement_date",
            col(HEADLINE_AMOUNTS[name]).alias("amount"),
            "reported_currency",
            "fmp_fetch_date",
        )
        for name, df in statements.items()
    )
    recency_window = Window.partitionBy("table_name", "ticker").orderBy(
        desc_nulls_last("statement_date"), desc("fiscal_year"), "period"
    )
    ranked = latest_versions.withColumn("place", row_number().over(recency_window))
    return ranked.filter(col("place") == 1).drop("place")


def find_restatements(statements: Statements) -> DataFrame:
    """Return one row per change in a ``WATCHED_AMOUNTS`` metric between consecutive fetches."""
    fetch_key = [*PERIOD_KEY, "fmp_fetch_date"]
    fetches = align_statements(statements._asdict(), fetch_key, WATCHED_AMOUNTS).select(
        *fetch_key, *(f"{table}.{name}" for name, table in WATCHED_AMOUNTS.items())
    )
    unpivoted = fetches.unpivot(fetch_key, None, "metric", "new_value").filter(
        isnotnull("new_value")
    )
    fetch_window = Window.partitionBy(*PERIOD_KEY, "metric").orderBy("fmp_fetch_date")
    return unpivoted.select(
        *PERIOD_KEY,
        "metric",
        col("fmp_fetch_date").alias("changed_on"),
        lag("fmp_fetch_date").over(fetch_window).alias("previous_fetch_date"),
        lag("new_value").over(fetch_window).alias("old_value"),
        "new_value",
    ).filter(col("old_value") != col("new_value"))


def find_missing_years(statements: Statements) -> DataFrame:
    """Return the years missing from each table between a company's first and last known year."""
    year = col("fiscal_year")
    word_start = col("word") * WORD_BITS
    tables = statements._fields

    def decode_years(name: str) -> Column:
        return F.filter(
            sequence(word_start, word_start + WORD_BITS - 1),
            lambda y: is_bit_set(col(name), y),
        )

    # Bitmasks allow hash aggregation. Collecting years into sets would make Spark sort every row.
    year_masks = union_by_name(
        filter_full_years(df).select(
            "ticker", word_index(year).alias("word"), bit_mask(year).alias(name)
        )
        for name, df in statements.items()
    )
    bitmaps = year_masks.groupBy("ticker", "word").agg(
        *(bit_or(name).alias(name) for name in tables)
    )
    # Years have four digits, so the collected lists are bounded in size.
    year_lists = (
        flatten(collect_list(decode_years(name))).alias(name) for name in tables
    )
    years_by_ticker = bitmaps.groupBy("ticker").agg(*year_lists)
    known_years = concat(*tables)
    expected_years = sequence(array_min(known_years), array_max(known_years))
    gaps = years_by_ticker.select(
        "ticker",
        known_years.alias("anywhere"),
        *(array_except(expected_years, name).alias(name) for name in tables),
    ).unpivot(["ticker", "anywhere"], None, "table_name", "years")
    return gaps.withColumn("fiscal_year", explode("years")).select(
        "ticker",
        "table_name",
        "fiscal_year",
        (~array_contains("anywhere", col("fiscal_year"))).alias("missing_everywhere"),
    )


def find_inconsistencies(
    income: DataFrame, cashflow: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Return amounts that fail to reconcile with related amounts, using exact decimal arithmetic."""

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(20,0)")

    def build_check(name: str, reported_col: str, expected: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            col(reported_col).alias("reported"),
            expected.cast("decimal(38,0)").alias("expected"),
        )

    period = col("period")
    year_window = Window.partitionBy("ticker", "fiscal_year")
    quarter_revenue = when(period.isin(*QUARTERS), to_decimal("income.revenue"))
    is_complete = (period == FULL_YEAR) & (
        count(quarter_revenue).over(year_window) == len(QUARTERS)
    )
    aligned = align_statements(
        {"income": income, "cash": cashflow}, PERIOD_KEY, ["net_income"]
    )
    periods = aligned.withColumn(
        "quarter_sum", when(is_complete, F.sum(quarter_revenue).over(year_window))
    )
    expected_fcf = to_decimal("cash.operating_cash_flow") + to_decimal(
        "cash.capital_expenditure"
    )
    checks = array(
        build_check("free_cash_flow", "cash.free_cash_flow", expected_fcf),
        build_check("net_income", "cash.net_income", to_decimal("income.net_income")),
        build_check("quarter_sum", "income.revenue", col("quarter_sum")),
    )
    difference = F.abs(col("reported") - col("expected"))
    return periods.select(*PERIOD_KEY, inline(checks)).filter(
        100 * difference > tolerance_percent * F.abs("expected")
    )


def compare_provider_ratios(
    ratios: DataFrame, yearly_history: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare each company's current provider ratios with those from its latest annual statements."""
    comparisons = (
        struct(
            lit(name).alias("metric"),
            "fiscal_year",
            col(name).alias("provider_value"),
            col(f"stmt_{name}").alias("statement_value"),
        )
        for name in COMPARED_RATIOS
    )
    difference = F.abs(col("provider_value").cast("double") - col("statement_value"))
    return (
        ratios.join(with_ratios(get_latest_year(yearly_history)), "ticker")
        .select("ticker", inline(array(*comparisons)))
        .filter(difference.isNotNull())
        .withColumn("disagrees", difference > tolerance * F.abs("statement_value"))
    )
