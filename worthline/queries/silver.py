"""Queries for cleaned company profiles and financial statements in the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from worthline.operators import metrics, prices, statement_audit, statements
from worthline.operators.profiles import get_current_profiles, get_current_ratios
from worthline.operators.rows import union_by_name
from worthline.operators.statements import (
    Statements,
    accepted,
    build_period_history,
    build_yearly_history,
)
from worthline.plans import silver as plans
from worthline.schemas import silver
from worthline.schemas.bronze import (
    API_RESPONSES,
    COMPANY_PROFILE,
    INCOME_STATEMENT,
    RATIOS_TTM,
    STATEMENT_TABLES,
)
from worthline.sources.dataset import open_tables
from worthline.sources.warehouse import Warehouse


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver layer and return one feature row per company."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    plans.build_silver(
        warehouse, source.read(COMPANY_PROFILE), Statements.of(source.read)
    )
    return warehouse.read(silver.COMPANY_FEATURES)


def clean_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Store cleaned statements and return the cleaned keys of accepted and rejected rows."""
    warehouse = Warehouse.scratch(spark)
    plans.store_clean_statements(warehouse, _read_statements(spark, folder))
    rejects = warehouse.read(silver.REJECTED_STATEMENTS)
    rows = union_by_name(
        df.withColumn("table_name", lit(bronze_table.name))
        for bronze_table, silver_table in zip(STATEMENT_TABLES, silver.CLEAN_STATEMENTS)
        for df in (
            warehouse.read(silver_table),
            statements.clean_statement(
                statements.restore_rejected(bronze_table, rejects)
            ),
        )
    )
    key_cols = (
        "ticker",
        "statement_date",
        "fiscal_year",
        "period",
        "reported_currency",
    )
    return rows.select(
        "table_name", *key_cols, "fmp_fetch_date", "load_ts", "reject_reason"
    )


def profile_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current cleaned profile for each company."""
    return get_current_profiles(open_tables(spark, folder).read(COMPANY_PROFILE))


def profile_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dated history of each company's name, sector, industry, CEO and trading status."""
    warehouse = Warehouse.scratch(spark)
    plans.store_profile_changes(
        warehouse, open_tables(spark, folder).read(COMPANY_PROFILE)
    )
    return warehouse.read(silver.PROFILE_CHANGES)


def statement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Join the three current statements and the profile into one row per company and period."""
    source = open_tables(spark, folder)
    profiles = get_current_profiles(
        source.read(COMPANY_PROFILE), "company_name", "sector"
    )
    return statements.with_company_profile(
        build_period_history(Statements.of(source.read)), profiles
    )


def latest_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each company's most recent period in each statement table."""
    return statement_audit.get_latest_periods(
        _read_statements(spark, folder).map(accepted)
    )


def statement_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute margin, leverage, turnover and return ratios per company and period."""
    return metrics.with_ratios(_build_period_history(spark, folder)).select(
        *silver.STATEMENT_RATIOS.columns
    )


def growth_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-year and three-year growth in revenue, net income, EPS and free cash flow."""
    return metrics.with_growth(_build_period_history(spark, folder)).select(
        *silver.GROWTH_METRICS.columns
    )


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 0-8 score from profitability, cash quality, efficiency, leverage and dilution."""
    return metrics.with_quality_score(_build_period_history(spark, folder)).select(
        *silver.QUALITY_SCORE.columns
    )


def silver_income_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new pulls one day at a time and return the current income statements."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    plans.merge_income_pulls(
        warehouse, source.read(INCOME_STATEMENT), source.read(API_RESPONSES)
    )
    return warehouse.read(silver.INCOME_CURRENT).select(
        *silver.PERIOD_KEY,
        "revenue",
        "net_income",
        "eps",
        "fmp_fetch_date",
        "load_ts",
        "action",
    )


def ttm_from_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing-twelve-month revenue, net income and free cash flow."""
    return metrics.trailing_twelve_months(_build_period_history(spark, folder))


def growth_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's longest and current annual revenue and free cash flow growth streak."""
    return metrics.compute_growth_streaks(
        build_yearly_history(_read_statements(spark, folder))
    )


def statement_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find all provider restatements of previously reported figures."""
    return statement_audit.find_restatements(
        _read_statements(spark, folder).map(accepted)
    )


def statement_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing annual statements within each company's known history."""
    return statement_audit.find_missing_years(
        _read_statements(spark, folder).map(accepted)
    )


def statement_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find statements that fail internal or cross-statement consistency checks."""
    cleaned = _read_statements(spark, folder).map(accepted)
    return statement_audit.find_inconsistencies(
        cleaned.income_statement, cleaned.cashflow
    )


def provider_ratio_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the provider's TTM ratios with those from each company's latest annual statements."""
    source = open_tables(spark, folder)
    yearly_history = build_yearly_history(Statements.of(source.read))
    return statement_audit.compare_provider_ratios(
        get_current_ratios(source.read(RATIOS_TTM)), yearly_history
    )


def point_in_time_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Build a price-to-earnings history without look-ahead bias."""
    source = open_tables(spark, folder)
    income = statements.accepted_years(source.read(INCOME_STATEMENT))
    return prices.join_earnings_as_of(source.read(COMPANY_PROFILE), income)


def price_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's return, volatility and maximum drawdown."""
    return prices.price_risk(open_tables(spark, folder).read(COMPANY_PROFILE))


def _read_statements(spark: SparkSession, folder: str) -> Statements:
    return Statements.of(open_tables(spark, folder).read)


def _build_period_history(spark: SparkSession, folder: str) -> DataFrame:
    return build_period_history(_read_statements(spark, folder))
