"""Queries for valuations, rankings and the watchlist, using the default assumptions and screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from worthline.operators import hindsight, price_index, screening, trades, valuation
from worthline.operators.profiles import get_current_profiles
from worthline.operators.records import to_bronze_rows, decode_answers
from worthline.operators.rows import union_by_name
from worthline.operators.statements import Statements, build_yearly_history
from worthline.plans import gold as plans
from worthline.plans.daily import ranked_companies, run_daily_pipeline
from worthline.plans.mart import FACT_DATE_COLUMNS, build_mart
from worthline.plans.setup import migrate_history
from worthline.schemas import gold
from worthline.schemas.bronze import API_RESPONSES, COMPANY_PROFILE, CONSTITUENT_PAGES
from worthline.session import checkpoint
from worthline.sources.dataset import open_tables
from worthline.sources.provider import BALANCE, CASHFLOW, INCOME, PROFILE
from worthline.sources.warehouse import Warehouse


def daily_screening_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily bronze-to-gold pipeline on raw pages and responses and return the ranking."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    migrate_history(warehouse, source.read)
    run_daily_pipeline(
        warehouse, "daily", source.read(CONSTITUENT_PAGES), source.read(API_RESPONSES)
    )
    return ranked_companies(warehouse)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold layer and return one decision row per company."""
    warehouse = Warehouse.scratch(spark)
    profiles, statements = _read_bronze_inputs(spark, folder)
    plans.build_gold(
        warehouse, get_current_profiles(profiles), build_yearly_history(statements)
    )
    return warehouse.read(gold.DECISIONS)


def dcf_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's DCF value per share, or the reason it cannot be valued."""
    return _compute_valuations(spark, folder).select(*gold.DCF_VALUE.columns)


def margin_of_safety(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's margin of safety and buy price."""
    return screening.with_buy_price(_compute_valuations(spark, folder)).select(
        *gold.MARGIN_OF_SAFETY.columns
    )


def reverse_dcf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cash flow growth rate implied by each company's price."""
    return valuation.implied_growth(_compute_valuations(spark, folder))


def implied_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annual return implied by the current price and forecast cash flows."""
    return valuation.implied_return(_compute_valuations(spark, folder))


def dcf_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Revalue each company under 45 rate combinations."""
    return valuation.run_sensitivity_analysis(_compute_valuations(spark, folder))


def ranking_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all valued companies by margin of safety and quality, overall and by sector."""
    return screening.rank_companies(_compute_valuations(spark, folder, "sector"))


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 undervalued, high-quality, actively traded companies."""
    return screening.build_watchlist(
        valuation.value_from_bronze(open_tables(spark, folder).read)
    )


def watchlist_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies that start or stop passing the screen after the new pulls are loaded."""
    endpoints = [PROFILE, INCOME, BALANCE, CASHFLOW]
    responses = open_tables(spark, folder).read(API_RESPONSES)
    decoded = checkpoint(decode_answers(responses, endpoints))
    profiles, *statements = (
        to_bronze_rows(decoded, endpoint) for endpoint in endpoints
    )
    return hindsight.find_screen_changes(
        *_read_bronze_inputs(spark, folder), profiles, Statements(*statements)
    )


def sector_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up valuation and quality metrics to industry, sector and market level."""
    warehouse = Warehouse.scratch(spark)
    plans.publish_dashboard(
        warehouse, _compute_valuations(spark, folder, "sector", "industry")
    )
    return warehouse.read(gold.SECTOR_DASHBOARD)


def dashboard_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard star schema and join each fact to its point-in-time company record."""
    warehouse = Warehouse.scratch(spark)
    build_mart(warehouse, *_read_bronze_inputs(spark, folder))
    fact_specs = {
        gold.FACT_QUOTE: ("quote", col("price_date"), "price"),
        gold.FACT_STATEMENT: (
            "statement",
            concat_ws("-", "fiscal_year", "period"),
            "revenue",
        ),
        gold.FACT_VALUATION: ("valuation", col("as_of"), "intrinsic_value"),
    }
    facts = union_by_name(
        warehouse.read(table).select(
            lit(name).alias("fact_name"),
            "ticker",
            period.cast("string").alias("fact_period"),
            col(FACT_DATE_COLUMNS[table]).alias("fact_date"),
            col(measure_col).cast("double").alias("amount"),
            "company_key",
        )
        for table, (name, period, measure_col) in fact_specs.items()
    )
    dim_cols = ("valid_from", "company_name", "sector")
    companies = warehouse.read(gold.DIM_COMPANY).select("company_key", *dim_cols)
    return facts.join(companies, "company_key").select(*facts.columns, *dim_cols)


def sector_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily price index per sector and currency to benchmark the watchlist."""
    return price_index.build_sector_index(
        open_tables(spark, folder).read(COMPANY_PROFILE)
    )


def valuation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill valuations for each past quarter end, using only data fetched by that date."""
    warehouse = Warehouse.scratch(spark)
    plans.backfill_valuations(warehouse, *_read_bronze_inputs(spark, folder))
    return warehouse.read(gold.VALUATION_HISTORY)


def screen_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest whether a larger margin of safety predicted higher next-quarter returns."""
    profiles, statements = _read_bronze_inputs(spark, folder)
    history = hindsight.valuations_as_of(
        profiles, statements, hindsight.list_quarter_ends(profiles)
    )
    return hindsight.backtest(history)


def trade_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the screen's trades without look-ahead bias and return each with its outcome."""
    warehouse = Warehouse.scratch(spark)
    plans.publish_trades(warehouse, *_read_bronze_inputs(spark, folder))
    return warehouse.read(gold.TRADES)


def trade_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate simulated trade returns and holding periods by entry quarter and outcome."""
    return trades.summarise_trade_outcomes(trade_replay(spark, folder))


def _read_bronze_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Statements]:
    source = open_tables(spark, folder)
    return source.read(COMPANY_PROFILE), Statements.of(source.read)


def _compute_valuations(spark: SparkSession, folder: str, *needed: str) -> DataFrame:
    return valuation.value_from_bronze(open_tables(spark, folder).read, needed=needed)
