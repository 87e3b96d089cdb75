"""Queries that run the streaming jobs over all input files and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from worthline.operators.rows import union_by_name
from worthline.operators.statement_audit import HEADLINE_AMOUNTS
from worthline.operators.valuation import value_from_bronze
from worthline.schemas import bronze, gold, silver
from worthline.sources.dataset import open_tables
from worthline.sources.provider import ENDPOINT_NAMES
from worthline.sources.warehouse import Warehouse
from worthline.streaming import fundamentals, request_log, responses


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lineage and headline amount of each bronze row added by the response stream."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    responses.ingest(warehouse, data.stream(bronze.API_RESPONSES))
    amount_columns = {bronze.COMPANY_PROFILE.name: "market_cap", **HEADLINE_AMOUNTS}
    return union_by_name(
        warehouse.read(table, lineage=True).select(
            "response_id",
            "record_pos",
            lit(table.name).alias("table_name"),
            "ticker",
            "fmp_fetch_date",
            col(amount_columns[table.name]).alias("amount"),
        )
        for table in responses.INGESTED_TABLES
    )


def stream_company_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current row per company, upserted as each of the five endpoints responds."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    responses.keep_snapshot(warehouse, data.stream(bronze.API_RESPONSES))
    return warehouse.read(silver.LIVE_SNAPSHOT).drop(*ENDPOINT_NAMES)


def stream_ratio_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streamed ratios, enriched with ROE and ROA from same-day statements."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    responses.keep_ratios(warehouse, data.stream(bronze.API_RESPONSES))
    return warehouse.read(bronze.RATIOS_TTM, lineage=True).select(
        "response_id", "ticker", "fmp_fetch_date", "pe_ratio", "roe", "roa"
    )


def stream_statement_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return current cash-flow statements, handling restatements, duplicates and late data."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    fundamentals.keep_cashflow_current(warehouse, data.stream(bronze.CASHFLOW))
    table = silver.CASHFLOW_CURRENT
    return warehouse.read(table).select(*dict.fromkeys([*table.key, *table.columns]))


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each company and day with a margin of safety of at least 25%."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    fundamentals.set_alert_values(warehouse, value_from_bronze(data.read))
    fundamentals.raise_price_alerts(warehouse, data.stream(bronze.COMPANY_PROFILE))
    return warehouse.read(gold.PRICE_ALERTS)


def stream_pull_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each company's daily pull completed all five endpoints needed for valuation."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    request_log.track_pulls(warehouse, data.stream(bronze.API_RUN_LOG))
    return warehouse.read(silver.PULL_PROGRESS).select(
        "ticker", "run_date", "requests", "endpoints_done", "completed_at"
    )


def stream_failure_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures per endpoint in one-hour sliding windows and flag outages."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    request_log.watch_failures(warehouse, data.stream(bronze.API_RUN_LOG))
    return warehouse.read(silver.FAILURE_WINDOWS)
