"""Backfill the annual statements that are missing from companies' histories."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from worthline.functions.conditions import first_matching_label
from worthline.functions.text import clean_code, parse_year
from worthline.operators.requests import STATEMENT_ENDPOINTS, with_periods
from worthline.operators.responses import classify_responses
from worthline.operators.rows import union_by_name
from worthline.operators.statement_audit import find_missing_years
from worthline.operators.statements import FULL_YEAR, Statements, accepted
from worthline.plans.bronze import load_offer
from worthline.plans.fetch import Pull, fetch_requests, read_stored_responses
from worthline.plans.ledger import SourceBatch
from worthline.schemas.bronze import (
    API_RUN_LOG,
    OPEN_GAPS,
    REQUESTED_GAPS,
    STATEMENT_TABLES,
)
from worthline.schemas.table import Table
from worthline.session import checkpoint, materialize_to_scratch
from worthline.sources.transport import Transport
from worthline.sources.warehouse import Warehouse

_REQUEST_KEY = ["ticker", "endpoint"]


def fill_gaps(warehouse: Warehouse, transport: Transport, config: Pull) -> DataFrame:
    """Send one request per company and statement with a gap, and load only missing years to bronze.

    The gaps are persisted first, so a resumed pull reports on the same gaps. Returns each gap with
    its ``rows_added`` and ``result``, and stores the gaps that remain open.
    """
    if not warehouse.has_load(REQUESTED_GAPS, config.run_id):
        missing_years = find_missing_years(Statements.of(warehouse.read).map(accepted))
        with_endpoint = missing_years.withColumn("endpoint", col("table_name"))
        gaps = with_endpoint.replace(STATEMENT_ENDPOINTS, subset=["endpoint"])
        warehouse.replace({REQUESTED_GAPS: gaps}, label=config.run_id)
    gaps = warehouse.read(REQUESTED_GAPS)

    periods = greatest(config.day.year + 1 - F.min("fiscal_year"), lit(1)).alias(
        "periods"
    )
    plan = config.plan(gaps.select("ticker").distinct())
    requests = with_periods(plan, gaps.groupBy(*_REQUEST_KEY).agg(periods), "inner")
    fetch_requests(warehouse, requests, transport, config)

    # Saved batches are skewed in size; without repartitioning, a few tasks would decode most responses.
    responses = materialize_to_scratch(
        read_stored_responses(warehouse, config).repartition("response_id")
    )
    gap_filters = {
        table: partial(_filter_to_gaps, gaps, table) for table in STATEMENT_TABLES
    }
    load_offer(
        warehouse, SourceBatch.of(responses), [*gap_filters, API_RUN_LOG], gap_filters
    )
    report = checkpoint(
        _outcomes(warehouse, gaps, classify_responses(responses), config)
    )
    warehouse.replace({OPEN_GAPS: report.filter(col("result") != "filled")})
    return report


def _filter_to_gaps(gaps: DataFrame, table: Table, rows: DataFrame) -> DataFrame:
    missing_years = gaps.filter(col("table_name") == table.name).withColumnRenamed(
        "fiscal_year", "year"
    )
    annual_rows = rows.filter(clean_code("period") == FULL_YEAR)
    return annual_rows.withColumn("year", parse_year("fiscal_year")).join(
        missing_years, ["ticker", "year"], "left_semi"
    )


def _outcomes(
    warehouse: Warehouse, gaps: DataFrame, responses: DataFrame, config: Pull
) -> DataFrame:
    stored = union_by_name(
        warehouse.read(table, [config.day], lineage=True) for table in STATEMENT_TABLES
    )
    added_counts = stored.groupBy(
        "response_id", parse_year("fiscal_year").alias("fiscal_year")
    ).count()
    result = first_matching_label(
        {"filled": col("count") > 0, "not_offered": col("record_count") > 0}
    )
    return (
        gaps.join(responses, _REQUEST_KEY, "left")
        .join(added_counts, ["response_id", "fiscal_year"], "left")
        .select(
            *REQUESTED_GAPS.key,
            zeroifnull("count").alias("rows_added"),
            result.otherwise("no_data").alias("result"),
        )
    )
