"""Queries for provider API requests and raw responses."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_date

from worthline.functions.times import utc_now
from worthline.operators import requests, responses, snapshot
from worthline.plans.bronze import archive_responses
from worthline.plans.export import export_snapshot
from worthline.plans.fetch import (
    Pull,
    read_request_outcomes,
    fetch_requests,
    pull_day,
    pull_tickers,
    read_stored_responses,
)
from worthline.plans.setup import migrate_history
from worthline.schemas.bronze import (
    API_RESPONSES,
    API_RUN_LOG,
    CONSTITUENT_PAGES,
    INDEX_TICKERS,
    MEMBER_LISTS,
    RAW_PAYLOAD,
)
from worthline.session import new_scratch_folder
from worthline.sources.dataset import TableSource, open_tables
from worthline.sources.provider import ENDPOINTS
from worthline.sources.transport import replay_pages, replay_transport
from worthline.sources.warehouse import Warehouse


def company_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export each company's five latest responses as one 30-column CSV row and read it back."""
    source = open_tables(spark, folder)
    output_dir = new_scratch_folder(spark, "exports")
    return export_snapshot(
        source.read(INDEX_TICKERS), source.read(API_RESPONSES), output_dir
    )


def snapshot_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the snapshot's numeric columns into (ticker, metric, value) rows."""
    source = open_tables(spark, folder)
    wide_snapshot = snapshot.build_company_snapshot(
        source.read(INDEX_TICKERS), source.read(API_RESPONSES)
    )
    return snapshot.unpivot_snapshot(wide_snapshot)


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan five requests per ticker, in batches of 20 tickers."""
    return requests.plan_requests(open_tables(spark, folder).read(INDEX_TICKERS)).drop(
        "request_no"
    )


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests still pending for the latest daily pull."""
    source = open_tables(spark, folder)
    return requests.find_pending_requests(
        source.read(INDEX_TICKERS), source.read(API_RUN_LOG)
    )


def endpoint_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a full pull by replaying recorded responses and return the stored results."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    config = Pull.rehearsal(spark, utc_now().date())
    transport = replay_transport(source.read(API_RESPONSES))
    fetch_requests(
        warehouse, config.plan(source.read(INDEX_TICKERS)), transport, config
    )
    return read_stored_responses(warehouse, config).select(
        "ticker",
        "endpoint",
        "status",
        responses.response_outcome().alias("outcome"),
        _body_digest(),
    )


def live_provider_pull(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a full pull and return the outcome of every request.

    The pull is dated the day after the latest log entry and fetches constituent pages first.
    """
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    migrate_history(warehouse, source.read, [INDEX_TICKERS, API_RUN_LOG])
    config = replace(Pull.rehearsal(spark, _get_next_pull_date(source)), years=0)
    member_lists = source.read(MEMBER_LISTS)
    page_transport = replay_pages(member_lists, source.read(CONSTITUENT_PAGES))
    pull_day(
        warehouse,
        member_lists,
        page_transport,
        replay_transport(source.read(API_RESPONSES)),
        config,
    )
    return read_request_outcomes(warehouse, config).select(
        "ticker", "endpoint", "url", "status", "outcome", _body_digest()
    )


def quota_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Return responses from two simulated daily pulls, each with quota for 60% of the tickers."""
    source = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    n_tickers = migrate_history(warehouse, source.read, [INDEX_TICKERS, API_RUN_LOG])[
        INDEX_TICKERS
    ]
    quota = len(ENDPOINTS) * max(1, n_tickers * 60 // 100)
    transport = replay_transport(source.read(API_RESPONSES))
    first_day = _get_next_pull_date(source)
    for day in (first_day, first_day + timedelta(days=1)):
        config = replace(Pull.rehearsal(spark, day), years=0, quota=quota)
        pull_tickers(warehouse, warehouse.read(INDEX_TICKERS), transport, config)
    stored_responses = warehouse.read(API_RESPONSES).withColumn(
        "outcome", responses.response_outcome()
    )
    return stored_responses.select(
        "fetch_date", "ticker", "endpoint", "status", "outcome", _body_digest()
    )


def response_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each response by outcome and flag whether it contains a usable record."""
    return responses.classify_responses(
        open_tables(spark, folder).read(API_RESPONSES)
    ).select(
        "response_id", "ticker", "endpoint", "outcome", "has_record", "record_count"
    )


def raw_payload_store(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all runs, archive the latest run again, and return the raw payload archive."""
    raw_responses = open_tables(spark, folder).read(API_RESPONSES)
    warehouse = Warehouse.scratch(spark)
    archive_responses(warehouse, raw_responses)
    [latest_run] = raw_responses.agg(F.max(struct("fetch_date", "run_id"))).first()
    if latest_run:
        is_latest_run = (col("fetch_date") == latest_run.fetch_date) & (
            col("run_id") == latest_run.run_id
        )
        archive_responses(warehouse, raw_responses.filter(is_latest_run))
    return warehouse.read(RAW_PAYLOAD).select(
        "response_id", "run_id", "fetch_date", "status", "url", "error", _body_digest()
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile JSON keys and types per endpoint to detect renamed fields and type changes."""
    return responses.profile_json_keys(open_tables(spark, folder).read(API_RESPONSES))


def _get_next_pull_date(source: TableSource) -> date:
    [next_date] = source.read(API_RUN_LOG).agg(to_date(F.max("run_ts")) + 1).first()
    return next_date or utc_now().date()


def _body_digest() -> Column:
    return sha2("body", 256).alias("body_sha256")
