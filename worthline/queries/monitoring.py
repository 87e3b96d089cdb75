"""Monitoring queries over the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthline.operators import request_log
from worthline.schemas.bronze import API_RUN_LOG
from worthline.sources.dataset import open_tables


def api_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count successes and failures by type per day and endpoint, with a seven-day success rate."""
    return request_log.compute_daily_health(
        open_tables(spark, folder).read(API_RUN_LOG)
    )


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more failures per ticker and endpoint, and when they recovered."""
    return request_log.failure_streaks(open_tables(spark, folder).read(API_RUN_LOG))


def request_pacing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report minimum request interval violations and the peak request rate per day."""
    return request_log.audit_request_pacing(
        open_tables(spark, folder).read(API_RUN_LOG)
    )


def rolling_ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rolling 30-day count of distinct tickers refreshed, per day and endpoint."""
    return request_log.estimate_rolling_coverage(
        open_tables(spark, folder).read(API_RUN_LOG)
    )


def quota_heavy_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers that account for at least 1% of a month's requests."""
    return request_log.find_heavy_hitters(open_tables(spark, folder).read(API_RUN_LOG))
