"""Allocate a daily request quota fairly across companies.

Pulling in alphabetical order would spend a small quota on the same tickers every day, so the least
recently requested tickers are scheduled first. Failed requests count too; otherwise, tickers that
always fail would stay at the front of the queue indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    floor,
    isnotnull,
    to_date,
    when,
)

from worthline.operators.ordering import with_sums_before
from worthline.operators.requests import REQUEST_KEY, TICKERS_PER_BATCH
from worthline.sources.provider import ENDPOINT_NAMES


def get_logged_requests(log: DataFrame) -> DataFrame:
    """Return provider requests and their pull dates from a log read with lineage columns.

    Tickers are not normalized, because a different spelling is a different request.
    """
    requests = log.filter(
        col("endpoint_name").isin(ENDPOINT_NAMES) & isnotnull("ticker")
    )
    request_date = coalesce("pull_date", to_date("run_ts")).alias("last_asked")
    return requests.select(
        "ticker", col("endpoint_name").alias("endpoint"), request_date, "log_id"
    )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request date and maximum ``log_id`` per ticker and endpoint."""
    return requests.groupBy(*REQUEST_KEY).agg(
        *(F.max(n).alias(n) for n in ("last_asked", "log_id"))
    )


def apply_quota(
    plan: DataFrame,
    latest_requests: DataFrame,
    max_requests: int,
    batch_size: int = TICKERS_PER_BATCH,
) -> DataFrame:
    """Limit the plan to ``max_requests``, prioritizing the least recently requested tickers.

    Tickers are ordered by the oldest :func:`get_latest_requests` date among their planned requests.
    Those with a request that was never sent come first, and ties are broken by code point. The
    order is strict, and each ticker gets all of its requests or none, because its return ratios
    need statements fetched on the same day.

    Batch IDs are reassigned in that order, with about ``batch_size`` tickers' requests per batch.
    """
    # Sort only a date and a count per ticker, then join the individual requests back afterwards.
    oldest_date = when(every(isnotnull("last_asked")), F.min("last_asked")).alias(
        "since"
    )
    count_expr = count("*").alias("requests")
    ticker_stats = (
        plan.join(latest_requests, REQUEST_KEY, "left")
        .groupBy("ticker")
        .agg(oldest_date, count_expr)
    )

    request_count = col("requests")
    offset = col("ahead")
    queue = with_sums_before(
        ticker_stats, ["since", "ticker"], request_count, {"ahead": []}
    )
    within_quota = queue.filter(offset + request_count <= max_requests).select(
        col("ticker").alias("served"), offset
    )
    scheduled = plan.join(within_quota, col("ticker").eqNullSafe(col("served")))
    batch_id = floor(offset / (batch_size * len(ENDPOINT_NAMES)))
    return scheduled.withColumn("batch_id", batch_id).drop("served", "ahead")
