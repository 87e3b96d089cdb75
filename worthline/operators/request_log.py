"""Provider monitoring metrics computed from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    floor,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_add,
    to_date,
    unix_date,
    when,
)

from worthline.functions.text import normalize_ticker
from worthline.functions.times import micros_since_midnight, truncate_to_period
from worthline.operators.ordering import with_sums_before
from worthline.operators.universe import with_normalized_ticker

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 1440 * _MICROS_PER_MINUTE
# The sketch is exact up to 2^13 distinct tickers and has a 1.1% standard error beyond that.
_SKETCH_BITS = 13


def compute_daily_health(log: DataFrame) -> DataFrame:
    """Count requests and failures by type per day and endpoint, with a 7-day success rate."""
    failed = ~col("success_flag")
    status = col("http_status_code")
    daily_stats = log.groupBy(to_date("run_ts").alias("run_date"), "endpoint_name").agg(
        count("*").alias("requests"),
        count_if("success_flag").alias("successes"),
        count_if(failed & (status == 429)).alias("throttled"),
        count_if(failed & status.between(500, 599)).alias("server_errors"),
        count_if(failed & status.isNull()).alias("no_reply"),
        count_distinct(normalize_ticker("ticker")).alias("tickers"),
    )
    window_7d = _trailing_days_window(7)
    return daily_stats.withColumn(
        "success_rate_7d",
        F.sum("successes").over(window_7d) / F.sum("requests").over(window_7d),
    )


def failure_streaks(log: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive failures per ticker and endpoint, with their recovery times.

    Uses gaps-and-islands grouping: rows with the same number of preceding successes make up one
    failure streak and the success that ends it.
    """
    group_cols = ["ticker", "endpoint_name"]
    succeeded = col("success_flag")
    requests = with_normalized_ticker(
        log.select(*group_cols, "run_ts", "log_id", "http_status_code", "success_flag")
    )
    with_success_count = with_sums_before(
        requests,
        [*group_cols, "run_ts", "log_id"],
        succeeded.cast("int"),
        {"successes": ()},
    )
    failure = when(~succeeded, struct("run_ts", "log_id", "http_status_code"))
    streaks = with_success_count.groupBy(*group_cols, "successes").agg(
        count(failure).alias("failures"),
        F.min(failure).alias("first"),
        F.max(failure).alias("last"),
        F.max(when(succeeded, col("run_ts"))).alias("recovered_at"),
    )
    return streaks.filter(col("failures") >= min_failures).select(
        col("first.log_id").alias("first_log_id"),
        *group_cols,
        "failures",
        col("first.run_ts").alias("started_at"),
        col("last.run_ts").alias("ended_at"),
        col("last.http_status_code").alias("last_status"),
        "recovered_at",
    )


def audit_request_pacing(log: DataFrame, pause_seconds: float = 0.25) -> DataFrame:
    """Count pacing violations and find the peak minute for each day.

    A violation is a request sent less than ``pause_seconds`` after the previous one. To avoid
    sorting the log, each minute is split into buckets of that length, in which every request but
    the first is a violation. The first is compared with the previous bucket, and the number of
    buckets per day is bounded. ``pause_seconds`` must not exceed a minute.
    """
    pause_micros = int(pause_seconds * 1_000_000)
    if not 0 < pause_micros <= _MICROS_PER_MINUTE:
        raise ValueError("the pause must be above zero and at most a minute")
    request_times = log.select(
        to_date("run_ts").alias("run_date"),
        micros_since_midnight(col("run_ts")).alias("at"),
    )
    sent_at = col("at")
    buckets = request_times.groupBy(
        "run_date",
        floor(sent_at / _MICROS_PER_MINUTE).alias("minute"),
        floor(sent_at / pause_micros),
    ).agg(
        count("*").alias("requests"),
        F.min(sent_at).alias("first"),
        F.max(sent_at).alias("last"),
    )

    # Copy buckets just before midnight into the next day, so its first bucket has a predecessor.
    day_offset = col("lent")
    near_midnight = (col("last") > _MICROS_PER_DAY - pause_micros).cast("int")
    with_overlap = buckets.withColumn(
        "lent", explode(sequence(lit(0), near_midnight))
    ).withColumns(
        {
            "run_date": date_add("run_date", day_offset),
            "last": col("last") - day_offset * _MICROS_PER_DAY,
        }
    )
    gap = col("first") - lag("last").over(
        Window.partitionBy("run_date").orderBy("last")
    )
    minute_stats = (
        with_overlap.withColumn(
            "too_soon", col("requests") - when(gap < pause_micros, 0).otherwise(1)
        )
        .filter(day_offset == 0)
        .groupBy("run_date", "minute")
        .agg(F.sum("requests").alias("requests"), F.sum("too_soon").alias("too_soon"))
    )
    peak_minute = max_by("minute", struct("requests", -col("minute")))
    midnight = col("run_date").cast("timestamp_ntz")
    return minute_stats.groupBy("run_date").agg(
        F.sum("requests").alias("requests"),
        F.sum("too_soon").alias("too_soon"),
        F.max("requests").alias("peak_per_minute"),
        timestamp_add("minute", peak_minute, midnight).alias("peak_minute"),
    )


def estimate_rolling_coverage(log: DataFrame) -> DataFrame:
    """Estimate the distinct tickers refreshed in the trailing 30 days, per day and endpoint.

    Each day is aggregated into a theta sketch before the shuffle, and the sketches are then merged.
    Unlike with HyperLogLog, the estimate depends only on the set of tickers, not on their order.
    """
    daily_sketches = (
        with_normalized_ticker(log.filter("success_flag"))
        .groupBy(to_date("run_ts").alias("run_date"), "endpoint_name")
        .agg(
            count("*").alias("successes"),
            theta_sketch_agg("ticker", _SKETCH_BITS).alias("tickers"),
        )
    )
    window_30d = _trailing_days_window(30)
    ticker_count = theta_sketch_estimate(
        theta_union_agg("tickers", _SKETCH_BITS).over(window_30d)
    )
    return daily_sketches.select(
        "run_date",
        "endpoint_name",
        F.sum("successes").over(window_30d).alias("successes_30d"),
        ticker_count.alias("tickers_30d"),
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tickers with at least ``min_share`` of a month's requests. Counts are exact."""
    counts = (
        with_normalized_ticker(log)
        .groupBy(truncate_to_period("month", "run_ts").alias("month_start"), "ticker")
        .agg(count("*").alias("requests"))
    )
    # Safe to broadcast: one row per calendar month, regardless of log size.
    monthly_totals = counts.groupBy("month_start").agg(
        F.sum("requests").alias("month_requests")
    )
    return (
        counts.join(broadcast(monthly_totals), "month_start")
        .filter(col("requests") / col("month_requests") >= min_share)
        .select("month_start", "ticker", "month_requests", "requests")
    )


def _trailing_days_window(days: int) -> WindowSpec:
    """Return a trailing window of ``days`` calendar days. Expects one row per endpoint and day."""
    window = Window.partitionBy("endpoint_name").orderBy(unix_date("run_date"))
    return window.rangeBetween(1 - days, 0)
