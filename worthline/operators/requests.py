"""Plan the API requests for an ingestion run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    explode,
    floor,
    inline,
    lit,
    regexp_replace,
    struct,
    to_date,
    url_encode,
    when,
    zeroifnull,
)

from worthline.operators.ordering import with_row_index
from worthline.operators.rows import union_by_name
from worthline.operators.statements import Statements, accepted_years
from worthline.operators.universe import with_normalized_ticker
from worthline.sources.provider import BASE_URL, ENDPOINT_NAMES, ENDPOINTS

REQUEST_KEY = ["ticker", "endpoint"]
TICKERS_PER_BATCH = 20
STATEMENT_ENDPOINTS = {e.table.name: e.name for e in ENDPOINTS if e.per_period}


def plan_requests(
    tickers: DataFrame,
    base_url: str = BASE_URL,
    periods: int = 1,
    batch_size: int = TICKERS_PER_BATCH,
) -> DataFrame:
    """Plan one request per ticker and endpoint, batching tickers in code point order.

    Statement requests fetch the latest ``periods``; three-year growth needs at least four.
    ``request_no`` is zero-based. URLs omit the API key, which the transport adds.
    """
    symbol = url_encode("ticker")
    requests = []
    for index, endpoint in enumerate(ENDPOINTS):
        url_prefix = f"{base_url}{endpoint.path}?symbol="
        limit_param = f"&limit={periods}" if endpoint.per_period else ""
        requests.append(
            struct(
                lit(endpoint.name).alias("endpoint"),
                concat(lit(url_prefix), symbol, lit(limit_param)).alias("url"),
                (col("place") * len(ENDPOINTS) + index).alias("request_no"),
            )
        )
    return with_row_index(tickers.select("ticker"), ["ticker"], "place").select(
        "ticker",
        inline(array(*requests)),
        floor(col("place") / batch_size).alias("batch_id"),
    )


def with_periods(plan: DataFrame, periods: DataFrame, how: str = "left") -> DataFrame:
    """Override each URL's ``limit`` with the ``periods`` value for its ticker and endpoint."""
    updated_url = regexp_replace(
        "url", r"(?<=&limit=)\d+$", col("periods").cast("string")
    )
    joined = plan.join(periods, ["ticker", "endpoint"], how)
    return joined.withColumn("url", coalesce(updated_url, "url")).select(*plan.columns)


def count_backfill_periods(
    stored: Statements, as_of_date: date, years: int
) -> DataFrame:
    """Count the ``periods`` needed to backfill to the oldest missing year in the last ``years``.

    Returns one row per ticker and endpoint with a stored year in that range. The minimum is 1.
    """
    target_years = list(range(as_of_date.year - years, as_of_date.year))
    stored_years = union_by_name(
        accepted_years(df).select(
            "ticker", "fiscal_year", lit(endpoint).alias("endpoint")
        )
        for df, endpoint in zip(stored, STATEMENT_ENDPOINTS.values())
    ).filter(col("fiscal_year").isin(target_years))
    oldest_missing = array_min(
        array_except(lit(target_years), collect_set("fiscal_year"))
    )
    periods = as_of_date.year + 1 - coalesce(oldest_missing, lit(as_of_date.year))
    return stored_years.groupBy("ticker", "endpoint").agg(periods.alias("periods"))


def summarise_batches(plan: DataFrame, pause_seconds: float) -> DataFrame:
    """Summarise each batch's ticker range, request count and estimated duration."""
    return plan.groupBy("batch_id").agg(
        F.min("ticker").alias("first_ticker"),
        F.max("ticker").alias("last_ticker"),
        count("*").alias("requests"),
        (count("*") * float(pause_seconds)).alias("seconds"),
    )


def find_pending_requests(
    tickers: DataFrame, log: DataFrame, since: date | None = None
) -> DataFrame:
    """Return requests with no logged success on or after ``since`` (default: the latest log date).

    ``attempts`` is counted from that date, and ``last_success_ts`` is the last success before it.
    """
    run_date = to_date("run_ts")
    succeeded = col("success_flag")
    cutoff_date = lit(since) if since else log.select(to_date(F.max("run_ts"))).scalar()
    endpoint_log = log.filter(col("endpoint_name").isin(ENDPOINT_NAMES)).select(
        "ticker",
        col("endpoint_name").alias("endpoint"),
        "run_ts",
        "success_flag",
        datediff(cutoff_date, run_date).alias("age"),
    )
    is_since_cutoff = col("age") <= 0
    history = (
        with_normalized_ticker(endpoint_log, keep_blank=True)
        .groupBy("ticker", "endpoint")
        .agg(
            bool_or(is_since_cutoff & succeeded).alias("done"),
            count_if(is_since_cutoff).alias("attempts"),
            F.max(when((col("age") > 0) & succeeded, col("run_ts"))).alias(
                "last_success_ts"
            ),
        )
    )
    expected_requests = tickers.select(
        "ticker", explode(lit(ENDPOINT_NAMES)).alias("endpoint")
    )
    return (
        expected_requests.join(history, ["ticker", "endpoint"], "left")
        .filter(~col("done").eqNullSafe(True))
        .select(
            "ticker",
            "endpoint",
            zeroifnull("attempts").alias("attempts"),
            "last_success_ts",
        )
    )
