"""Maintenance of the append-only bronze tables: completeness, duplicates, freshness and compaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    to_date,
)

from worthline.functions.conditions import first_matching_label
from worthline.operators.checks import build_duplicate_report
from worthline.operators.rows import union_by_name
from worthline.operators.universe import with_normalized_ticker
from worthline.schemas.table import Table
from worthline.sources.provider import ENDPOINT_NAMES, ENDPOINTS

DataTables = Mapping[Table, DataFrame]

_IMPLIED_KEY = ("ticker", "fiscal_year", "period", "fmp_fetch_date")
_OBSERVATION_COLUMNS = ("first_fetch_date", "last_fetch_date", "copies")


def find_unmatched_loads(run_log: DataFrame, tables: DataTables) -> DataFrame:
    """Find logged successes without stored rows, and stored rows without a logged success."""
    logged = run_log.filter(
        col("success_flag") & col("endpoint_name").isin(ENDPOINT_NAMES)
    ).select(
        "ticker",
        col("endpoint_name").alias("endpoint"),
        to_date("run_ts").alias("fetch_date"),
        lit(True).alias("is_logged"),
    )
    stored = (
        tables[endpoint.table].select(
            "ticker",
            lit(endpoint.name).alias("endpoint"),
            col("fmp_fetch_date").alias("fetch_date"),
            lit(False).alias("is_logged"),
        )
        for endpoint in ENDPOINTS
    )
    counts = (
        with_normalized_ticker(union_by_name([logged, *stored]))
        .groupBy("ticker", "endpoint", "fetch_date")
        .agg(
            count_if("is_logged").alias("logged_successes"),
            count_if(~col("is_logged")).alias("stored_rows"),
        )
    )
    mismatch_type = first_matching_label(
        {
            "not_stored": col("stored_rows") == 0,
            "not_logged": col("logged_successes") == 0,
        }
    )
    return counts.withColumn("problem", mismatch_type).filter(isnotnull("problem"))


def compute_duplicate_metrics(tables: DataTables) -> DataFrame:
    """Compute duplicate metrics on each table's implied key: ticker, period (if any) and fetch date."""

    def build_table_report(table: Table, df: DataFrame) -> DataFrame:
        key_columns = [name for name in _IMPLIED_KEY if name in df.columns]
        report = build_duplicate_report(df, key_columns, ignoring=["load_ts"])
        return report.select(lit(table.name).alias("table_name"), "*")

    return union_by_name(build_table_report(table, df) for table, df in tables.items())


def compute_freshness(
    tickers: DataFrame, tables: DataTables, stale_after_days: int = 7
) -> DataFrame:
    """Compute how far each ticker's latest fetch in each table lags the latest fetch overall."""
    fetches = union_by_name(
        df.select("ticker", lit(table.name).alias("table_name"), "fmp_fetch_date")
        for table, df in tables.items()
    )
    latest_fetches = (
        with_normalized_ticker(fetches, keep_blank=True)
        .groupBy("ticker", "table_name")
        .agg(F.max("fmp_fetch_date").alias("last_fetch_date"))
    )
    table_names = lit([table.name for table in tables])
    max_fetch_date = fetches.select(F.max("fmp_fetch_date")).scalar()
    age = col("age_days")
    freshness_issue = first_matching_label(
        {"missing": age.isNull(), "stale": age > stale_after_days}
    )
    return (
        tickers.select("ticker", explode(table_names).alias("table_name"))
        .join(latest_fetches, ["ticker", "table_name"], "left")
        .withColumn("age_days", datediff(max_fetch_date, "last_fetch_date"))
        .withColumn("freshness", freshness_issue.otherwise("fresh"))
    )


def to_observations(df: DataFrame) -> DataFrame:
    """Convert bronze data rows to the schema that :func:`merge_observations` expects."""
    fetch_date = col("fmp_fetch_date")
    observation_columns = dict(
        zip(_OBSERVATION_COLUMNS, (fetch_date, fetch_date, lit(1).cast("bigint")))
    )
    return df.withColumns(observation_columns).drop("fmp_fetch_date", "load_ts")


def merge_observations(observations: DataFrame) -> DataFrame:
    """Merge rows with identical values into one. The output can be merged again with newer rows."""
    return observations.groupBy(
        *(name for name in observations.columns if name not in _OBSERVATION_COLUMNS)
    ).agg(
        F.min("first_fetch_date").alias("first_fetch_date"),
        F.max("last_fetch_date").alias("last_fetch_date"),
        F.sum("copies").alias("copies"),
    )
