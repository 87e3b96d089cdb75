"""Streaming jobs that consume bronze statement and profile rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from worthline.functions.finance import margin_of_safety
from worthline.operators.joins import skew_safe_left_join
from worthline.operators.screening import Screen
from worthline.operators.statements import accepted, get_rejected_rows
from worthline.operators.universe import with_normalized_ticker
from worthline.operators.versions import select_latest_version
from worthline.schemas.bronze import CASHFLOW
from worthline.schemas.gold import ALERT_VALUES, PRICE_ALERTS
from worthline.schemas.silver import CASHFLOW_CURRENT, PERIOD_KEY, REJECTED_UPSERTS
from worthline.sources.warehouse import Warehouse
from worthline.streaming.runner import run_available_now


def keep_cashflow_current(warehouse: Warehouse, cashflow: DataFrame) -> None:
    """Upsert incoming cash-flow rows into silver. An older version never replaces a newer one."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return select_latest_version(df, PERIOD_KEY)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.load(
            {REJECTED_UPSERTS: get_rejected_rows(CASHFLOW.name, batch_df)}, batch_label
        )
        warehouse.merge(CASHFLOW_CURRENT, accepted(batch_df), deduplicate, batch_label)

    run_available_now(warehouse, "cashflow", cashflow, process_batch)


def set_alert_values(warehouse: Warehouse, valuations_df: DataFrame) -> None:
    """Overwrite the intrinsic values that :func:`raise_price_alerts` compares prices against."""
    warehouse.replace({ALERT_VALUES: valuations_df.filter(col("intrinsic_value") > 0)})


def raise_price_alerts(
    warehouse: Warehouse, profiles: DataFrame, screen: Screen = Screen()
) -> None:
    """Upsert one alert per company and day on which a price met the screen's margin of safety."""
    alert_values_df = warehouse.read(ALERT_VALUES)
    value_count = alert_values_df.count()

    def aggregate_alerts(df: DataFrame) -> DataFrame:
        return df.groupBy("ticker", "alert_date").agg(
            F.min("lowest_price").alias("lowest_price"),
            min_by("margin_of_safety", "lowest_price").alias("margin_of_safety"),
            F.min("first_load_ts").alias("first_load_ts"),
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        margin = margin_of_safety(col("intrinsic_value"), col("lowest_price"))
        joined_df = skew_safe_left_join(
            batch_df, alert_values_df, ["ticker"], value_count
        )
        undervalued_df = joined_df.withColumn("margin_of_safety", margin).filter(
            screen.is_undervalued()
        )
        warehouse.merge(
            PRICE_ALERTS,
            aggregate_alerts(undervalued_df),
            aggregate_alerts,
            batch_label,
        )

    prices_df = with_normalized_ticker(
        profiles.filter(col("current_price") > 0)
    ).select(
        "ticker",
        col("fmp_fetch_date").alias("alert_date"),
        col("current_price").alias("lowest_price"),
        col("load_ts").alias("first_load_ts"),
    )
    run_available_now(warehouse, "alerts", prices_df, process_batch)
