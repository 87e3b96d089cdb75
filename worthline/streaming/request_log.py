"""Streaming aggregations over the request log, deduplicated so redelivered rows count once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, to_date, when, window

from worthline.functions.conditions import count_true
from worthline.operators.universe import with_normalized_ticker
from worthline.schemas import silver
from worthline.schemas.table import Table
from worthline.session import checkpoint, checkpoint_with_metrics
from worthline.sources.provider import ENDPOINT_NAMES
from worthline.sources.warehouse import Warehouse
from worthline.streaming.runner import run_available_now


def track_pulls(warehouse: Warehouse, log: DataFrame) -> None:
    """Track, per company and day, how many endpoints succeeded and when all five completed."""
    first_success_cols = [f"{name}_at" for name in ENDPOINT_NAMES]

    def aggregate_progress(df: DataFrame) -> DataFrame:
        endpoints_done = count_true(map(isnotnull, first_success_cols))
        completed_at = when(
            endpoints_done == len(first_success_cols), greatest(*first_success_cols)
        )
        return (
            df.groupBy("ticker", "run_date")
            .agg(
                F.sum("requests").alias("requests"),
                *(F.min(c).alias(c) for c in first_success_cols),
            )
            .withColumns(
                {"endpoints_done": endpoints_done, "completed_at": completed_at}
            )
        )

    def update_counts(entries_df: DataFrame, batch_label: str) -> None:
        successful_endpoint = when(col("success_flag"), col("endpoint_name"))
        requests_df = with_normalized_ticker(entries_df).select(
            "ticker",
            to_date("run_ts").alias("run_date"),
            lit(1).alias("requests"),
            *(
                when(successful_endpoint == n, col("run_ts")).alias(f"{n}_at")
                for n in ENDPOINT_NAMES
            ),
        )
        warehouse.merge(
            silver.PULL_PROGRESS,
            aggregate_progress(requests_df),
            aggregate_progress,
            batch_label,
        )

    endpoint_log_df = log.filter(col("endpoint_name").isin(ENDPOINT_NAMES))
    _count_deduplicated(
        warehouse, "pulls", endpoint_log_df, silver.COUNTED_IN_PROGRESS, update_counts
    )


def watch_failures(
    warehouse: Warehouse, log: DataFrame, min_failures: int = 3, min_rate: float = 0.5
) -> None:
    """Count failures per endpoint in one-hour windows sliding by 30 minutes, and flag outages."""

    def aggregate_failures(df: DataFrame) -> DataFrame:
        failure_rate = col("failures") / col("requests")
        is_outage = (col("failures") >= min_failures) & (failure_rate >= min_rate)
        return (
            df.groupBy("window_start", "endpoint_name")
            .agg(
                F.sum("requests").alias("requests"), F.sum("failures").alias("failures")
            )
            .withColumns({"failure_rate": failure_rate, "outage": is_outage})
        )

    def update_counts(entries_df: DataFrame, batch_label: str) -> None:
        requests_df = entries_df.select(
            window("run_ts", "1 hour", "30 minutes")["start"].alias("window_start"),
            "endpoint_name",
            lit(1).alias("requests"),
            (~col("success_flag")).cast("int").alias("failures"),
        )
        warehouse.merge(
            silver.FAILURE_WINDOWS,
            aggregate_failures(requests_df),
            aggregate_failures,
            batch_label,
        )

    _count_deduplicated(
        warehouse, "failures", log, silver.COUNTED_IN_WINDOWS, update_counts
    )


def _count_deduplicated(
    warehouse: Warehouse,
    stream_name: str,
    log: DataFrame,
    seen_ids_table: Table,
    update_counts: Callable[[DataFrame, str], None],
) -> None:
    """Call ``update_counts`` on rows not in ``seen_ids_table``, and only then record their IDs."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        deduplicated_df, id_range = checkpoint_with_metrics(
            batch_df.dropDuplicates(["log_id"]),
            low=F.min("log_id"),
            high=F.max("log_id"),
        )
        seen_df = warehouse.read(seen_ids_table).filter(
            col("log_id").between(id_range["low"], id_range["high"])
        )
        new_df = checkpoint(deduplicated_df.join(seen_df, "log_id", "left_anti"))
        update_counts(new_df, batch_label)
        warehouse.load({seen_ids_table: new_df}, batch_label)

    projected_df = log.select(
        "log_id", "run_ts", "ticker", "endpoint_name", "success_flag"
    )
    run_available_now(warehouse, stream_name, projected_df, process_batch)
