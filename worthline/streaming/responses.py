"""Streaming jobs that consume raw provider responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull

from worthline.functions.conditions import count_true
from worthline.operators import snapshot
from worthline.plans.bronze import RATIO_ENDPOINTS, complete_ratios, load_responses
from worthline.schemas import bronze
from worthline.schemas.silver import LIVE_SNAPSHOT
from worthline.sources.provider import (
    BALANCE,
    CASHFLOW,
    ENDPOINT_NAMES,
    INCOME,
    PROFILE,
    RATIOS,
)
from worthline.sources.warehouse import Warehouse
from worthline.streaming.runner import run_available_now

INGESTED_TABLES = (bronze.COMPANY_PROFILE, *bronze.STATEMENT_TABLES)

_LIVE_FIELDS = {
    PROFILE: ("company_name", "current_price", "listed_shares"),
    INCOME: (
        "revenue",
        "net_income",
        "weighted_avg_shares_diluted",
        "weighted_avg_shares_basic",
    ),
    BALANCE: ("total_assets", "total_equity"),
    CASHFLOW: ("free_cash_flow",),
    RATIOS: ("pe_ratio",),
}


def ingest(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append incoming profile and statement responses to bronze, and quarantine unusable ones.

    Each response is loaded only once, no matter how late its duplicates arrive.
    """
    tables = (*INGESTED_TABLES, bronze.UNUSABLE_RESPONSES)
    warehouse.create(*tables)
    run_available_now(
        warehouse,
        "ingest",
        responses,
        lambda batch_df, _: load_responses(warehouse, batch_df, tables),
    )


def keep_snapshot(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert one snapshot row per company as its five endpoints respond, in any order."""

    def build_snapshot(df: DataFrame) -> DataFrame:
        return snapshot.merge_latest_responses(df).withColumns(
            {
                **snapshot.snapshot_columns(_LIVE_FIELDS),
                "endpoints_seen": count_true(map(isnotnull, ENDPOINT_NAMES)),
                "updated_at": greatest(*(f"{name}.run_ts" for name in ENDPOINT_NAMES)),
            }
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.merge(
            LIVE_SNAPSHOT,
            snapshot.get_latest_responses(batch_df, _LIVE_FIELDS),
            build_snapshot,
            batch_label,
        )

    run_available_now(warehouse, "snapshot", responses, process_batch)


def keep_ratios(warehouse: Warehouse, responses: DataFrame) -> None:
    """Load incoming ratios into bronze, and update their return metrics when statements arrive."""
    ratio_inputs_df = responses.filter(
        col("endpoint").isin([e.name for e in RATIO_ENDPOINTS])
    )
    run_available_now(
        warehouse, "ratios", ratio_inputs_df, partial(complete_ratios, warehouse)
    )
