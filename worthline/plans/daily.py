"""The end-to-end daily pipeline, from raw pages and responses to an updated ranking."""

from __future__ import annotations

import logging
from decimal import Decimal
from functools import partial
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from worthline.functions.times import timestamp_literal, utc_now
from worthline.operators.screening import Screen
from worthline.operators.statements import Statements
from worthline.operators.valuation import Assumptions
from worthline.plans.bronze import LOADABLE_TABLES, load_offer
from worthline.plans.gold import build_gold, silver_inputs
from worthline.plans.ledger import SourceBatch
from worthline.plans.silver import build_silver
from worthline.plans.universe import load_universe
from worthline.schemas import gold
from worthline.schemas.bronze import COMPANY_PROFILE, INDEX_TICKERS, RUN_STAGES
from worthline.session import run_concurrently
from worthline.sources.warehouse import Warehouse

# Stages within a step share no tables and run concurrently.
_STEPS = (("universe", "bronze"), ("silver",), ("gold",))

_log = logging.getLogger(__name__)


def run_daily_pipeline(
    warehouse: Warehouse,
    run_id: str,
    pages: DataFrame,
    responses: DataFrame,
    assumptions: Assumptions = Assumptions(),
    screen: Screen = Screen(),
) -> list[str]:
    """Refresh the universe, load the responses, and rebuild silver and gold for that universe.

    Only new pages are parsed, and only new responses are archived and decoded. Completed stages
    are recorded, and a rerun with the same id, input and settings skips them. A failed check
    aborts the run before gold is modified. Returns the stages that were run.
    """
    read_table = warehouse.read
    batch, page_hash = run_concurrently(
        warehouse.spark,
        lambda: SourceBatch.of(responses),
        lambda: _hash_page_ids(pages),
    )
    fingerprint = repr((batch.id_hash, page_hash, assumptions, screen))
    run_id = f"{run_id}-{sha256(fingerprint.encode()).hexdigest()[:16]}"
    stages = {
        "universe": lambda: load_universe(warehouse, pages),
        "bronze": lambda: load_offer(warehouse, batch, LOADABLE_TABLES),
        "silver": lambda: build_silver(
            warehouse,
            read_table(COMPANY_PROFILE),
            Statements.of(read_table),
            read_table(INDEX_TICKERS),
        ),
        "gold": lambda: build_gold(
            warehouse, *silver_inputs(warehouse), assumptions, screen
        ),
    }
    pending_stages = [
        stage
        for stage in stages
        if not warehouse.has_load(RUN_STAGES, f"{run_id}.{stage}")
    ]
    write_lock = Lock()

    def run_stage(stage: str) -> None:
        _log.info("run %s: starting the %s stage", run_id, stage)
        stages[stage]()
        completion_record = warehouse.spark.range(1, numPartitions=1).withColumns(
            {
                "run_id": lit(run_id),
                "stage": lit(stage),
                "finished_at": timestamp_literal(utc_now()),
            }
        )
        with write_lock:
            warehouse.load({RUN_STAGES: completion_record}, f"{run_id}.{stage}")

    for step in _STEPS:
        run_concurrently(
            warehouse.spark,
            *(partial(run_stage, stage) for stage in step if stage in pending_stages),
        )
    return pending_stages


def ranked_companies(warehouse: Warehouse) -> DataFrame:
    """Read the published ranking, with each company's price, value and watchlist flag."""
    prices = warehouse.read(gold.MARGIN_OF_SAFETY).drop("margin_of_safety")
    flags = warehouse.read(gold.DECISIONS).select("ticker", "on_watchlist")
    joined = warehouse.read(gold.RANKING).join(prices, "ticker").join(flags, "ticker")
    metric_columns = (
        "current_price",
        "intrinsic_value",
        "margin_of_safety",
        "quality_score",
    )
    return joined.select(
        "ticker",
        "sector",
        *metric_columns,
        "overall_rank",
        "sector_rank",
        "on_watchlist",
    )


def _hash_page_ids(pages: DataFrame) -> Decimal | None:
    """Compute an order-independent hash of the page ids without reading page content."""
    return pages.agg(F.sum(xxhash64("page_id").cast("decimal(38,0)"))).first()[0]
