"""The insert-only registry of every ticker seen on a page or in a manually maintained list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, isnotnull, isnull, lit

from worthline.functions.conditions import first_matching_label
from worthline.functions.times import load_stamp, utc_now
from worthline.operators.checks import too_long
from worthline.operators.pages import explode_members, get_parseable_lists
from worthline.operators.rows import keep_last, union_by_name
from worthline.schemas.bronze import INDEX_TICKERS, QUARANTINED_OFFERS, TICKER_REGISTRY
from worthline.session import materialize_to_scratch
from worthline.sources.ticker_lists import read_ticker_texts
from worthline.sources.warehouse import RowCounts, Warehouse


def load_registry(
    warehouse: Warehouse,
    pages: DataFrame,
    files: DataFrame,
    loaded_at: datetime | None = None,
) -> RowCounts:
    """Insert the highest-priority candidate for each new ticker, and quarantine invalid candidates.

    The registry is seeded from the ticker table, and existing rows are never updated. Newer pages
    take priority over older ones, and all pages over files. Unlike a universe load, validation is
    per row, so one invalid row doesn't reject the whole page.
    """
    if warehouse.exists(TICKER_REGISTRY):
        existing = warehouse.read(TICKER_REGISTRY)
    else:
        existing = warehouse.read(INDEX_TICKERS).withColumn("verdict", lit("kept"))

    candidates = materialize_to_scratch(_validate_candidates(pages, files))
    position_priority = bitwise_not(coalesce("row_pos", "file_id"))
    accepted = candidates.filter(isnull("reason")).withColumn(
        "earliness", position_priority
    )
    inserted = (
        keep_last(accepted, ["ticker"], ["fetched_at", "page_id", "earliness"])
        .join(existing, "ticker", "left_anti")
        .withColumns({**load_stamp(loaded_at or utc_now()), "verdict": lit("inserted")})
    )
    rejected = candidates.filter(isnotnull("reason")).select(
        *QUARANTINED_OFFERS.columns
    )
    return warehouse.replace(
        {
            QUARANTINED_OFFERS: warehouse.read(QUARANTINED_OFFERS)
            .union(rejected)
            .distinct(),
            TICKER_REGISTRY: union_by_name([existing, inserted]),
        }
    )


def _validate_candidates(pages: DataFrame, files: DataFrame) -> DataFrame:
    file_names = files.select("file_id", col("file_name").alias("source"))
    file_tickers = (
        read_ticker_texts(files).drop("line_count").join(file_names, "file_id")
    )
    candidates = union_by_name(
        [explode_members(get_parseable_lists(pages), "fetched_at"), file_tickers]
    )
    reason = first_matching_label(
        {
            "null_ticker": isnull("ticker"),
            "too_long": too_long(TICKER_REGISTRY).isNotNull(),
        }
    )
    return candidates.fillna(dict(TICKER_REGISTRY.defaults)).withColumn(
        "reason", reason
    )
