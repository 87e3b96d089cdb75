"""Load the ticker universe."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from worthline.functions.times import load_stamp, utc_now
from worthline.operators import universe
from worthline.operators.checks import require, require_valid_key, too_long
from worthline.operators.joins import semi_join_keys
from worthline.operators.pages import member_lists
from worthline.schemas.bronze import (
    INDEX_TICKERS,
    PARSED_PAGES,
    REJECTED_FILES,
    REJECTED_PAGES,
    REJECTED_TICKERS,
    TICKER_REGISTER,
)
from worthline.session import checkpoint, checkpoint_with_metrics, run_concurrently
from worthline.sources.ticker_lists import find_invalid_files, read_ticker_folder
from worthline.sources.warehouse import Warehouse

_PAGE_COLUMNS = ["page_id", "list_id", "fetched_at"]
_log = logging.getLogger(__name__)


class UniverseLoadResult(NamedTuple):
    """Row counts for a load of the ticker table."""

    rows_before: int
    rows_after: int
    duplicates_removed: int


def load_universe(
    warehouse: Warehouse, pages: DataFrame, loaded_at: datetime | None = None
) -> UniverseLoadResult:
    """Overwrite the ticker table with the members from each list's latest valid page.

    Invalid pages are quarantined with a reason. The load fails if no page is valid.
    """
    rows_before, (tickers, listing_count) = run_concurrently(
        warehouse.spark,
        warehouse.read(INDEX_TICKERS).count,
        lambda: _extract_listed_tickers(warehouse, pages),
    )
    rows_after = warehouse.replace(
        {INDEX_TICKERS: _prepare_ticker_rows(tickers, loaded_at)}
    )[INDEX_TICKERS]
    result = UniverseLoadResult(rows_before, rows_after, listing_count - rows_after)
    _log.info("%s: %s", INDEX_TICKERS, result)
    return result


def refresh_tickers(
    warehouse: Warehouse, tickers: DataFrame, loaded_at: datetime | None = None
) -> int:
    """Validate ``tickers``, add load metadata, overwrite the ticker table and return its row count.

    Rows that exceed a column length limit are quarantined. The schema and table are created if they
    don't exist. On failure, the existing rows are preserved.
    """
    validated = checkpoint(tickers.withColumn("too_long", too_long(INDEX_TICKERS)))
    table_data = {
        REJECTED_TICKERS: validated.filter(isnotnull("too_long")),
        INDEX_TICKERS: _prepare_ticker_rows(
            validated.filter(isnull("too_long")), loaded_at
        ),
    }
    return warehouse.replace(table_data)[INDEX_TICKERS]


def merge_universe(
    warehouse: Warehouse, pages: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Merge the latest member lists into the ticker register, which is seeded from the ticker table.

    Unlike :func:`load_universe`, this soft-deletes: a ticker no longer listed is marked as departed.
    """
    if warehouse.exists(TICKER_REGISTER):
        register = warehouse.read(TICKER_REGISTER)
    else:
        register = universe.init_registry(warehouse.read(INDEX_TICKERS))
    tickers, _ = _extract_listed_tickers(warehouse, pages)
    merged = universe.update_registry(
        register, _prepare_ticker_rows(tickers, loaded_at)
    )
    warehouse.replace({TICKER_REGISTER: merged})


def scan_ticker_lists(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read the tickers from a folder of CSV lists, and record the files skipped as invalid."""
    warehouse.replace({REJECTED_FILES: find_invalid_files(warehouse.spark, folder)})
    return read_ticker_folder(warehouse.spark, folder, warehouse.read(REJECTED_FILES))


def _extract_listed_tickers(
    warehouse: Warehouse, pages: DataFrame
) -> tuple[DataFrame, int]:
    """Quarantine invalid pages. Return the unique tickers and the count before deduplication."""
    parsed_pages = _parse_pages_incrementally(warehouse, pages)
    _, (members, stats) = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            {REJECTED_PAGES: parsed_pages.filter(col("verdict") != "ok")}
        ),
        lambda: checkpoint_with_metrics(
            universe.get_listed_members(parsed_pages), listings=F.count("*")
        ),
    )
    return universe.deduplicate_members(members), stats["listings"]


def _parse_pages_incrementally(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Return each page's validation status and members, parsing only pages not parsed before."""
    page_keys = pages.select(*_PAGE_COLUMNS)
    new_keys, stats = checkpoint_with_metrics(
        page_keys.join(warehouse.read(PARSED_PAGES), _PAGE_COLUMNS, "left_anti"),
        count=F.count("*"),
        first=F.min("page_id"),
    )
    if count := stats["count"]:
        unparsed = semi_join_keys(
            pages.filter(col("page_id") >= stats["first"]), new_keys, count
        )
        warehouse.load({PARSED_PAGES: member_lists(unparsed)})
    return warehouse.read(PARSED_PAGES).join(page_keys, _PAGE_COLUMNS, "left_semi")


def _prepare_ticker_rows(tickers: DataFrame, loaded_at: datetime | None) -> DataFrame:
    row_count = require_valid_key("the new universe", tickers, INDEX_TICKERS.key)
    require(row_count > 0, "the new universe is empty")
    return tickers.withColumns(load_stamp(loaded_at or utc_now())).select(
        *INDEX_TICKERS.columns
    )
