"""Queries over member-list pages, ticker lists and the ticker universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthline.operators import pages, universe
from worthline.plans.export import publish_tickers
from worthline.plans.registry import load_registry
from worthline.plans.setup import migrate_history
from worthline.plans.universe import load_universe, merge_universe
from worthline.schemas.bronze import (
    COMPANY_PROFILE,
    CONSTITUENT_PAGES,
    INDEX_TICKERS,
    QUARANTINED_OFFERS,
    TICKER_FILES,
    TICKER_REGISTER,
    TICKER_REGISTRY,
)
from worthline.sources.dataset import open_tables
from worthline.sources.jdbc_export import JdbcTable, embedded_database, read_tickers
from worthline.sources.ticker_lists import read_ticker_texts
from worthline.sources.warehouse import Warehouse

JDBC_URL_SETTING = "spark.worthline.jdbc.url"


def ticker_universe_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticker table after a full refresh from the latest valid pages."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    migrate_history(warehouse, data.read, [INDEX_TICKERS])
    load_universe(warehouse, data.read(CONSTITUENT_PAGES))
    return warehouse.read(INDEX_TICKERS).select("ticker", "company_name", "source")


def universe_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return all existing and new tickers, marked as added, departed, renamed or kept."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    migrate_history(warehouse, data.read, [INDEX_TICKERS])
    merge_universe(warehouse, data.read(CONSTITUENT_PAGES))
    return warehouse.read(TICKER_REGISTER).select(
        "ticker", "company_name", "previous_name", "action", "is_member"
    )


def ticker_registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ticker ever listed by any source, plus the quarantined candidate rows."""
    data = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    migrate_history(warehouse, data.read, [INDEX_TICKERS])
    load_registry(warehouse, data.read(CONSTITUENT_PAGES), data.read(TICKER_FILES))
    columns = ("ticker", "company_name", "source")
    registered = warehouse.read(TICKER_REGISTRY).select(*columns, "verdict")
    return registered.union(
        warehouse.read(QUARANTINED_OFFERS).select(*columns, "reason")
    )


def html_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of each page's first HTML table with their column headers."""
    return pages.extract_table_cells(open_tables(spark, folder).read(CONSTITUENT_PAGES))


def check_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page passes validation and, if not, which check failed."""
    return pages.member_lists(
        open_tables(spark, folder).read(CONSTITUENT_PAGES)
    ).select("page_id", "verdict", "missing_columns", "data_rows", "null_tickers")


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return all occurrences of tickers that are duplicated within a page."""
    return pages.find_duplicate_tickers(
        open_tables(spark, folder).read(CONSTITUENT_PAGES)
    )


def membership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return membership intervals for rebuilding past universes without survivorship bias."""
    member_lists = pages.member_lists(
        open_tables(spark, folder).read(CONSTITUENT_PAGES)
    )
    return universe.build_membership_intervals(member_lists)


def ticker_source_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return ticker mismatches between the CSV lists, the stored universe and the profiles."""
    data = open_tables(spark, folder)
    return universe.find_source_mismatches(
        {
            "in_files": read_ticker_texts(data.read(TICKER_FILES)),
            "in_universe": data.read(INDEX_TICKERS),
            "in_profiles": data.read(COMPANY_PROFILE),
        }
    )


def jdbc_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ticker table to a SQL database over JDBC and read it back.

    Set ``spark.worthline.jdbc.url`` to choose the database. The default is an in-memory Derby
    database, which is only reachable in local mode.
    """
    target = JdbcTable(
        spark.conf.get(JDBC_URL_SETTING, None) or embedded_database(spark)
    )
    tickers = open_tables(spark, folder).read(INDEX_TICKERS)
    publish_tickers(Warehouse.scratch(spark), tickers, target)
    return read_tickers(spark, target)
