"""Operators for the ticker universe: current members, membership history and changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from worthline.functions.conditions import count_true, first_matching_label
from worthline.functions.text import normalize_ticker
from worthline.operators.ordering import with_row_index
from worthline.operators.pages import explode_members, filter_valid_lists
from worthline.operators.rows import (
    keep_first,
    keep_last,
    union_by_name,
    with_columns_evaluated_once,
)
from worthline.schemas.bronze import DEFAULT_SOURCE

# The ticker table's source value for rows from manually maintained lists.
FILE_SOURCE = "CSV lists"


def with_normalized_ticker(df: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Normalize the ``ticker`` column and drop rows where the result is null.

    With ``keep_blank``, blank tickers are kept as empty strings so they can match stored tickers.
    """
    ticker = normalize_ticker("ticker")
    if keep_blank:
        ticker = coalesce(ticker, when(isnotnull("ticker"), ""))
    return with_columns_evaluated_once(df, ticker=ticker).filter(isnotnull("ticker"))


def get_listed_members(
    member_lists: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Return all rows of each list's latest valid page. Lists overlap, so tickers may be duplicated."""
    valid_pages = filter_valid_lists(member_lists).select(
        "list_id", "fetched_at", "page_id", "members"
    )
    latest_pages = keep_last(valid_pages, ["list_id"], ["fetched_at", "page_id"])
    return explode_members(latest_pages).withColumn("source", lit(source))


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Deduplicate :func:`get_listed_members` by ticker, keeping the first row by page, then position."""
    return keep_first(members, ["ticker"], ["page_id", "row_pos"])


def count_list_members(member_lists: DataFrame) -> DataFrame:
    """Count the rows of each list's latest valid page, or 0 if the list has no valid page."""
    valid_page = when(
        col("verdict") == "ok", struct("fetched_at", "page_id", "data_rows")
    )
    return member_lists.groupBy("list_id").agg(
        zeroifnull(F.max(valid_page)["data_rows"]).alias("row_count")
    )


def build_manual_universe(
    listed_tickers: DataFrame, known_companies: DataFrame
) -> DataFrame:
    """Build a universe from the tickers in CSV lists, looking up names in ``known_companies``."""
    company_names = known_companies.select("ticker", "company_name")
    tickers = (
        listed_tickers.select("ticker").distinct().join(company_names, "ticker", "left")
    )
    return tickers.withColumn("source", lit(FILE_SOURCE))


def init_registry(tickers: DataFrame) -> DataFrame:
    """Initialize a registry, which also tracks former members, from a plain ticker table."""
    return tickers.withColumns(
        {
            "previous_name": col("company_name"),
            "action": lit("kept"),
            "is_member": lit(True),
        }
    )


def update_registry(registry: DataFrame, universe: DataFrame) -> DataFrame:
    """Merge a newly loaded, timestamped universe into the registry.

    ``action`` records a row's latest change: ``added``, ``renamed`` or ``departed``. Unchanged
    rows are left untouched, so the merge is idempotent.
    """
    old = registry.select("ticker", struct(*registry.columns).alias("old"))
    new = universe.select("ticker", struct(*universe.columns).alias("new"))
    was_member = col("old.is_member").eqNullSafe(True)
    is_member = isnotnull("new")
    change_type = first_matching_label(
        {
            "added": is_member & ~was_member,
            "departed": was_member & ~is_member,
            "renamed": is_member & ~equal_null("old.company_name", "new.company_name"),
        }
    )
    use_new_values = change_type.isin("added", "renamed")
    previous_name = when(change_type.isNull(), col("old.previous_name")).when(
        change_type != "added", col("old.company_name")
    )
    return old.join(new, "ticker", "full").select(
        *(
            when(use_new_values, col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
            for name in universe.columns
        ),
        previous_name.alias("previous_name"),
        coalesce(change_type, "old.action").alias("action"),
        is_member.alias("is_member"),
    )


def build_membership_intervals(member_lists: DataFrame) -> DataFrame:
    """Build continuous membership intervals from the valid fetches of each list.

    Uses gaps and islands: fetches are numbered by list, and observations by list and ticker. The
    difference between the two is constant while a ticker stays listed, so it identifies the interval.
    """
    valid_pages = filter_valid_lists(member_lists).select(
        "list_id",
        "fetched_at",
        "page_id",
        array_distinct("members.ticker").alias("tickers"),
    )
    fetch_key = ["list_id", "fetched_at"]
    fetches = with_row_index(
        keep_last(valid_pages, fetch_key, ["page_id"]), fetch_key, "fetch"
    )
    observations = with_row_index(
        fetches.select(*fetch_key, "fetch", explode("tickers").alias("ticker")),
        ["list_id", "ticker", "fetch"],
        "sighting",
    )
    intervals = observations.groupBy(
        "list_id", "ticker", col("fetch") - col("sighting")
    ).agg(
        F.min("fetched_at").alias("member_from"),
        count("*").alias("page_count"),
        (F.max("fetch") + 1).alias("fetch"),
    )
    interval_ends = fetches.select(
        "list_id", "fetch", col("fetched_at").alias("member_to")
    )
    return intervals.join(interval_ends, ["list_id", "fetch"], "left").select(
        "list_id", "ticker", "member_from", "member_to", "page_count"
    )


def find_source_mismatches(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return normalized tickers missing from at least one source, with one flag column per source."""
    source_tickers = union_by_name(
        df.select("ticker", lit(name).alias("source")) for name, df in sources.items()
    )
    flags = (bool_or(col("source") == name).alias(name) for name in sources)
    coverage = with_normalized_ticker(source_tickers).groupBy("ticker").agg(*flags)
    return coverage.filter(count_true(map(col, sources)) < len(sources))
