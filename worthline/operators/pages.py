"""Parse and validate stock index member lists from stored web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    count,
    exists,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    nullifzero,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from worthline.functions.conditions import first_matching_label
from worthline.functions.html import cell_texts, extract_first_table
from worthline.functions.reuse import built_once
from worthline.functions.text import normalize_ticker
from worthline.operators.rows import repartition_small_scan, with_columns_evaluated_once
from worthline.schemas.bronze import INDEX_TICKERS

# Required column headers in a member list.
NAME_HEADER = "Security"
SYMBOL_HEADER = "Symbol"


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per cell of each page's first table, with its position and header.

    Short rows are padded with nulls, and cells beyond the last header are dropped.
    """
    rows = _with_first_table(pages).select(
        "page_id", "headers", posexplode("rows").alias("row_index", "raw_cells")
    )
    labeled_cells = arrays_zip(
        col("headers").alias("header"), cell_texts("raw_cells").alias("cell")
    )
    cells = rows.select(
        "page_id",
        "row_index",
        posexplode(F.slice(labeled_cells, 1, size("headers"))).alias(
            "col_index", "named"
        ),
    )
    return cells.select(
        "page_id",
        (col("row_index") + 1).alias("row_pos"),
        (col("col_index") + 1).alias("col_pos"),
        "named.*",
    )


def member_lists(pages: DataFrame) -> DataFrame:
    """Extract each page's cleaned ``members`` and validate the page for loading.

    ``verdict`` is ``ok`` or the name of the first failed check. Each page stays a single row
    throughout, so no shuffle is needed.
    """
    tables = with_columns_evaluated_once(
        _with_first_table(pages),
        name_at=_header_index(NAME_HEADER),
        symbol_at=_header_index(SYMBOL_HEADER),
    )
    lists = with_columns_evaluated_once(
        tables,
        ticker=transform(_column_texts("symbol_at"), normalize_ticker),
        company_name=_column_texts("name_at"),
    )
    missing_headers = concat_ws(
        ",",
        when(isnull("name_at"), NAME_HEADER),
        when(isnull("symbol_at"), SYMBOL_HEADER),
    )
    row_count = zeroifnull(array_size("ticker"))
    null_count = row_count - array_size(array_compact("ticker"))
    null_tickers = when(isnotnull("symbol_at"), null_count).otherwise(0)
    validation_status = first_matching_label(
        {
            "http_error": ~col("status").eqNullSafe(200),
            "no_table": isnull("ticker"),
            "missing_columns": missing_headers != "",
            "no_rows": row_count == 0,
            "null_ticker": null_tickers > 0,
            "too_long": _any_too_long("ticker") | _any_too_long("company_name"),
        }
    ).otherwise("ok")
    return lists.select(
        "page_id",
        "list_id",
        "fetched_at",
        validation_status.alias("verdict"),
        nullif(missing_headers, lit("")).alias("missing_columns"),
        row_count.cast("bigint").alias("data_rows"),
        null_tickers.cast("bigint").alias("null_tickers"),
        arrays_zip("ticker", "company_name").alias("members"),
    )


def filter_valid_lists(lists: DataFrame) -> DataFrame:
    """Keep the :func:`member_lists` that pass every check."""
    return lists.filter(col("verdict") == "ok")


def get_parseable_lists(pages: DataFrame) -> DataFrame:
    """Return the :func:`member_lists` that have status 200 and both headers, valid or not."""
    return member_lists(pages.filter(col("status") == 200)).filter(
        isnull("missing_columns")
    )


def explode_members(lists: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode :func:`member_lists` into one row per page and member, numbered from 1."""
    page_cols = ("list_id", "page_id", *extra_cols)
    exploded = lists.select(*page_cols, posexplode("members").alias("index", "member"))
    return exploded.select(*page_cols, (col("index") + 1).alias("row_pos"), "member.*")


def find_duplicate_tickers(pages: DataFrame) -> DataFrame:
    """Return every occurrence of a page's duplicate tickers, flagging the one kept on load."""
    ticker_window = Window.partitionBy("page_id", "ticker")
    return (
        explode_members(get_parseable_lists(pages))
        .filter(isnotnull("ticker"))
        .withColumns(
            {
                "occurrences": count("*").over(ticker_window),
                "kept": col("row_pos") == F.min("row_pos").over(ticker_window),
            }
        )
        .filter(col("occurrences") > 1)
        .drop("list_id")
    )


def _with_first_table(pages: DataFrame) -> DataFrame:
    """Add the first table's ``headers`` and raw ``rows``, or nulls if the page has no table."""
    parsed = with_columns_evaluated_once(
        repartition_small_scan(pages), grid=extract_first_table("html")
    ).selectExpr(
        "*", "get(grid, 0) AS headers", "slice(grid, 2, array_size(grid)) AS rows"
    )
    return with_columns_evaluated_once(parsed, headers=cell_texts("headers"))


def _header_index(header: str) -> Column:
    return (nullifzero(array_position("headers", header)) - 1).cast("int")


@built_once
def _column_texts(place: str) -> Column:
    return cell_texts(transform("rows", lambda cells: get(cells, place)))


def _any_too_long(column: str) -> Column:
    return exists(column, lambda text: length(text) > INDEX_TICKERS.limits[column])
