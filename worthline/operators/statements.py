"""Clean the income, balance sheet and cash flow statements and merge them into one history."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)

from worthline.functions.conditions import first_matching_label
from worthline.functions.text import clean_code, normalize_ticker, parse_year
from worthline.operators.rows import union_by_name, with_columns_evaluated_once
from worthline.operators.versions import VERSION_ORDER, version
from worthline.schemas.bronze import STATEMENT_TABLES
from worthline.schemas.silver import PERIOD_KEY
from worthline.schemas.table import Table

FULL_YEAR = "FY"
QUARTERS = ("Q1", "Q2", "Q3", "Q4")

# Key column -> (cleaning function, reject reason if the cleaned value is null).
_KEY_RULES = {
    "ticker": (normalize_ticker, "no_ticker"),
    "fiscal_year": (parse_year, "no_year"),
    "period": (clean_code, "no_period"),
}


class Statements(NamedTuple):
    """The three statement DataFrames, named after their bronze tables."""

    income_statement: DataFrame
    balance_sheet: DataFrame
    cashflow: DataFrame

    @classmethod
    def of(cls, read: Callable[[Table], DataFrame]) -> Statements:
        """Load the bronze tables using a dataset's or warehouse's ``read`` method."""
        return cls(*map(read, STATEMENT_TABLES))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Statements:
        """Apply ``transform`` to each DataFrame."""
        return Statements(*map(transform, self))

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over (table name, DataFrame) pairs."""
        return zip(self._fields, self)


def clean_statement(rows: DataFrame) -> DataFrame:
    """Clean and cast the rows of a bronze statement table, and add ``reject_reason``."""
    cleaned = with_columns_evaluated_once(
        rows, **{name: clean(name) for name, (clean, _) in _KEY_RULES.items()}
    )
    reason = first_matching_label(
        {label: isnull(name) for name, (_, label) in _KEY_RULES.items()}
    )
    return cleaned.withColumns(
        {"reported_currency": clean_code("reported_currency"), "reject_reason": reason}
    )


def accepted(rows: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a ticker, a fiscal year and a period."""
    return clean_statement(rows).filter(isnull("reject_reason")).drop("reject_reason")


def accepted_years(rows: DataFrame) -> DataFrame:
    """Return the :func:`accepted` rows that cover a full year."""
    return filter_full_years(accepted(rows))


def filter_full_years(rows: DataFrame) -> DataFrame:
    """Filter cleaned rows to full-year periods."""
    return rows.filter(col("period") == FULL_YEAR)


def get_rejected_rows(table_name: str, rows: DataFrame) -> DataFrame:
    """Return the bronze rows with a missing or invalid key, with their raw values as JSON."""
    rules = {name: rule for name, rule in _KEY_RULES.items() if name in rows.columns}
    reason = first_matching_label(
        {label: clean(name).isNull() for name, (clean, label) in rules.items()}
    )
    raw_values = struct(*(name for name in rows.columns if name not in VERSION_ORDER))
    validated = with_columns_evaluated_once(rows, reject_reason=reason)
    return validated.filter(isnotnull("reject_reason")).select(
        lit(table_name).alias("table_name"),
        "reject_reason",
        to_json(raw_values).alias("raw_values"),
        *VERSION_ORDER,
    )


def restore_rejected(table: Table, rejects: DataFrame) -> DataFrame:
    """Convert a table's :func:`get_rejected_rows` output back to bronze rows for reprocessing."""
    restored = rejects.filter(col("table_name") == table.name).withColumn(
        "raw", from_json("raw_values", table.schema)
    )
    return restored.select(
        *(n if n in VERSION_ORDER else f"raw.{n}" for n in table.columns)
    )


def align_statements(
    statements: dict[str, DataFrame],
    keys: Sequence[str],
    required_cols: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per key, with each table's latest version as a struct, or null if missing.

    A single aggregation over the union avoids outer joins and a separate shuffle per table.
    """
    versions = union_by_name(
        df.select(*keys, version(df, keys, required_cols).alias(name))
        for name, df in statements.items()
    )
    return versions.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in statements)
    )


def merge_statements(statements: Statements) -> DataFrame:
    """Merge the latest versions of :func:`accepted` rows into one row per company and period."""
    return flatten(align_statements(statements._asdict(), PERIOD_KEY))


def flatten(aligned: DataFrame) -> DataFrame:
    """Flatten the three statement structs from :func:`align_statements` into top-level columns.

    Net income comes from the income statement. The cash flow statement takes precedence for date
    and currency, because valuations discount its cash flows.
    """
    columns = {name: name for name in aligned.columns if name not in Statements._fields}
    for name in ("statement_date", "reported_currency"):
        sources = f"cashflow.{name}, income_statement.{name}, balance_sheet.{name}"
        columns[name] = f"coalesce({sources}) AS {name}"
    for table_name in Statements._fields:
        for name in aligned.schema[table_name].dataType.names:
            columns.setdefault(name, f"{table_name}.{name}")
    return aligned.selectExpr(*columns.values()).drop(*VERSION_ORDER)


def build_period_history(bronze: Statements) -> DataFrame:
    """Clean and merge the annual and quarterly bronze statements."""
    return merge_statements(bronze.map(accepted))


def build_yearly_history(bronze: Statements) -> DataFrame:
    """Clean and merge the annual bronze statements."""
    return merge_statements(bronze.map(accepted_years))


def with_company_profile(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich the history with each company's current name and sector."""
    profile_cols = ("company_name", "sector")
    value_cols = (name for name in history.columns if name not in PERIOD_KEY)
    enriched = history.join(profiles.select("ticker", *profile_cols), "ticker", "left")
    return enriched.select(*PERIOD_KEY, *profile_cols, *value_cols)


def quarter_number() -> Column:
    """Return a quarter index for cleaned rows that is consecutive across fiscal years."""
    quarter_of_year = array_position(lit(list(QUARTERS)), col("period"))
    return col("fiscal_year") * len(QUARTERS) + quarter_of_year
