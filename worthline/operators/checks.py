"""Data quality checks. Reports are DataFrames; the ``require`` functions raise on failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from worthline.functions.bits import bit_mask, word_index
from worthline.functions.conditions import any_null, first_matching_label
from worthline.operators.rows import union_by_name
from worthline.schemas.table import Table


class CheckFailed(ValueError):
    """Raised when a data quality check fails, stopping the job before it publishes the data."""


def require(condition: bool, message: str) -> None:
    """Raise :class:`CheckFailed` with ``message`` unless ``condition`` is true."""
    if not condition:
        raise CheckFailed(message)


def require_count(subject: object, expected: int, actual: int) -> None:
    """Raise :class:`CheckFailed` if the row count differs from the expected count."""
    require(
        expected == actual, f"{subject}: expected {expected} rows but found {actual}"
    )


def too_long(table: Table) -> Column:
    """Return the name of the first column that exceeds its length limit, or null if none does."""
    return first_matching_label(
        {name: length(name) > limit for name, limit in table.limits.items()}
    )


def count_table_rows(
    read_table: Callable[[Table], DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Count the rows of each table."""
    return union_by_name(
        read_table(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )


def key_report(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row report of total rows, rows with a null key column and duplicate keys."""
    key_counts = df.groupBy(*key).agg(count("*").alias("_copies"))
    return key_counts.agg(
        zeroifnull(F.sum("_copies")).alias("row_count"),
        zeroifnull(F.sum(when(any_null(key), col("_copies")))).alias("null_keys"),
        count_if(col("_copies") > 1).alias("repeated_keys"),
    )


def require_valid_key(subject: object, df: DataFrame, key: Sequence[str]) -> int:
    """Raise :class:`CheckFailed` unless the key is non-null and unique. Return the row count."""
    if [dtype for _, dtype in df.select(*key).dtypes] == ["bigint"]:
        row_count, distinct_count = _count_ids(df, col(key[0]))
        if row_count == distinct_count:
            return row_count
    report = key_report(df, key).first()
    columns = ", ".join(key)
    require(
        report.null_keys == 0,
        f"{subject}: {report.null_keys} rows have a null in ({columns})",
    )
    require(
        report.repeated_keys == 0,
        f"{subject}: {report.repeated_keys} keys ({columns}) repeat",
    )
    return report.row_count


def build_column_report(table: Table, df: DataFrame) -> DataFrame:
    """Report each column's position, required flag, row count and null count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(name in table.required).alias("required"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    summary = df.agg(array(*column_stats).alias("columns"))
    return summary.select(lit(table.name).alias("table_name"), inline("columns"))


def build_duplicate_report(
    df: DataFrame, key: Sequence[str], ignoring: Sequence[str] = ()
) -> DataFrame:
    """Return a one-row report of what deduplicating by ``key`` would remove. Nulls compare equal.

    A key conflicts if its rows differ in a column that is not in ``ignoring``.
    """
    values = struct(*(name for name in df.columns if name not in (*key, *ignoring)))
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_stats = distinct_rows.groupBy(*key).agg(
        F.sum("_copies").alias("_copies"),
        count("*").alias("_versions"),
        (F.min(values) != F.max(values)).alias("_conflicts"),
    )
    row_count = zeroifnull(F.sum("_copies"))
    return key_stats.agg(
        row_count.alias("rows_before"),
        zeroifnull(F.sum("_versions")).alias("distinct_rows"),
        count("*").alias("rows_after"),
        (row_count - count("*")).alias("removed"),
        count_if("_conflicts").alias("conflicting_keys"),
    )


def _count_ids(df: DataFrame, ids: Column) -> tuple[int, int]:
    """Return the row count and the exact distinct id count.

    Adjacent ids are packed into one bitmap word to reduce the shuffle.
    """
    word_stats = df.groupBy(word_index(ids)).agg(
        count("*").alias("rows"), bit_count(bit_or(bit_mask(ids))).alias("ids")
    )
    return tuple(
        word_stats.agg(zeroifnull(F.sum("rows")), zeroifnull(F.sum("ids"))).first()
    )
