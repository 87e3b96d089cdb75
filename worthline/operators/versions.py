"""Select the latest version among repeated fetches of the same record.

Versions are ordered by fetch date, then load timestamp, then the remaining values in column order.
The greatest row is kept whole, nulls included, and a late-loaded fetch never overrides a newer one.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from worthline.operators.rows import keep_last

VERSION_ORDER = ("fmp_fetch_date", "load_ts")


def select_latest_version(
    df: DataFrame, key: Sequence[str], required_columns: Collection[str] | None = None
) -> DataFrame:
    """Return the latest version for each key.

    If ``required_columns`` is given, value columns after the last required one are pruned: they
    could only break ties between rows that already match on every required column.
    """
    selected_columns = {
        *key,
        *VERSION_ORDER,
        *_get_ordering_columns(df, key, required_columns),
    }
    order_by = [name for name in VERSION_ORDER if name not in key]
    return keep_last(
        df.select(*(name for name in df.columns if name in selected_columns)),
        key,
        order_by,
    )


def version(
    df: DataFrame, key: Sequence[str], required_columns: Collection[str] | None = None
) -> Column:
    """Build a sortable struct whose maximum per key is the latest version."""
    return struct(*VERSION_ORDER, *_get_ordering_columns(df, key, required_columns))


def _get_ordering_columns(
    df: DataFrame, key: Sequence[str], required_columns: Collection[str] | None
) -> list[str]:
    value_columns = [name for name in df.columns if name not in (*key, *VERSION_ORDER)]
    while (
        required_columns is not None
        and value_columns
        and value_columns[-1] not in required_columns
    ):
        value_columns.pop()
    return value_columns
