"""DataFrame helpers for deduplication, unions, repartitioning and derived columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row when sorted by ``order_by``."""
    return _keep_one_per_key(F.min, df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row when sorted by ``order_by``."""
    return _keep_one_per_key(F.max, df, keys, order_by)


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate by aggregation, which reduces a hot key to one row per task before the shuffle.

    Ties are broken by the remaining columns from left to right, with nulls lowest, so the result
    doesn't depend on partitioning.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("chosen")
    )
    return deduplicated.select(
        *(name if name in keys else f"chosen.{name}" for name in df.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits to parallelise expensive downstream work.

    Pages and response bodies compress so well that a day's data can fit in one split. Input with
    enough partitions to use half of the cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst copies a projected expression into every filter and lambda that references it. It
    doesn't do this for generator output, so a one-row ``inline`` acts as an optimiser barrier.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    output_cols = map(quoted, dict.fromkeys([*df.columns, *columns]))
    return df.select(*passthrough_cols, inline(array(values))).select(*output_cols)


def quoted(name: str) -> str:
    """Quote a column name so that it resolves even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
