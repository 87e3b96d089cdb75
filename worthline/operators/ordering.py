"""Exact row numbers, running sums and medians over datasets too large to sort in one task.

A window function processes each window partition in a single task, and an unpartitioned window
moves all rows to one task. These operators range-partition the rows instead, process each partition
independently, and exchange only per-partition totals. The partitioned data is checkpointed because
range boundaries are sampled and could change if Spark resampled them after losing an executor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from worthline.operators.joins import skew_safe_left_join
from worthline.session import checkpoint, checkpoint_with_metrics

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def with_row_index(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a zero-based global row index sorted by ``order_by``, which must have no ties."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_SLICE, spark_partition_id())
        .withColumn(output_col, monotonically_increasing_id() % 2**_ROW_BITS)
    )
    offset, _ = _global_offsets(partitioned, lit(1))
    return partitioned.withColumn(output_col, offset + col(output_col)).drop(_SLICE)


def with_sums_before(
    df: DataFrame,
    order_by: SortOrder,
    amount: Column,
    groupings: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add running sums of an integer ``amount`` over the strictly preceding rows of each group.

    Each ``name: columns`` entry in ``groupings`` adds the running sum as ``name`` and the group
    total as ``name_total``. An empty column list treats all rows as one group, and null is a valid
    group key. Rows that tie in ``order_by`` share a partition, so ties must be few to avoid skew.
    """
    partitioned, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*order_by).withColumn(_SLICE, spark_partition_id()),
        last=coalesce(F.max(_SLICE), lit(0)),
    )
    local_sums = {}
    for name, group_cols in groupings.items():
        window = Window.partitionBy(_SLICE, *group_cols).orderBy(*order_by)
        ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        local_sums[name] = F.sum(amount).over(window) - F.sum(amount).over(ties_window)
    result = partitioned.repartitionById(metrics["last"] + 1, _SLICE).withColumns(
        local_sums
    )

    for name, group_cols in groupings.items():
        if group_cols:
            keyed = result.withColumn("_place", struct(_SLICE, *group_cols))
            result = skew_safe_left_join(
                keyed, _group_offsets(partitioned, amount, group_cols), ["_place"]
            )
            offset, total = col("_offset"), col("_total")
        else:
            offset, total = _global_offsets(partitioned, amount)
        result = result.withColumns({name: offset + col(name), f"{name}_total": total})
        result = result.drop("_place", "_offset", "_total")
    return result.drop(_SLICE)


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    count_as: str = "values",
) -> DataFrame:
    """Return the count and exact median of each group's non-null values.

    For an even count, the median is the mean of the two middle values.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative = with_sums_before(
        counts, [*group_cols, value_col], col("_copies"), {"_below": group_cols}
    )
    count_below = col("_below")
    total = col("_below_total")
    is_middle = (2 * count_below <= total) & (
        2 * (count_below + col("_copies")) >= total
    )
    median = avg(col(value_col).cast("double")).alias(output_col)
    return (
        cumulative.filter(is_middle)
        .groupBy(*group_cols)
        .agg(F.max(total).alias(count_as), median)
    )


def _global_offsets(partitioned: DataFrame, amount: Column) -> tuple[Column, Column]:
    """Return the sum over preceding partitions and the total, collecting one sum per partition."""
    sums = dict(partitioned.groupBy(_SLICE).agg(F.sum(amount)).collect())
    partition_ids = range(max(sums, default=0) + 1)
    *offsets, total = accumulate(
        (sums.get(index, 0) for index in partition_ids), initial=0
    )
    offset_array = from_json(lit(str(offsets)), "array<bigint>")
    return offset_array[col(_SLICE)], lit(total).cast("bigint")


def _group_offsets(
    partitioned: DataFrame, amount: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's partition offsets and total.

    Each window holds at most one row per range partition.
    """
    sums = partitioned.groupBy(_SLICE, *group_cols).agg(F.sum(amount).alias("_sum"))
    running_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sums.select(
        struct(_SLICE, *group_cols).alias("_place"),
        (F.sum("_sum").over(running_window) - col("_sum")).alias("_offset"),
        F.sum("_sum").over(full_window).alias("_total"),
    )
