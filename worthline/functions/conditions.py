"""Conditional column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnull, least, lit, nullif, when


def first_truthy(*values: Column, blank: int | str = 0) -> Column:
    """Return the first value that is neither null nor ``blank``, falling back to the last value.

    The provider sends zero or an empty string for missing data, so ``coalesce`` is not enough.
    """
    *candidates, fallback = values
    return coalesce(*(nullif(value, lit(blank)) for value in candidates), fallback)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first condition that is true, or null if none is."""
    return reduce(lambda acc, label: acc.when(conditions[label], label), conditions, F)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Null is treated as false."""
    return reduce(
        operator.add, (when(condition, 1).otherwise(0) for condition in conditions)
    )


def any_null(columns: Iterable[Column | str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns), lit(False))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), greatest(lit(low), least(lit(high), value)))
