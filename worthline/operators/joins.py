"""Join helpers for skewed keys and for selective key lookups in large tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_set,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from worthline.functions.bits import WORD_BITS, bit_mask, is_bit_set, word_index
from worthline.session import checkpoint_with_metrics

BROADCAST_ROWS = 100_000
HOT_KEYS = 10_000
MAX_PUSHDOWN_KEYS = 200
FILTER_WORDS = 2**18

# Longer IN lists are pushed down to Parquet only as a min/max range.
_VALUES_PER_LIST = 10


def skew_safe_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    lookup_count: int | None = None,
) -> DataFrame:
    """Left-join a narrow ``lookup`` table, unique by ``key``, without sending a hot key to one task.

    The lookup is counted unless ``lookup_count`` is given, and broadcast if it has at most
    ``BROADCAST_ROWS`` rows. Otherwise hot keys use a broadcast join and the remaining rows are
    shuffled. A key is hot if it accounts for more than ``1 / HOT_KEYS`` of all rows, so there are
    at most ``HOT_KEYS`` of them.
    """
    key = list(key)
    if lookup_count is None:
        lookup, metrics = checkpoint_with_metrics(lookup, count=F.count("*"))
        lookup_count = metrics["count"]
    if lookup_count <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, "left")

    key_counts, metrics = checkpoint_with_metrics(
        rows.groupBy(*key).agg(F.count("*").alias("_rows")),
        total=zeroifnull(F.sum("_rows")),
    )
    hot_keys = key_counts.filter(col("_rows") > metrics["total"] / HOT_KEYS).select(
        *key
    )
    hot_lookup = lookup.join(broadcast(hot_keys), key, "left_semi")
    hot_rows = rows.join(broadcast(hot_keys), key, "left_semi")
    remaining_rows = rows.join(broadcast(hot_keys), key, "left_anti")
    return hot_rows.join(broadcast(hot_lookup), key, "left").unionByName(
        remaining_rows.join(lookup, key, "left")
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``rows`` to a narrow ``keys`` table, broadcasting it if ``key_count`` is small."""
    hinted_keys = broadcast(keys) if key_count <= BROADCAST_ROWS else keys
    return rows.join(hinted_keys, keys.columns, "left_semi").select(*rows.columns)


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` without shuffling them, using a Bloom filter over any number of ``keys``.

    Each key hashes to one bit, and at most ``FILTER_WORDS`` words are broadcast. Matching rows
    always pass, but false positives increase with the key count, so an exact join must follow.
    """
    # Equal values of different types have different hashes.
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        return rows
    bit_index = pmod(xxhash64(*keys.columns), lit(FILTER_WORDS * WORD_BITS))
    bitmap = keys.groupBy(word_index(bit_index).alias("_word")).agg(
        bit_or(bit_mask(bit_index)).alias("_bits")
    )
    might_contain = (word_index(bit_index) == col("_word")) & is_bit_set(
        col("_bits"), bit_index
    )
    return rows.join(broadcast(bitmap), might_contain, "left_semi")


@dataclass(frozen=True)
class LookupKeys:
    """The keys that a batch looks up in stored tables, as narrow ``rows`` and their ``count``."""

    rows: DataFrame
    count: int

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows that match these keys."""
        return semi_join_keys(self.near(df), self.rows, self.count)

    def near(self, df: DataFrame) -> DataFrame:
        """Apply a pushdown filter to skip pages of sorted files. Non-matching rows may remain."""
        return df.filter(self._is_near)

    @cached_property
    def _is_near(self) -> Column:
        """The pushdown predicate: IN lists up to ``MAX_PUSHDOWN_KEYS`` keys, else min/max ranges."""
        use_in_list = self.count <= MAX_PUSHDOWN_KEYS
        key_cols = self.rows.columns
        agg_exprs = (
            collect_set(n) if use_in_list else array(F.min(n), F.max(n))
            for n in key_cols
        )
        key_summary = self.rows.agg(
            *(expr.cast("array<string>") for expr in agg_exprs)
        ).first()
        predicate = lit(True)
        for field, string_values in zip(self.rows.schema, key_summary):
            column, values = col(field.name), [
                lit(v).cast(field.dataType) for v in string_values
            ]
            chunk_starts = range(0, len(values), _VALUES_PER_LIST)
            in_filters = (
                column.isin(values[start : start + _VALUES_PER_LIST])
                for start in chunk_starts
            )
            predicate &= (
                reduce(or_, in_filters, lit(False))
                if use_in_list
                else column.between(*values)
            )
        return predicate
