"""Integer bitsets stored as 64-bit words, which ``bit_or`` aggregates in a fixed-width buffer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright

_WORD_SHIFT = 6
WORD_BITS = 2**_WORD_SHIFT


def word_index(value: Column) -> Column:
    """Return the index of the word that holds ``value``. Word n starts at ``n * WORD_BITS``."""
    return shiftright(value, _WORD_SHIFT)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    bit_offset = value.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)


def is_bit_set(word: Column, value: Column) -> Column:
    """Check whether the bit for ``value`` is set in its ``word`` of the bitset."""
    return word.bitwiseAND(bit_mask(value)) != 0
