"""Bitsets that store sets of integers as 64-bit words.

Grouping by :func:`word_index` and aggregating :func:`bit_mask` with ``bit_or`` represents a set
exactly. Consecutive integers shuffle one row per 64 values, and sparse ones at most one row each.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit word that holds ``value``."""
    return shiftright(value.cast("bigint"), 6)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
