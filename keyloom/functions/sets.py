"""Column expressions for property sets, represented as sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_sorted_set(elements: Column | str) -> Column:
    """Return the distinct non-null elements of an array, in code-point order."""
    return F.sort_array(F.array_distinct(F.array_compact(elements)))


def collect_sorted_set(column: Column | str) -> Column:
    """Aggregate a column into a sorted set. Use only when its cardinality is bounded by the vocabulary size."""
    return F.sort_array(F.collect_set(column))


def fingerprint(*columns: Column | str) -> Column:
    """Aggregate any number of distinct rows into a row count and an order-independent 128-bit hash."""
    high, low = (F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    return F.struct(high.alias("high"), low.alias("low"), F.count("*").alias("size"))


def set_union(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sets."""
    return F.sort_array(F.array_union(left, right))


def set_add(elements: Column | str, element: Column | str) -> Column:
    """Return the set with ``element`` added."""
    return set_union(elements, F.array(element))


def is_subset(left: Column | str, right: Column | str) -> Column:
    """Return whether every element of ``left`` is in ``right``."""
    return F.size(F.array_except(left, right)) == 0


def slice_from(elements: Column | str, index: Column) -> Column:
    """Return the elements from the zero-based ``index`` to the end."""
    return F.slice(elements, index + 1, F.size(elements))


def format_set(elements: Column | str) -> Column:
    """Format a set as a comma-separated string."""
    return F.array_join(elements, ",")
