"""Per-group sorted distinct arrays and exact distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from coursecat.functions import _col


def sorted_set(col) -> Column:
    """Sorted distinct non-NULL values (code-point order); [] for a group of NULLs."""
    return F.sort_array(F.collect_set(_col(col)))


def blank_filled_set(col) -> Column:
    """Sorted distinct values with NULL shown as ``""``, so NULL and blank merge."""
    return F.sort_array(F.collect_set(F.coalesce(_col(col), F.lit(""))))


def distinct_count(col) -> Column:
    """Exact number of distinct non-NULL values; ``""`` counts."""
    return F.count_distinct(_col(col))


def empty_if_null(col, element_type: str = "string") -> Column:
    """An unmatched array column shown as ``[]``."""
    return F.coalesce(_col(col), F.array().cast(f"array<{element_type}>"))
