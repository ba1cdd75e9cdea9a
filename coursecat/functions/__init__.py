"""Column-level functions: text, numbers, dates, JSON fields, address keys and ids."""

from pyspark.sql import Column, functions as F


def _col(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col
