"""Aggregate expressions shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from coursecat.functions import _col


def weighted_mean(product, weight) -> Column:
    """Sum of weight times value, divided by the sum of all non-NULL weights.

    ``product`` is weight times value, of single rows or summed up for groups of
    them. Weights of rows without a value still count in the denominator. A zero
    or NULL denominator gives NULL rather than an error or infinity.
    """
    numerator, denominator = F.sum(_col(product)), F.sum(_col(weight))
    return F.when(denominator != 0, F.try_divide(numerator, denominator))
