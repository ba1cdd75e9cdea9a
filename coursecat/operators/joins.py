"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursecat.operators.pinning import pin


def join_facts(rows: DataFrame, facts: DataFrame, on: str, how: str = "left", computed_rows: bool = False) -> DataFrame:
    """Join ``facts``, which hold one row per key, to ``rows``, of which many may share a key.

    Adaptive execution splits the rows of a hot key only between two plain sides.
    An aggregated or picked side brings its own partitioning into the join, which
    keeps a key in one task. So facts are written out first, and ``rows`` too where
    they are ``computed_rows`` rather than columns of a stored table.
    """
    return (pin(rows) if computed_rows else rows).join(pin(facts), on=on, how=how)
