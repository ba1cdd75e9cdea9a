"""Stamping and default values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from coursecat.schemas import STAMP


def stamp_snapshot(df: DataFrame, accessed_at: dt.datetime) -> DataFrame:
    """Add the snapshot stamp: one UTC timestamp for every row of one append."""
    return df.withColumn(STAMP, F.lit(accessed_at).cast("timestamp_ntz"))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a default per column (for example ``""`` for text, 0 for counts)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
                       if c in defaults else F.col(c) for c in df.columns])
