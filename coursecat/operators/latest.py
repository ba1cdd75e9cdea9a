"""Newest row per key.

All pickers use ``row_number() = 1`` over a window partitioned by the key. Spark
plans this with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per key and a hot key does not flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from coursecat.operators.joins import join_facts
from coursecat.operators.pinning import pin
from coursecat.schemas import STAMP

_RN = "_row_number"


def tie_order(df: DataFrame, keys: Sequence[str], stamp: str = STAMP) -> list[Column]:
    """Newest stamp first, then every remaining column ascending, NULL first, in table order.

    Text compares by code point (Spark compares UTF-8 bytes), numbers by value.
    Exact repeats therefore tie completely and collapse to one row.
    """
    rest = [c for c in df.columns if c not in keys and c != stamp]
    return [F.col(stamp).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def newest_per_key(df: DataFrame, keys: Sequence[str], stamp: str = STAMP) -> DataFrame:
    """Compact to the newest whole row per key, with the fixed tie rule of ``tie_order``.

    NULL key values match each other. No key is ever dropped, and the result is
    idempotent and independent of row order and partitioning.
    """
    return first_per_group(df, keys, tie_order(df, keys, stamp))


def newest_values(df: DataFrame, key: str, columns: Sequence[str], stamp: str = STAMP) -> DataFrame:
    """One row per key with ``columns`` taken from the key's newest row (``tie_order``).

    Only these columns are read first: the smallest and the largest of their values
    at the newest stamp, combined before the shuffle. Where the two differ, several
    rows share that stamp, and only then are whole rows of such keys read to break the tie.
    """
    at, values = F.unix_micros(F.col(stamp).cast("timestamp")), [F.col(c) for c in columns]
    low = F.min(F.struct(F.coalesce(-at, F.lit(2 ** 63 - 1)).alias("at"), F.struct(*values).alias("values")))
    high = F.max(F.struct(F.coalesce(at, F.lit(-2 ** 63 + 1)).alias("at"), F.struct(*values).alias("values")))
    picked = pin(df.groupBy(key).agg(low["values"].alias("_low"), high["values"].alias("_high")))
    same = F.col("_low").eqNullSafe(F.col("_high"))
    known, tied = picked.where(same).select(key, "_low.*"), picked.where(~same).select(F.col(key).alias("_tied"))
    if tied.isEmpty():
        return known
    rows = df.join(tied, df[key].eqNullSafe(tied["_tied"]), "left_semi")
    return known.unionByName(first_per_group(rows, [key], tie_order(df, [key], stamp)).select(key, *columns))


def newest_attributes(df: DataFrame, key: str, columns: Sequence[str],
                      stamp: str = STAMP) -> DataFrame:
    """Overwrite ``columns`` on every row with the values of the key's newest row.

    The newest values are picked per key first, then joined back on the key, so a
    key holding many rows is never sorted whole in one window task. A NULL in the
    newest row wins over older non-NULL values.
    """
    newest = newest_values(df, key, columns, stamp)
    joined = join_facts(df, newest.select(key, *[F.col(c).alias(f"_newest_{c}") for c in columns]), key)
    return joined.select(*[F.col(f"_newest_{c}").alias(c) if c in columns else F.col(c)
                           for c in df.columns])
