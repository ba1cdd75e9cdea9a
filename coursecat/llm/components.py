"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursecat.operators.pinning import pin


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one ordered type; direction, repeats, loops and
    NULLs do not matter. Returns ``node, component`` for the nodes that have a
    link to another node and are not themselves the smallest of their component.

    Each round points all neighbours of a node at its smallest neighbour, first
    the larger ones and then the smaller ones, which flattens chains in a
    logarithmic number of rounds. Minima are grouped with partial aggregation
    and written out before they are joined back: as plain tables they let adaptive
    execution split the links of a node that has very many.
    """
    a, b = links.columns
    stars = pin(links.where(F.col(a) != F.col(b))
                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = _signature(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _toward_smallest(both, both.where("v > u"))
        smaller = pin(larger.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        low = pin(smaller.groupBy("u").agg(F.min("v").alias("m")))
        stars = pin(smaller.join(low, "u").select("v", "m").unionByName(low.select(F.col("u").alias("v"), "m"))
                    .where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        now = _signature(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _toward_smallest(both: DataFrame, moved: DataFrame) -> DataFrame:
    low = pin(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return moved.join(low, "u").select("v", "m")


def _signature(stars: DataFrame) -> tuple:
    """One row that changes when the set of links changes."""
    mixed = F.xxhash64("u", "v")
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())
