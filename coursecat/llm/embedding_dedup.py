"""Near-duplicate vectors by passes over sorted projections."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from coursecat.llm.components import connected_components
from coursecat.operators.pinning import pin

BITS = 63


def unit_rows(vectors) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision; scaled first, so nothing overflows."""
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hash_keys(vectors: Column, passes: int) -> Column:
    """For every pass, the signs of random projections of the vector as one sortable number."""
    @F.pandas_udf("array<bigint>")
    def keys(batch: pd.Series) -> pd.Series:
        out: list = [None] * len(batch)
        lengths = batch.map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            draw, unit = np.random.default_rng([17, int(length)]), unit_rows(batch.iloc[at])
            signs = (unit @ draw.normal(size=(BITS, length)).T > 0 for _ in range(passes))
            places = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
            for k, key in zip(at, np.stack([s @ places for s in signs], axis=1)):
                out[k] = key
        return pd.Series(out, dtype=object)

    return keys(vectors)


def passes_for(vectors, count: int, min_cosine: float, window: int, recall: float) -> int:
    """Passes after which a pair at ``min_cosine`` has met with probability ``recall``, among ``count`` vectors.

    ``vectors`` is a sample of them. Two vectors agree on a hash bit with a chance
    that their angle gives. So the sample tells how many leading bits it takes
    until no more than ``window`` vectors share them with a given one, and the
    pair meets in a pass if it agrees on those. Vectors that share a direction
    need more bits. Similar vectors do not count, since they link anyway.
    """
    unit = unit_rows(vectors)
    cosine = np.clip(unit @ unit.T, -1, 1)
    agree = np.where(cosine < min_cosine, 1 - np.arccos(cosine) / np.pi, 0)
    low, high = np.zeros(len(unit)), np.full(len(unit), float(BITS))
    for _ in range(20):
        bits = (low + high) / 2
        crowded = count * (agree ** bits[:, None]).mean(1) > window
        low, high = np.where(crowded, bits, low), np.where(crowded, high, bits)
    left = np.maximum(1, count * (agree ** high[:, None]).mean(1) / window)
    missed = 1 - (1 - np.arccos(min_cosine) / np.pi) ** high / left
    passes = 1
    while (missed ** passes).mean() > 1 - recall:
        passes += 1
    return passes


def needed_passes(rows: DataFrame, min_cosine: float, window: int, recall: float, sample: int = 500) -> int:
    """The most passes that any label needs, from about ``sample`` of its distinct vectors; ``rows`` has key and vector."""
    group = ["label", "size"]
    keyed = rows.where("key is not null").select("key.*", "vector")
    large = keyed.groupBy(group).agg(F.approx_count_distinct("h1", 0.02).alias("n")).where(F.col("n") > window)
    some = (keyed.join(large, group).where(F.pmod("h2", F.ceil(F.col("n") / sample)) == 0)
            .groupBy(*group, "n", "h1", "h2").agg(F.first("vector").alias("vector")))

    def passes(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"passes": [passes_for(part["vector"], int(part["n"].iloc[0]), min_cosine, window, recall)]})

    return some.groupBy(group).applyInPandas(passes, "passes int").agg(F.max("passes")).first()[0] or 1


def window_links(window: int, min_cosine: float):
    """A function for mapInPandas that links sorted rows with those up to ``window`` rows before them, and more."""
    def spanning(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that join what the similar pairs among the rows join, at most one per row."""
        out = []
        for _, part in rows.groupby(["label", "size"], sort=False):
            if len(part) < 2:
                continue
            unit = unit_rows(part["vector"])
            near = unit @ unit.T >= min_cosine
            np.fill_diagonal(near, True)
            root, last = np.arange(len(part)), None
            while last is None or (root != last).any():
                last, root = root, np.where(near, root, len(part)).min(axis=1)
            ids, linked = part["class"].to_numpy(), np.flatnonzero(root != np.arange(len(part)))
            out.append(pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            for start in range(0, len(batch), window):
                block = batch.iloc[start:start + window]
                yield spanning(block if tail is None else pd.concat([tail, block]))
                tail = block if tail is None or len(block) == window else pd.concat([tail, block]).tail(window)

    return link


def count_links(classes: DataFrame, min_cosine: float, tile: int = 1024) -> DataFrame:
    """``class, near``: the weights of all other members of its component that a class is similar to.

    ``classes`` has class, component, weight and vector. Components are compared
    whole but never gathered: a large one is dealt into tiles of about ``tile``
    rows, and each task gets two of them; small ones with vectors of one length
    share a task.
    """
    sizes = classes.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tiles = F.ceil(F.col("n") / tile).cast("int")
    group = F.when(tiles > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(1 + rows // tile)))
    own, other = F.col("own"), F.col("other")
    dealt = (classes.join(sizes, "component")
             .withColumn("group", group).withColumn("own", F.pmod(F.xxhash64("class"), tiles).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select("class", "component", "weight", "vector", "group", "own", F.size("vector").alias("size"),
                     F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        unit, weight = unit_rows(rows["vector"]), rows["weight"].to_numpy()
        component, side = rows["component"].to_numpy(), rows["own"].to_numpy()
        across = rows["low"].iloc[0] != rows["high"].iloc[0]
        near = np.zeros(len(rows), dtype=np.int64)
        for start in range(0, len(rows), 1024):
            at = slice(start, start + 1024)
            same = (component[at, None] == component) & (unit[at] @ unit.T >= min_cosine)
            if across:
                same &= side[at, None] != side
            same[np.arange(same.shape[0]), np.arange(start, start + same.shape[0])] = False
            near[at] = same @ weight
        return pd.DataFrame({"class": rows["class"], "near": near})

    return (dealt.groupBy("group", "size", "low", "high").applyInPandas(compare, "class bigint, near bigint")
            .groupBy("class").agg(F.sum("near").alias("near")))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = 0.93, passes: int = 8,
                           window: int = 128, recall: float = 0.99) -> DataFrame:
    """Link vectors of one label and length whose cosine is at least ``min_cosine``, and group them.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links) and ``kept``
    (whether that is the row itself). Vectors without a label, NULL, zero or with
    NULL or non-finite components link with nothing. Rows without an id take part
    but name no group.

    Equal vectors are collapsed first. In every pass the rest is sorted by a
    concatenation of random hashes, so similar vectors tend to be neighbours, and
    each is compared with at least ``window`` neighbours in its partition of the
    sort. Pairs below the threshold are never linked. Passes are independent, and
    there are as many, but at least ``passes``, as the most crowded label needs for
    a pair at the threshold to meet with probability ``recall``: their number grows
    with a small power of the label's size. Inside the groups that result, all
    links are counted exactly, however dense a group is.
    """
    vector = F.col("vector")
    usable = (F.col("label").isNotNull() & vector.isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    named = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    key = F.when(F.coalesce(usable, F.lit(False)),
                 F.struct("label", F.size(vector).alias("size"), F.xxhash64(vector).alias("h1"),
                          F.xxhash64(F.lit(1), vector).alias("h2")))
    rows = pin(named.withColumn("key", key))
    passes = max(passes, needed_passes(rows, min_cosine, window, recall))
    classes = pin(rows.where("key is not null").groupBy("key")
                  .agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("weight"), F.min("id").alias("first"))
                  .select("key", "vector", "weight", "first", F.monotonically_increasing_id().alias("class"),
                          hash_keys(vector, passes).alias("hashes")))

    def one_pass(k: int) -> DataFrame:
        order = ["label", "size", "hash", "class"]
        return (classes.select("key.label", "key.size", F.get("hashes", F.lit(k)).alias("hash"), "class", "vector")
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInPandas(window_links(window, min_cosine), "a bigint, b bigint"))

    # A few passes at a time, so that their sorted copies of the vectors are not all on disk at once.
    links = reduce(DataFrame.unionByName, [pin(reduce(DataFrame.unionByName, map(one_pass, range(k, min(k + 8, passes)))))
                                           for k in range(0, passes, 8)])
    groups = connected_components(links).withColumnRenamed("node", "class")
    grouped = pin(classes.drop("hashes").join(groups, "class", "left")
                  .withColumn("component", F.coalesce("component", "class")))
    near = count_links(grouped, min_cosine)
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    # A plain table on this side lets Spark split the rows of a vector that very many rows share.
    facts = pin(grouped.join(names, "component").join(near, "class", "left")
                .select("key", "component_id", (F.coalesce("near", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    found = rows.select("id", "key").join(facts, "key", "left")
    return (found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
