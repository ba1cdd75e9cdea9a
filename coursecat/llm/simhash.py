"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from coursecat.llm.components import connected_components
from coursecat.operators.pinning import pin

# First bit and width of the blocks that a fingerprint is cut into.
BLOCKS = ((51, 13), (38, 13), (25, 13), (12, 13), (0, 12))
SHINGLES_AT_ONCE = 50_000


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of ``text``, as a signed integer.

    A bit is set if more than half of the shingles' XXH64 values have it; a text
    without words has fingerprint 0. Very long texts are summed in pieces.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    total, ones = len(tokens) - size + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = tokens[start:min(start + SHINGLES_AT_ONCE, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int = 3) -> Column:
    @F.pandas_udf(LongType())
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return prints(text)


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a < b`` of distinct values in a one-column frame that differ in at most ``max_bits`` bits (0 to 2).

    Two values within two bits agree on at least three of five blocks. For each
    choice of three blocks the values form a binary trie that starts with those
    bits, so a traversal of node pairs starts at equal nodes with no error spent.
    It goes down one block at a time, adds the differing bits of the two branches
    and drops a pair of nodes once they exceed the budget. Nodes that hold a
    single value are left out first; a node has at most 8,192 branches per step.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    value = F.col(prints.columns[0])

    def bits(block) -> Column:
        return F.shiftrightunsigned(value, BLOCKS[block][0]).bitwiseAND((1 << BLOCKS[block][1]) - 1)

    tries = []
    for k, fixed in enumerate(combinations(range(5), 3)):
        top = F.lit(k).cast("bigint")
        for block in fixed:
            top = F.shiftleft(top, BLOCKS[block][1]).bitwiseOR(bits(block))
        rest = [block for block in range(5) if block not in fixed]
        tries.append(F.struct(top.alias("top"), bits(rest[0]).alias("mid"), bits(rest[1]).alias("low"),
                              value.alias("print")))
    leaves = prints.select(F.inline(F.array(*tries)))
    crowded = leaves.groupBy("top").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("top")
    leaves = pin(leaves.join(crowded, "top", "left_semi"))

    def differ(a, b) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))

    def side(frame, name) -> DataFrame:
        return frame.select("top", *[F.col(c).alias(f"{c}_{name}") for c in frame.columns if c != "top"])

    nodes = leaves.select("top", "mid").distinct()
    pairs = (side(nodes, "a").join(side(nodes, "b"), "top")
             .where((F.col("mid_a") <= F.col("mid_b")) & (differ("mid_a", "mid_b") <= max_bits))
             .withColumn("spent", differ("mid_a", "mid_b")))
    ends = (pairs.join(side(leaves, "a"), ["top", "mid_a"]).join(side(leaves, "b"), ["top", "mid_b"])
            .where((F.col("print_a") != F.col("print_b"))
                   & (F.col("spent") + differ("low_a", "low_b") <= max_bits)))
    return ends.select(F.least("print_a", "print_b").alias("a"), F.greatest("print_a", "print_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group. NULL and wordless texts
    have fingerprint 0 and form a group like any other. Rows without an id belong
    to a group but never name it. Copies share a fingerprint and are never paired.
    """
    return (_grouped(docs, id_col, text_col, words, max_bits)
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def _grouped(docs, id_col, text_col, words, max_bits) -> DataFrame:
    text = F.col(text_col)
    prints = pin(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("body"),
                             fingerprint_column(text, words).alias("print")))
    classes = prints.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_components(near_fingerprints(classes.select("print"), max_bits))
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    linked = classes.join(members.withColumnRenamed("node", "print"), "print")
    names = linked.groupBy("component").agg(F.min("first").alias("name"))
    named = linked.join(names, "component").select("print", "name")
    # A plain table on this side lets Spark split the rows of a fingerprint that very many documents share.
    labels = pin(classes.join(named, "print", "left").select("print", F.coalesce("name", "first").alias("component_id")))
    return prints.join(labels, "print", "left")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words: int = 3, max_bits: int = 2) -> DataFrame:
    """Return ``docs`` with one row of every near-duplicate group: the one with the smallest id.

    Rows without an id are never dropped in favour of others; of those and of
    repeated rows, one stays for each text.
    """
    out = (_grouped(docs, id_col, text_col, words, max_bits).where(F.col("id") != F.col("component_id"))
           .select(F.col("id").alias("_sh_id"), F.col("body").alias("_sh_body")).distinct())
    keyed = docs.withColumn("_sh_own", F.xxhash64(text_col))
    return (keyed.join(out, (F.col(id_col) == F.col("_sh_id")) & (F.col("_sh_own") == F.col("_sh_body")), "left_anti")
            .dropDuplicates([id_col, "_sh_own"]).drop("_sh_own"))
