"""The trie of conversations that begin alike, with totals for every shared beginning.

A node stands for one sequence of first turns. Its key is a polynomial hash of the
turns' digests modulo a 127-bit prime. Hashes of parts can be joined, so even one
conversation with very many turns is hashed by several tasks.

Totals climb by time-forward processing. Spark sorts the nodes of each shard by
reverse level order; each node takes what its children sent from a priority queue
and sends the sum on to its parent. A shard holds whole paths, so only a node's sums
from several shards, and what leaves the top of a cut path, remain to be added.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from coursecat.llm.spilling_queue import SpillingQueue
from coursecat.operators.pinning import pin

PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F  # any large number serves
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"
BATCH = 10_000

_STEP = "conv_id bigint, depth bigint, node binary, parent binary, words bigint"


def _joined(before: int, part: int, turns: int) -> int:
    """The hash of a sequence from those of its two parts; ``turns`` is the length of the second."""
    return (before * pow(BASE, turns, PRIME) + part) % PRIME


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _hash_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and hash the turns of each conversation, as far as this task has them."""
    task = TaskContext.get().partitionId()

    def rows():
        for conv, turns in groupby(_rows(batches), key=itemgetter(0)):
            node = 0
            for depth, (_, digest, words) in enumerate(turns, 1):
                parent, node = node, _joined(node, int(digest, 16), 1)
                yield conv, depth, node.to_bytes(16), parent.to_bytes(16), words, task

    return _batches(rows(), pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()),
                                       ("parent", pa.binary()), ("words", pa.int64()), ("task", pa.int32())]))


def turn_paths(conversations: DataFrame) -> DataFrame:
    """One row per turn: its depth, its node and the node before it, and the words of its text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = (conversations.where(F.col("conv_id").isNotNull())
             .select(F.col("conv_id").cast("bigint"), "turn", F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
                     F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 31).alias("digest")))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "digest"]
    parts = pin(pin(turns).repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "words")
                .mapInArrow(_hash_parts, _STEP + ", task int"))
    # A conversation may go on in the next task. One row per task tells how each begins and ends.
    edges = (parts.groupBy("task").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "node")).alias("last"))
             .orderBy("task").collect())
    cut, conv, depth, node = [], None, 0, 0
    for edge in edges:
        if edge["first"] == conv:
            cut.append((edge["task"], conv, depth, node.to_bytes(16)))
        last = edge["last"]
        goes_on = last["conv_id"] == conv
        node = _joined(node if goes_on else 0, int.from_bytes(last["node"]), last["depth"])
        conv, depth = last["conv_id"], last["depth"] + (depth if goes_on else 0)
    if not cut:
        return parts.drop("task")
    cuts = F.broadcast(parts.sparkSession.createDataFrame(cut, "task int, conv_id bigint, turns_before bigint, before binary"))

    @F.pandas_udf("binary")
    def joined(before: pd.Series, part: pd.Series, turns: pd.Series) -> pd.Series:
        return pd.Series([_joined(int.from_bytes(b), int.from_bytes(p), n).to_bytes(16)
                          for b, p, n in zip(before, part, turns)], dtype=object)

    late = parts.join(cuts, ["task", "conv_id"]).select(
        "conv_id", (F.col("depth") + F.col("turns_before")).alias("depth"), joined("before", "node", "depth").alias("node"),
        joined("before", "parent", F.col("depth") - 1).alias("parent"), "words")
    return pin(parts.join(cuts, ["task", "conv_id"], "left_anti").drop("task").unionByName(late))


def _sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass totals from the deepest nodes to their parents.

    Rows come by falling depth, then by node: depth, node, parent, conversation,
    section, whether the path is cut above it, and the row's own leaves and tokens.
    Gives each node's totals here, and what leaves a cut path for the section above.
    """
    def rows():
        messages = SpillingQueue()
        for (depth, node), alike in groupby(_rows(batches), key=itemgetter(0, 1)):
            leaves = saved = 0
            for _, _, parent, conv, section, cut, own_leaves, own_saved in alike:
                leaves, saved = leaves + own_leaves, saved + own_saved
                if cut:
                    yield None, conv, section - 1, own_leaves, own_saved
            sent_leaves = sent_saved = 0
            while messages and messages.first()[:2] == (-depth, node):
                _, _, more_leaves, more_saved = messages.pop()
                sent_leaves, sent_saved = sent_leaves + more_leaves, sent_saved + more_saved
            leaves, saved = leaves + sent_leaves, saved + sent_saved
            yield node, None, None, leaves, saved
            if cut:
                yield None, conv, section - 1, sent_leaves, sent_saved
            elif depth and (leaves or saved):
                messages.push((1 - depth, parent, leaves, saved))
        while messages:  # the root has a row in one shard only
            _, node, leaves, saved = messages.pop()
            yield node, None, None, leaves, saved

    return _batches(rows(), pa.schema([("node", pa.binary()), ("conv_id", pa.int64()), ("section", pa.int64()),
                                       ("leaves", pa.int64()), ("saved", pa.int64())]))


def subtree_totals(paths: DataFrame, nodes: DataFrame, section: int) -> DataFrame:
    """Leaves and saved tokens below the root and every node that several conversations share.

    A shard holds sections of paths, ``section`` levels each. What leaves the top of
    a section counts for all nodes of the path above it.
    """
    shared = nodes.where((F.col("n_convs") > 1) & (F.col("depth") > 0))
    own = [F.when(F.col("first") == F.col("conv_id"), F.col(c)).otherwise(0).alias(c) for c in ("own_leaves", "own_saved")]
    steps = (paths.join(shared.select("node", "first", "own_leaves", "own_saved"), "node")
             .select("depth", "node", "parent", "conv_id", F.floor((F.col("depth") - 1) / section).alias("section"),
                     ((F.col("depth") > section) & ((F.col("depth") - 1) % section == 0)).alias("cut"), *own))
    root = nodes.where("depth = 0").select("depth", "node", F.lit(ROOT).alias("parent"), F.col("first").alias("conv_id"),
                                           F.lit(0).cast("bigint").alias("section"), F.lit(False).alias("cut"),
                                           "own_leaves", "own_saved")
    sums = pin(steps.unionByName(root).repartition("conv_id", "section").sortWithinPartitions(F.desc("depth"), "node")
               .mapInArrow(_sum_up, "node binary, conv_id bigint, section bigint, leaves bigint, saved bigint"))
    found = sums.where("node is not null").select("node", "leaves", "saved")
    if (shared.agg(F.max("depth")).first()[0] or 0) > section:
        upward = Window.partitionBy("conv_id").orderBy(F.desc("section"))
        above = (sums.where("node is null").groupBy("conv_id", "section").agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
                 .select("conv_id", "section", F.sum("l").over(upward).alias("leaves"), F.sum("s").over(upward).alias("saved")))
        found = found.unionByName(steps.select("conv_id", "section", "node").join(pin(above), ["conv_id", "section"])
                                  .select("node", "leaves", "saved"))
        found = found.unionByName(sums.where("node is null").select(F.lit(ROOT).alias("node"), "leaves", "saved"))
    return found.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _list_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for node, members in groupby(_rows(batches), key=itemgetter(0)):
            numbers = map(itemgetter(1), members)
            while part := list(islice(numbers, 1000)):
                yield node, part[0], ",".join(map(str, part))

    return _batches(rows(), pa.schema([("node", pa.binary()), ("start", pa.int64()), ("members", pa.string())]))


def _digest_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for node, parts in groupby(_rows(batches), key=itemgetter(0)):
            digest = sha256(next(parts)[2].encode())
            for _, _, members in parts:
                digest.update(b"," + members.encode())
            yield node, digest.hexdigest()

    return _batches(rows(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are sorted and joined in pieces first, so the task that digests a very common
    conversation reads a thousandth of its rows and holds one piece at a time.
    """
    order = ["node", "conv_id"]
    pieces = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_list_members, "node binary, start bigint, members string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "start")
            .mapInArrow(_digest_lists, "node binary, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, section: int = 4096) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one upwards.

    ``conversations`` has the columns conv_id, turn, role and text, one row per turn;
    others are ignored. Turns are ordered by number, NULL first; those with the same
    number by a digest of what they say. NULL role or text counts as empty, and rows
    without conv_id are left out. ``ids`` may name conversations (conv_id) that have no
    turns: they are members of the root alone. Without any conversation there is no row.

    Columns: ``conv_id``, the smallest of the conversations that begin so; ``depth`` in
    turns; ``parent_conv_id``, that of the sequence without its last turn; ``n_convs``;
    ``n_children``; ``n_leaves``, the sequences below it (or itself) that nothing
    continues; ``saved_tokens``, the words that need not be processed again if each
    sequence at or below it is processed once; and ``ends_sha256``, a digest of the
    conversations that end there.
    """
    paths = turn_paths(conversations)
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if ids is not None:
        named = ids.select(F.col("conv_id").cast("bigint")).dropna().distinct()
        ends = ends.unionByName(named.join(ends, "conv_id", "left_anti").withColumn("node", F.lit(ROOT)))
    ends = pin(ends)
    roots = ends.selectExpr("conv_id", "0L depth", "X'00000000000000000000000000000000' node", "cast(null as binary) parent", "0L words")
    nodes = pin(paths.unionByName(roots).groupBy("node", "parent", "depth", "words")
                .agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs")))
    children = (nodes.where("parent is not null").groupBy(F.col("parent").alias("node"))
                .agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone")))
    nodes = pin(nodes.join(children, "node", "left").fillna(0, ["n_children", "lone"])
                .withColumn("own_leaves", F.col("lone") + (F.col("n_children") == 0).cast("bigint"))
                .withColumn("own_saved", (F.col("n_convs") - 1) * F.col("words")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(subtree_totals(paths, nodes, section), "node", "left")
            .join(end_digests(ends), "node", "left")
            .select(F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
                    F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
