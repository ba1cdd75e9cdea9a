"""A Merkle manifest of a data set: one digest for all rows, and a short proof for each.

Rows are leaves of one tree per group (a language, say), and the groups' roots are
leaves of a tree above them. A node is the SHA-256 of its two children's digests as
lower-case hex text, and of one digest where a level ends with a single node.

Trees are cut into shards of neighbouring nodes, a thousand or so. In a shard, nodes
are visited in the order of their labels (level, place): each takes its children's
digests from a priority queue and sends its own to its parent. Shard roots are the
leaves of the next round, so a round shrinks the table a thousandfold. Proofs come
from the same visits in reverse: each node tells its children the way to the root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from coursecat.llm.spilling_queue import SpillingQueue
from coursecat.operators.batches import with_global_position
from coursecat.operators.pinning import pin

LEFT, RIGHT, ALONE = "<", ">", ""
NODE = "tree bigint, place bigint, size bigint, digest string"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values in hex. Each counts as its length in bytes, a colon and its text, or `-` if NULL."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def height(size: int, levels: int) -> int:
    """Levels that a shard climbs in a tree of ``size`` nodes, at most ``levels``."""
    return min(levels, max(0, size - 1).bit_length())


def climb(digests: Sequence[str], levels: int) -> Iterator[tuple[int, int, list[str], str]]:
    """Visit a shard's inner nodes by level and place; gives level, place, the children's digests and its own."""
    messages = SpillingQueue()
    for place, digest in enumerate(digests if levels else ()):
        messages.push((1, place // 2, place, digest))
    while messages:
        level, place, _, first = messages.pop()
        children = [first]
        if messages and messages.first()[:2] == (level, place):
            children.append(messages.pop()[3])
        digest = sha256("".join(children).encode()).hexdigest()
        if level < levels:
            messages.push((level + 1, place // 2, place, digest))
        yield level, place, children, digest


def descend(digests: Sequence[str], levels: int, proof: tuple[str, ...]) -> list[tuple[str, ...]]:
    """Proofs of a shard's leaves, given the proof of its root: the siblings on the way up, each with its side."""
    messages = SpillingQueue()
    messages.push((-levels, 0, proof))
    for level, place, children, _ in reversed(list(climb(digests, levels))):
        proof = messages.pop()[2]
        for k in range(len(children)):
            step = ALONE if len(children) == 1 else (LEFT if k else RIGHT) + children[1 - k]
            messages.push((1 - level, -2 * place - k, (step, *proof)))
    return [messages.pop()[2] for _ in digests][::-1]


def _shards(batches: Iterable[pa.RecordBatch], types: dict) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Rows of batches that are sorted by tree and shard, one group per shard; notes the columns' types."""
    def rows():
        for batch in batches:
            types.update(zip(batch.schema.names, batch.schema.types))
            yield from batch.to_pylist()

    return groupby(rows(), key=itemgetter("tree", "shard"))


def _climb_shards(levels: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (tree, shard), rows in _shards(batches, {}):
        nodes = list(rows)
        digest, size = nodes[0]["digest"], nodes[0]["size"]
        for *_, digest in climb([node["digest"] for node in nodes], height(size, levels)):
            pass  # the last node visited is the root
        yield pa.RecordBatch.from_pydict({"tree": [tree], "place": [shard], "size": [-(-size >> levels)], "digest": [digest]})


def _descend_shards(levels: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types: dict = {}
    for _, rows in _shards(batches, types):
        root, *nodes = rows
        proofs = descend([node["digest"] for node in nodes], height(nodes[0]["size"], levels), tuple(root["proof"]))
        columns = {name: pa.array([node[name] for node in nodes], kind) for name, kind in types.items()
                   if name not in ("shard", "proof")}
        yield pa.RecordBatch.from_pydict(columns | {"proof": pa.array(proofs, pa.list_(pa.string()))})


def _in_shards(nodes: DataFrame) -> DataFrame:
    """Bring each shard's rows together, in order; a row without a place comes first."""
    return nodes.repartition("tree", "shard").sortWithinPartitions("tree", "shard", F.col("place").asc_nulls_first())


def _shard(levels: int) -> Column:
    return F.shiftright("place", levels).alias("shard")


def grow(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """All rounds from the given leaves up to one root per tree; ``largest`` is the size of the largest tree."""
    rounds = [nodes]
    while largest > 1:
        below = rounds[-1].select("tree", "place", "size", "digest", _shard(levels))
        rounds.append(pin(_in_shards(below).mapInArrow(partial(_climb_shards, levels), NODE)))
        largest = -(-largest >> levels)
    return rounds


def prove(rounds: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """Hand the proofs of the trees' roots (tree, proof) down to the leaves of the first round."""
    above = proofs.select("tree", F.lit(0).cast("bigint").alias("shard"), "proof")
    for n in range(max(1, len(rounds) - 1), 0, -1):
        nodes = rounds[n - 1].select("*", _shard(levels))
        dealt = _in_shards(nodes.unionByName(above, allowMissingColumns=True))
        kept = [f for f in dealt.schema.fields if f.name not in ("shard", "proof")]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", proof array<string>"
        found = dealt.mapInArrow(partial(_descend_shards, levels), schema)
        above = found.select("tree", F.col("place").alias("shard"), "proof") if n > 1 else found
    return above


def build_manifest(docs: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "lang",
                   carried: Sequence[str] = (), levels: int = 10) -> DataFrame:
    """Return the id, group and ``carried`` columns of every row with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``digest`` gives a row's digest, mostly a ``row_digest`` of its columns. Leaves
    are ordered by id, groups by name; NULL comes first in both and is a group of its
    own. Equal ids are ordered by digest, so repeated rows don't matter. ``proof``
    lists one step per level: `<` or `>` with the digest to the left or right, or an
    empty text. An empty table gives no rows.

    Texts are only read for their digests. These are sorted once and dealt out in
    shards of ``2 ** levels``, so no group, however large, meets in one task.
    """
    names = {"_group": F.col(group_col), "_id": F.col(id_col), "digest": digest}
    names |= {f"_carried{n}": F.col(c) for n, c in enumerate(carried)}
    leaves = with_global_position(pin(docs.select(*[value.alias(name) for name, value in names.items()])),
                                  F.struct("_group", "_id", "digest"), "_position")
    groups = leaves.groupBy("_group").agg(F.min("_position").alias("_start"), F.count(F.lit(1)).alias("size"))
    groups = pin(with_global_position(pin(groups), F.col("_start"), "tree").withColumnRenamed("_group", "_name"))
    count, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = (leaves.join(groups, F.col("_group").eqNullSafe(F.col("_name")))
             .withColumn("place", F.col("_position") - F.col("_start")).drop("_name", "_start", "_position"))
    rounds = grow(nodes, largest, levels)
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    tops = subroots.select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
                           F.lit(count).cast("bigint").alias("size"), F.col("subroot").alias("digest"))
    above = grow(pin(tops), count, levels)
    root = above[-1].select("digest").first()
    start = docs.sparkSession.range(min(count, 1)).select(F.col("id").alias("tree"), F.array().cast("array<string>").alias("proof"))
    proofs = prove(above, start, levels).select((F.col("place") + 1).alias("tree"), "proof")
    return (prove(rounds, proofs, levels).join(subroots, "tree")
            .select(F.col("_id").alias(id_col), F.col("_group").alias(group_col),
                    *[F.col(f"_carried{n}").alias(c) for n, c in enumerate(carried)], F.col("digest").alias("leaf"),
                    "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "proof"))


def siblings(proof: Column) -> Column:
    """The digests that a proof names, from the leaf upwards."""
    return F.transform(F.filter(proof, lambda step: step != ALONE), lambda step: F.substring(step, 2, 64))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; it equals the manifest's if the row is as it was."""
    def up(digest: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step == ALONE, digest).when(F.startswith(step, F.lit(LEFT)), F.concat(other, digest))
                      .otherwise(F.concat(digest, other)), 256)

    return F.aggregate(proof, leaf, up)
