"""The manifest against a plain tree, on made-up rows; some copies are altered for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from coursecat.llm import manifest
from coursecat.llm.spilling_queue import SpillingQueue

SCHEMA = "doc_id bigint, lang string, text string, tree string, place int, digest string, proof int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests, and for each the siblings from the bottom up."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for n, k in enumerate(at):
            proofs[n] += level[k ^ 1:(k ^ 1) + 1]
            at[n] = k // 2
        level = [digest("".join(level[k:k + 2])) for k in range(0, len(level), 2)]
    return level[0], proofs


def told(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"



def rows_of_languages():
    rows = [(k, "en", f"text {k}") for k in range(45)] + [(k, "fr", None) for k in range(100, 117)]
    rows += [(200, "de", ""), (None, "de", "no id"), (7, "de", "twice"), (7, "de", "twice"), (300, None, "é" * 9), (301, "", "x" * 50_000)]
    return [(*row, "clash", 5, "clash", 5) for row in rows]


@pytest.mark.parametrize("levels", [10, 2])
def test_manifest_equals_plain_tree(spark, levels):
    rows = rows_of_languages()
    order = lambda v: (v is not None, v if v is not None else 0)
    groups = {}
    for k, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((order(k), digest(told(k) + told(lang) + told(text))))
    subroots, proofs = {}, {}
    for lang, leaves in groups.items():
        subroots[lang], found = plain_tree([leaf for _, leaf in sorted(leaves)])
        for (_, leaf), proof in zip(sorted(leaves), found):
            proofs.setdefault(leaf, []).append(proof)
    names = sorted(subroots, key=lambda v: (v is not None, (v or "").encode()))
    root, above = plain_tree([subroots[name] for name in names])
    docs = spark.createDataFrame(rows, SCHEMA)
    out = manifest.build_manifest(docs, manifest.row_digest("doc_id", "lang", "text"), carried=["place"], levels=levels)
    assert out.columns == ["doc_id", "lang", "place", "leaf", "subroot", "root", "proof"]
    got = out.select("*", manifest.siblings(F.col("proof")).alias("siblings"),
                     manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
                     manifest.folded_root(F.sha2(F.lit("altered"), 256), F.col("proof")).alias("altered")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row["root"], row["subroot"], row["folded"], row["place"]) == (root, subroots[row["lang"]], root, 5)
        assert row["altered"] != root
        assert row["siblings"] in [p + above[names.index(row["lang"])] for p in proofs[row["leaf"]]]


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "en", "only")], "doc_id bigint, lang string, text string")
    row = manifest.build_manifest(docs, manifest.row_digest("text")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("4:only") and row["proof"] == []
    assert manifest.build_manifest(docs.limit(0), manifest.row_digest("text")).count() == 0


def test_queue_spills_and_keeps_order():
    queue, expected = SpillingQueue(held=10, block=3), []
    for k in range(200):
        queue.push((k * 37 % 101, k))
        expected.append((k * 37 % 101, k))
        if k % 3 == 0:
            expected.sort()
            assert queue.first() == expected[0]
            assert queue.pop() == expected.pop(0)
    assert queue._runs
    assert [queue.pop() for _ in expected] == sorted(expected)
    assert not queue
