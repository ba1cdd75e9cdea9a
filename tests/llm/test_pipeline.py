"""The cleaning pipeline on small made-up tables with odd rows among them, and on empty ones."""

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, _id int, n_lines int, item int"
PASSAGE = "which of these seven rivers crosses the old border twice before it meets the northern sea"


def saved(spark, folder, docs, labels, items):
    tables = {"documents": (docs, DOCS), "labels": (labels, "doc_id bigint, quality int, toxic int"),
              "benchmark": (items, "item_id bigint, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def after_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/after-{number}")
        docs = spark.read.parquet(f"{folder}/after-{number}")
        out.append(docs)
    return out


def row(doc_id, text):
    return doc_id, text, None, "web", None, "x", 1, 2, 3


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = [a + b for a in "ba lo mi ter an vo".split() for b in "sen dor ka li ne rus".split()]
    prose = lambda: "\n".join(" ".join(pick.choices(words, k=12)).capitalize() + "." for _ in range(5))
    junk = lambda: "\n".join(" | ".join(pick.choices(words, k=12)) for _ in range(5))
    return {k: prose() if k % 2 else junk() for k in range(120)}


def test_stages_act_on_what_is_left(spark, scratch, texts):
    shared = "Subscribe to our weekly letter today."
    own = {k: f"{texts[k]}\n{shared}" if k in (1, 3, 5) else texts[k] for k in texts}
    odd = [row(200, texts[7]), row(201, f"{texts[9]}\n{PASSAGE}"), row(202, None), row(203, ""), row(None, texts[11]),
           row(13, texts[13]), row(204, (texts[15] + "\n") * 2000)]
    folder = saved(spark, scratch, [row(k, t) for k, t in own.items()] + odd,
                   [(k, k % 2, None) for k in texts] + [(None, 1, None)], [(1, PASSAGE), (None, None)])
    good, lines, single, clean, tokens = after_each_stage(spark, folder)
    for docs in (good, lines, single, clean):
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    ids = lambda docs: {r[0] for r in docs.select("doc_id").collect()}
    prose = {k for k in texts if k % 2}
    assert prose | {200, 201, None} <= ids(good) and not {k for k in texts if k % 2 == 0} & ids(good)
    assert lines.count() == good.count()
    holders = {r[0] for r in lines.where(lines["text"].contains(shared)).collect()}
    assert holders == {5}
    assert prose <= ids(single) | {7} and len({7, 200} & ids(single)) == 1
    assert single.where("doc_id = 13").count() == 1
    assert ids(single) - ids(clean) == {201}
    assert ids(tokens) == ids(clean) and tokens.count() == clean.count()


def test_empty_tables_pass_through(spark, scratch):
    folder = saved(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
    assert [docs.count() for docs in after_each_stage(spark, folder)] == [0] * 5
