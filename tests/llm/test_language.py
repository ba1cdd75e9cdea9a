"""Language identification: features against a plain count, and accuracy on held-out documents."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursecat.llm import language


@pytest.mark.parametrize("block", [1 << 20, 7, 3])
def test_buckets_count_every_ngram(monkeypatch, block):
    monkeypatch.setattr(language, "BLOCK", block)
    text = "Ab  ab, 12 ÉÉ!x"
    plain = " ab ab éé x "
    grams = sorted(plain[k:k + n] for n in (1, 2, 3) for k in range(len(plain) - n + 1))
    counts = language.gram_counts(text)
    assert counts.sum() == len(grams) - 1  # the space before the first word is no n-gram of its own
    assert np.count_nonzero(counts) == len(set(grams))
    assert (language.gram_counts("ab  AB; éé -- x") == counts).all()


def test_temperature_finds_the_true_odds():
    pick = np.random.default_rng(1)
    scores = pick.normal(size=(3, 20_000))
    labels = np.array([pick.choice(3, p=column) for column in language.softmax(scores).T])
    assert language.best_temperature(5 * scores, labels) == pytest.approx(5, rel=0.1)


def test_penalty_makes_weights_sparse():
    pick = np.random.default_rng(2)
    examples, labels = [], np.arange(400) % 2
    for label in labels:
        places = np.append(np.sort(pick.choice(np.arange(10, 5000), 30, replace=False)), 6000 + label)
        examples.append((places, np.full(31, 31 ** -0.5)))
    weights = language.follow_the_leader(examples, labels, 2)
    assert weights[0, 6000] > 0 > weights[1, 6000]
    assert 0 < np.count_nonzero(weights) < np.count_nonzero(language.follow_the_leader(examples, labels, 2, lasso=0))


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held))
    out = docs.where(held).select("lang", language.predict_language(F.col("text"), model).alias("p"))
    assert out.select(F.avg((F.col("lang") == F.col("p.language")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    pick = random.Random(4)
    words = {"aa": "bla blu bli blo".split(), "bb": "kro kra kru kri".split()}
    rows = [(k, " ".join(pick.choices(words[lang], k=20)), lang, 1) for k, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(1, rows[1][1], "bb", 1), (None, "bla", "aa", 1), (70, None, "aa", 1), (71, "blu", None, 1), (72, "", "aa", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, _hash int")
    model = language.fit(docs)
    texts = spark.createDataFrame([("Bla, bli!",), (None,), ("",), ("12 %",), ("kra " * 500_000,)], "text string")
    got = texts.select(language.predict_language(F.col("text"), model).alias("p")).select("p.*").collect()
    assert [row["language"] for row in got] == ["aa", "und", "und", "und", "bb"]
    assert [row["score"] for row in got][1:4] == [0.0] * 3 and all(0 <= row["score"] <= 1 for row in got)
    nothing = language.fit(docs.limit(0))
    assert nothing.predict("bla") == ("und", 0.0)
