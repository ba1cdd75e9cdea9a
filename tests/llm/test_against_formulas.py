"""Fingerprints, line labels and trust between hosts, each against its definition written out plainly."""

import itertools
import re

import numpy as np
import pytest
import xxhash

from coursecat.llm import quality, simhash, url_filter


def plain_fingerprint(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "two words", "A b c", "a b c d", "a a a a a a", "ÉTÉ été   x y",
                                  "\x1c\x85 odd\vspaces\fhere", "long text of many words " * 20_000])
def test_fingerprints_follow_their_definition(text):
    assert simhash.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


def test_fingerprints_of_long_texts_sum_up_pieces(monkeypatch):
    text = " ".join(map(str, range(1000)))
    whole = simhash.fingerprint(text)
    for size in (1, 7, 998, 999):
        monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", size)
        assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize("lines", [1, 2, 5, 8])
def test_line_marginals_equal_sums_over_all_labellings(lines):
    random = np.random.default_rng(lines)
    features, weights, moves = random.normal(size=(lines, 4)), random.normal(size=4) * 2, random.normal(size=(2, 2)) * 2
    good, total = np.zeros(lines), 0.0
    for labels in itertools.product((0, 1), repeat=lines):
        weight = np.exp(features @ weights @ np.array(labels) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        good += weight * np.array(labels)
        total += weight
    assert np.allclose(quality.LineField(weights, moves).marginals(features), good / total)


def test_trust_spreads_like_plain_page_rank(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 4), ("e", "a", 1)]  # d passes nothing on
    seeds = {"a": 1.0, "e": 0.5}
    ranks = dict(seeds)
    for _ in range(7):
        after = {host: 0.2 * rank for host, rank in seeds.items()}
        for source, target, pages in links:
            out = sum(n for s, _, n in links if s == source)
            after[target] = after.get(target, 0) + 0.8 * ranks.get(source, 0) * pages / out
        ranks = after
    got = url_filter.spread(spark.createDataFrame(links, "source string, target string, pages long"),
                            spark.createDataFrame(list(seeds.items()), "host string, rank double"), rounds=7, damping=0.8)
    assert {r.host: round(r["rank"], 12) for r in got.collect()} == {host: round(rank, 12) for host, rank in ranks.items()}
