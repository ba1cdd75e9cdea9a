"""Document quality from a line-labelling conditional random field."""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~!?;:()\"-"
FEATURES = 11


def line_features(line: str, seen: set[str]) -> list[float]:
    """What a line looks like, in any language: shares of its bytes and words, between 0 and about 1."""
    data = line.encode()
    words = data.split()
    size, count = max(1, len(data)), max(1, len(words))
    again = line in seen
    seen.add(line)
    return [1.0,
            math.log1p(len(data)) / 8,
            (len(data) - len(data.translate(None, UPPER))) / size,
            (len(data) - len(data.translate(None, DIGITS))) / size,
            min(1.0, 5 * (len(data) - len(data.translate(None, SYMBOLS))) / size),
            len(set(words)) / count,
            sum(map(eq, words, words[1:])) / count,
            min(2.0, len(data) / count / 10),
            min(1.0, 4 * data.count(b" | ") / count),
            float(data[-1:] in b".!?" and bool(data)),
            float(again and bool(words))]


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One row per line: its own features beside those of the lines before and after; and the line lengths."""
    lines = (text or "").split("\n")
    seen: set[str] = set()
    own = np.array([line_features(line, seen) for line in lines])
    edge = np.zeros((1, FEATURES))
    return (np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]),
            np.array([max(1, len(line)) for line in lines], dtype=float))


class LineField:
    """A linear-chain conditional random field with the labels good and bad."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves  # moves[a, b]: score of label b after label a

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Probability of the label good for every line, by the forward-backward algorithm in log odds."""
        scores = (features @ self.weights).tolist()
        (bb, bg), (gb, gg) = self.moves.tolist()

        def passed(odds: float, bb: float, bg: float, gb: float, gg: float) -> float:
            odds = max(-500.0, min(500.0, odds))
            top = max(0.0, odds)
            bad, good = math.exp(-top), math.exp(odds - top)
            return math.log((bad * math.exp(bg) + good * math.exp(gg)) / (bad * math.exp(bb) + good * math.exp(gb)))

        forward, carry = [], 0.0
        for score in scores:
            forward.append(score + carry)
            carry = passed(forward[-1], bb, bg, gb, gg)
        out, carry = np.zeros(len(scores)), 0.0
        for k in range(len(scores) - 1, -1, -1):
            out[k] = forward[k] + carry
            carry = passed(scores[k] + carry, bb, gb, bg, gg)
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))

    def quality(self, text: str | None) -> float:
        features, lengths = document_features(text)
        return float(np.average(self.marginals(features), weights=lengths))


def train(documents: list[np.ndarray], good: np.ndarray, steps: int = 300, decay: float = 1e-3) -> LineField:
    """Fit the field by gradient ascent; every line takes the label of its document."""
    longest = max(map(len, documents))
    x = np.zeros((len(documents), longest, documents[0].shape[1]))
    there = np.zeros((len(documents), longest))
    for n, rows in enumerate(documents):
        x[n, :len(rows)], there[n, :len(rows)] = rows, 1
    # Documents count alike within each label, and both labels count alike.
    share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) / there.sum(1)
    both = there[:, 1:] * share[:, None]
    theta = np.zeros(x.shape[2] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        scores, moves = x @ theta[:-4], np.exp(theta[-4:].reshape(2, 2))
        state = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
        state[there == 0] = 1
        ahead, back = np.empty_like(state), np.ones_like(state)
        ahead[:, 0] = state[:, 0] / state[:, 0].sum(1, keepdims=True)
        for k in range(1, longest):
            now = state[:, k] * (ahead[:, k - 1] @ moves)
            ahead[:, k] = now / now.sum(1, keepdims=True)
        for k in range(longest - 2, -1, -1):
            now = (state[:, k + 1] * back[:, k + 1]) @ moves.T
            now /= now.sum(1, keepdims=True)
            back[:, k] = np.where(there[:, k + 1, None] > 0, now, 1)
        chance = ahead * back
        chance = chance[:, :, 1] / chance.sum(2)
        pairs = ahead[:, :-1, :, None] * moves * (state * back)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        told = np.zeros((len(documents), 2, 2))
        told[np.arange(len(documents)), good.astype(int), good.astype(int)] = 1
        slope = np.concatenate([
            np.einsum("nl,nlf->f", (good[:, None] - chance) * there * share[:, None], x),
            np.einsum("nl,nlab->ab", both, told[:, None] - pairs).ravel()]) - decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample: int = 4000, lines: int = 48) -> LineField:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    Of each, training sees a run of at most ``lines`` lines, from a place that the
    hash picks. Ids with contradicting labels and NULLs are left out. Only these
    features travel to the driver. Where documents of both labels are missing, there
    is nothing to tell apart, and the model scores every text 0.5.
    """
    order = F.xxhash64("_id")
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).dropna()
              .groupBy("_id").agg(F.min("_label").alias("_label"), F.max("_label").alias("_most"))
              .where("_label = _most").orderBy(order, "_id").limit(sample).select("_id", "_label"))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series, places: pd.Series) -> pd.Series:
        out = []
        for text, place in zip(texts, places):
            rows = document_features(text)[0]
            start = place % max(1, len(rows) - lines + 1)
            out.append(rows[start:start + lines].ravel())
        return pd.Series(out, dtype=object)

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
            .select("_id", "_label", features("_text", F.pmod(order, F.lit(1 << 30))).alias("_x"))
            .orderBy("_id", "_x").limit(2 * sample).toArrow())
    good = np.array(rows["_label"].to_pylist(), dtype=bool)
    if not good.any() or good.all():
        return LineField(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    return train([np.array(x).reshape(-1, 3 * FEATURES) for x in rows["_x"].to_numpy()], good)


def quality_score(text: Column, model: LineField) -> Column:
    """The share of a text, by length, that the model expects to be good lines: 0 to 1.

    NULL counts as an empty text, which is a single empty line.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.quality(t) for t in batch], dtype=float)

    return score(text)
