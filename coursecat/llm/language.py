"""Language of texts: sparse multinomial logistic regression on TF-IDF weighted character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BITS = 16
LONGEST = 3
BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE = 32
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket of n-grams occurs in a text, or None if it has no letter.

    Case does not matter, and whatever stands between two words counts as one space.
    Long texts are read in blocks, so memory does not grow with them.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.zeros(1 << BITS, dtype=np.int64)
    tail, any_letter = np.full(1, SPACE, dtype=np.uint64), False
    for start in range(0, len(codes) + 1, BLOCK):
        block = codes[start:start + BLOCK]
        letter = _letters()[block]
        any_letter |= bool(letter.any())
        plain = np.where(letter, block, SPACE).astype(np.uint64)
        if start + BLOCK > len(codes):
            plain = np.append(plain, np.uint64(SPACE))
        before = np.concatenate((tail[-1:], plain[:-1]))
        plain = plain[(plain != SPACE) | (before != SPACE)]
        joined, value = np.concatenate((tail, plain)), np.zeros(len(plain), dtype=np.uint64)
        for size in range(1, LONGEST + 1):
            # The n-grams that end in this block; the first ones reach back into the one before.
            skip = max(0, size - len(tail) - 1)
            ends = np.arange(len(tail) + skip, len(joined))
            value = value[len(value) - len(ends):] * MIX + joined[ends - (size - 1)] + np.uint64(size)
            counts += np.bincount((value * MIX) >> np.uint64(64 - BITS), minlength=1 << BITS)
        tail = joined[-max(1, LONGEST - 1):]
    return counts if any_letter else None


def weighted(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their TF-IDF weights, scaled to length 1."""
    places = np.flatnonzero(counts)
    values = (1 + np.log(counts[places])) * rarity[places]
    return places, values / max(1e-12, float(np.sqrt(values @ values)))


@dataclass
class LanguageModel:
    """Weights per language and bucket, the rarity of each bucket, and the temperature of the scores."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = gram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        places, values = weighted(counts, self.rarity)
        chances = softmax(self.weights[:, places] @ values / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=0))
    return raised / raised.sum(axis=0)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, rounds: int = 4,
                      rate: float = 2.0, lasso: float = 0.02, ridge: float = 0.1) -> np.ndarray:
    """Weights by follow-the-regularised-leader: per-coordinate steps, with an absolute and a squared penalty."""
    pull, square = np.zeros((classes, 1 << BITS)), np.zeros((classes, 1 << BITS))

    def solved(pull: np.ndarray, square: np.ndarray) -> np.ndarray:
        return -np.sign(pull) * np.maximum(np.abs(pull) - lasso, 0) / ((1 + np.sqrt(square)) / rate + ridge)

    order = np.random.default_rng(0)
    for _ in range(rounds):
        for n in order.permutation(len(examples)):
            places, values = examples[n]
            weights = solved(pull[:, places], square[:, places])
            wrong = softmax(weights @ values)
            wrong[labels[n]] -= 1
            slope = wrong[:, None] * values
            grown = square[:, places] + slope ** 2
            pull[:, places] += slope - (np.sqrt(grown) - np.sqrt(square[:, places])) / rate * weights
            square[:, places] = grown
    return solved(pull, square)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores (classes x examples) that makes the true labels likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[labels, np.arange(len(labels))] + 1e-12).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs; bucket -1 counts the texts."""
    found, texts = np.zeros(1 << BITS, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            counts = gram_counts(text.as_py())
            if counts is not None:
                found += counts > 0
                texts += 1
    places = np.flatnonzero(found)
    yield pa.RecordBatch.from_pydict({"bucket": np.append(places, -1), "n": np.append(found[places], texts)})


def bucket_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all texts (one column)."""
    counts = texts.mapInArrow(_document_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros((1 << BITS) + 1)
    found[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
        sample: int = 4000) -> LanguageModel:
    """Train on documents of known language.

    Document frequencies come from all of them. The weights are fitted on at most
    ``sample`` different texts (20 per language at least), the same number for each
    language as far as there are, chosen by a hash of the text. A fifth of these sets
    the temperature instead. Rows without id, text or language are left out; without
    any others, the model knows no language and answers `und`.
    """
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(language_col).alias("_lang")).dropna()
    known = known.withColumn("_hash", F.xxhash64("_text"))
    texts = dict(known.groupBy("_lang").agg(F.approx_count_distinct("_hash")).orderBy("_lang").collect())
    languages = list(texts)
    rarity = bucket_rarity(known.select("_text"))
    share = max(20, sample // max(1, len(languages)))
    # Hashes are even, so a bound leaves about twice the texts wanted, and no window sees a whole language.
    bounds = known.sparkSession.createDataFrame(
        [(name, min(1.0, 2 * share / max(1, count))) for name, count in texts.items()], "_lang string, _bound double")
    first = Window.partitionBy("_lang").orderBy("_hash", "_id")
    chosen = (known.join(F.broadcast(bounds), "_lang").where(F.pmod("_hash", F.lit(1 << 30)) <= F.col("_bound") * (1 << 30))
              .groupBy("_lang", "_hash").agg(F.min("_id").alias("_id"))
              .withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= share))

    @F.pandas_udf("struct<places:array<int>,weights:array<float>>")
    def vectors(texts: pd.Series) -> pd.DataFrame:
        rows = [([], []) if (counts := gram_counts(t)) is None else weighted(counts, rarity) for t in texts]
        return pd.DataFrame({"places": [p for p, _ in rows], "weights": [w for _, w in rows]})

    rows = (known.join(F.broadcast(chosen), ["_lang", "_hash", "_id"]).dropDuplicates(["_lang", "_hash"])
            .select("_lang", "_place", "_hash", vectors("_text").alias("_x")).where(F.size("_x.places") > 0)
            .select("_lang", "_place", "_x.places", "_x.weights").orderBy("_lang", "_place").toArrow())
    labels = np.array([languages.index(name) for name in rows["_lang"].to_pylist()], dtype=int)
    examples = list(zip(rows["places"].to_numpy(), rows["weights"].to_numpy()))
    aside = rows["_place"].to_numpy() % 5 == 0
    weights = follow_the_leader([e for e, a in zip(examples, aside) if not a], labels[~aside], len(languages))
    tried = [weights[:, p] @ v for (p, v), a in zip(examples, aside) if a]
    temperature = best_temperature(np.array(tried).T, labels[aside])
    return LanguageModel(languages, weights.astype(np.float32), rarity, temperature)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """The likeliest language of a text and its probability, as a struct (language, score).

    NULL texts and texts without a letter get `und` and 0.
    """
    @F.pandas_udf("struct<language:string,score:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["language", "score"])

    return predict(text)
