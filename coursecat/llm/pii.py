"""Personal data and secrets in texts: fixed patterns, and a classifier that learns from weak labelers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from coursecat.operators.pinning import pin

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
# Phone numbers without a country code: with an area code in brackets, or with dots between three groups or more.
LOCAL_PHONE = re.compile(r"(?<![0-9])(?:(?:[0-9]{1,3}[ .-]?)?\([0-9]{1,5}\)[ .-]?[0-9]++(?:[ .-]?[0-9]++)*+"
                         r"|[0-9]{1,5}(?:\.[0-9]{2,}+){2,}+)")
SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+")
KINDS = ("email", "ip", "card", "phone", "number", "secret")

# Words before personal numbers and secrets, and words before harmless ones.
TELLTALE = re.compile(r"(?i)\b(?:token|secret|key|password|passwd|pwd|bearer|auth|card|visa|mastercard|iban|account|"
                      r"phone|tel|mobile|call|fax|ssn|passport|licen[cs]e no|id)\b\W*$")
HARMLESS = re.compile(r"(?i)\b(?:version|v|isbn|issn|doi|page|figure|table|chapter|section|year|copyright|commit|sha|"
                      r"order|item|build|license|licensed)\b\W*$")
LABELERS = 6
TRAITS = 9


def luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """All matches of the fixed patterns, by kind and then by place. Kinds may overlap each other."""
    out, low = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            out.append(("email", start, match.end()))
        low = match.end() if match else at + 1
        at = text.find("@", low)
    for match in ADDRESS.finditer(text):
        parts = (part.lstrip("0") for part in match.group().split("."))
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            out.append(("ip", *match.span()))
    for match in DIGITS.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(c in string.digits for c in match.group()) <= 15:
            out.append(("phone", *match.span()))
    return out


def votes_and_traits(text: str, kind: str, start: int, end: int) -> tuple[int, int]:
    """How the labelers vote on a candidate, and what the classifier sees of it.

    A vote is 0 (no opinion), 1 (harmless) or 2 (personal), one digit each in base
    3: two patterns for the shape, two word lists, and two looks at the context.
    """
    span, before = text[start:end], text[max(0, start - 24):start]
    digits = sum(c in string.digits for c in span)
    alone = before[-1:] in " \n\t\"'=:(" and text[end:end + 1] in " \n\t\"').,;:"
    hexadecimal = not set(span.lower()) - set("0123456789abcdef")
    assigned = bool(re.search(r"[=:]\s*[\"']?$", before))
    crowded = len(re.findall(r"[0-9]{2,}", text[max(0, start - 40):start] + " " + text[end:end + 40])) >= 4
    if kind == "number":
        personal_shape = 13 <= digits <= 19 or "(" in span or "." in span
    else:
        personal_shape = hexadecimal and len(span) in (32, 40, 64)
    harmless_shape = len(set(span)) <= 4 or "//" in span or sum(map(span.count, "-_/")) >= 4
    votes = (2 if personal_shape else 0, 1 if harmless_shape else 0, 2 if TELLTALE.search(before) else 0,
             1 if HARMLESS.search(before) else 0, 2 if assigned else 0, 1 if crowded else 2 if alone else 0)
    traits = (kind == "secret", len(span) >= 32, digits >= 13, digits * 2 >= len(span), hexadecimal, assigned, alone, crowded,
              harmless_shape)
    return sum(v * 3 ** k for k, v in enumerate(votes)), sum(int(t) << k for k, t in enumerate(traits))


def long_numbers(text: str) -> list[tuple[str, int, int]]:
    """Long runs of digits and phone numbers by place, without those that lie within another."""
    spans = [m.span() for m in DIGITS.finditer(text) if m.end() - m.start() >= 9]
    for match in LOCAL_PHONE.finditer(text):
        # Eight digits with dots are dates.
        if (7 if "(" in match.group() else 9) <= sum(c in string.digits for c in match.group()) <= 15:
            spans.append(match.span())
    out, reach = [], 0
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if end > reach:
            out.append(("number", start, end))
            reach = end
    return out


def all_spans(text: str | None) -> list[dict]:
    """Base spans, then candidates for further ones, which overlap none of the former."""
    if not text or not TELLING.search(text):
        return []
    base = base_spans(text)
    out = [{"kind": k, "start": a, "end": b, "votes": -1, "traits": -1} for k, a, b in base]
    taken = sorted((a, b) for _, a, b in base)
    numbers = long_numbers(text)
    secrets = [("secret", *m.span()) for m in SECRET.finditer(text)
               if re.search("[0-9]", m.group()) and re.search("[A-Za-z]", m.group())]
    starts = np.array([a for a, _ in taken], dtype=np.int64)
    ends = np.maximum.accumulate(np.array([b for _, b in taken], dtype=np.int64)) if taken else starts
    inside = 0
    for kind, a, b in [*numbers, *secrets]:
        before = int(np.searchsorted(starts, b))
        if before and ends[before - 1] > a:
            continue
        if kind == "number":
            while inside < len(secrets) and secrets[inside][2] <= a:
                inside += 1
            if inside < len(secrets) and secrets[inside][1] < b:
                continue  # digits within a secret
        votes, traits = votes_and_traits(text, kind, a, b)
        out.append({"kind": kind, "start": a, "end": b, "votes": votes, "traits": traits})
    return out


def expected_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates with each pattern of votes are personal, by expectation-maximisation.

    Every labeler has a chance of each vote for personal and for harmless spans,
    estimated from the agreement between labelers; it starts from their majority.
    """
    given = votes[:, None] // 3 ** np.arange(LABELERS) % 3
    truth = np.clip(0.5 + ((given == 2).sum(1) - (given == 1).sum(1)) / (LABELERS + 1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([(1 - truth) * counts, truth * counts])
        chance = np.log(weight.sum(1) + 1) - np.log(counts.sum() + 2)
        score = np.repeat(chance[:, None], len(votes), axis=1)
        for k in range(LABELERS):
            seen = np.stack([weight[:, given[:, k] == v].sum(1) for v in range(3)], axis=1) + 1
            score += np.log(seen / seen.sum(1, keepdims=True))[:, given[:, k]]
        truth = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
    return truth


def train_classifier(traits: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic regression of the expected truth on the traits; gives the probability for every set of traits."""
    every = np.arange(1 << TRAITS)[:, None] >> np.arange(TRAITS) & 1
    every = np.hstack([every, np.ones((len(every), 1))])
    x, weights = every[traits], np.zeros(TRAITS + 1)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights += 2 * ((truth - guess) * counts @ x / max(1, counts.sum()) - 1e-4 * weights)
    return 1 / (1 + np.exp(-every @ weights))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Return id and ``spans`` (array<struct<kind, start, end, base>>) for every row, in code points, end exclusive.

    Spans of the fixed patterns are always there. Long numbers and secrets besides
    them count if a classifier gives them a probability of ``least``. It is trained
    on the whole corpus without labels: labelers vote on every candidate, the
    number of candidates with each combination of votes and traits (fixed in
    number, whatever the corpus) tells how reliable each labeler is, and the
    classifier learns the outcome from the traits. NULL and empty texts have none.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,votes:int,traits:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([all_spans(t) for t in batch], dtype=object)

    found = pin(docs.select(F.col(id_col), spans(F.col(text_col)).alias("spans")))
    seen = (found.select(F.inline("spans")).where("votes >= 0").groupBy("votes", "traits")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("votes", "traits").toPandas())
    personal: list[int] = []
    if len(seen):
        votes, traits, counts = (seen[c].to_numpy(dtype=np.int64) for c in ("votes", "traits", "n"))
        chances = train_classifier(traits, expected_truth(votes, counts), counts)
        personal = [int(t) for t in np.unique(traits) if chances[t] >= least]
    good = F.array(*map(F.lit, personal)) if personal else F.array().cast("array<int>")
    kept = F.filter("spans", lambda s: (s["votes"] < 0) | F.array_contains(good, s["traits"]))
    return found.select(id_col, F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), (s["votes"] < 0).alias("base"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
