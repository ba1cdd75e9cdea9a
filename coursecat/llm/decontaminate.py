"""Find documents that contain benchmark passages, also with their parts reordered."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType

# ASCII characters that are no letters, digits or underscores become spaces, and so do other marks.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() or b == 95 else 32 for b in range(256))
MARKS = re.compile(r"[^\w\x00-\x7f]+")
# Scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_list(text: str | None) -> list[bytes]:
    """The lower-cased words of a text: runs of letters, digits and underscores, or single characters
    in scripts that put no spaces between words."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", MARKS.sub(" ", text))
    return text.encode().translate(PLAIN).split()


class RollingHashes:
    """Karp-Rabin values of all windows of a sequence of numbers, of any size, from one pass over it."""

    def __init__(self, numbers: np.ndarray):
        powers = np.concatenate(([np.uint64(1)], np.cumprod(np.full(len(numbers), BASE))))
        mixed = (numbers ^ (numbers << np.uint64(31))) * BACK
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed * powers[:-1])))
        self.back = np.concatenate(([np.uint64(1)], np.cumprod(np.full(len(numbers), BACK))))

    def of(self, size: int) -> np.ndarray:
        count = max(0, len(self.sums) - size)
        return (self.sums[size:] - self.sums[:count]) * self.back[:count]


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: the longest common runs of ``least`` numbers or more, none overlapping another.

    The longest run among numbers not yet marked is found by halving the range of
    sizes, each tried by Karp-Rabin. All runs of that size are marked, the first in
    the item with the first free one in the text, and the search goes on below it.
    Returns (item position, text position, length).
    """
    hashes = RollingHashes(item), RollingHashes(text)
    used = np.zeros(len(item), bool), np.zeros(len(text), bool)
    tiles: list[tuple[int, int, int]] = []

    def free(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Start and hash of every window without marks, in the item and in the text."""
        out = []
        for h, u in zip(hashes, used):
            marks = np.concatenate(([0], np.cumsum(u)))
            starts = np.flatnonzero(marks[size:] == marks[:max(0, len(marks) - size)])
            out.append((starts, h.of(size)[starts]))
        return out

    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most  # the longest run has more than ``low`` numbers, if there is any, and at most ``high``
        while low < high:
            size = (low + high + 1) // 2
            (_, ours), (_, theirs) = free(size)
            low, high = (size, high) if np.isin(ours, theirs).any() else (low, size - 1)
        if low < least:
            break
        (starts, ours), (places, theirs) = free(low)
        shared = np.isin(theirs, ours)
        waiting = defaultdict(list)
        for j, value in zip(places[shared][::-1].tolist(), theirs[shared][::-1].tolist()):
            waiting[value].append(j)
        for i, value in zip(starts.tolist(), ours.tolist()):
            if value not in waiting or used[0][i] or used[0][i + low - 1]:
                continue
            there = waiting[value]
            while there and (used[1][there[-1]] or used[1][there[-1] + low - 1]):
                there.pop()
            if there and np.array_equal(item[i:i + low], text[there[-1]:there[-1] + low]):
                j = there.pop()
                used[0][i:i + low] = used[1][j:j + low] = True
                tiles.append((i, j, low))
        most = low - 1
    return tiles


class PassageIndex:
    """The words of a block of benchmark items and the places of their word windows.

    Items with fewer than ``least`` words have one window, the whole item.
    """

    def __init__(self, texts: list[str | None], least: int, coverage: float):
        self.least, self.coverage = least, coverage
        self.words: dict[bytes, int] = {}
        self.items = [np.array([self.words.setdefault(w, len(self.words) + 1) for w in word_list(t)], dtype=np.uint64)
                      for t in texts]
        self.windows = {}
        for size in {min(least, len(item)) for item in self.items} - {0}:
            hashes = [RollingHashes(item).of(size) if min(least, len(item)) == size else np.zeros(0, np.uint64)
                      for item in self.items]
            flat = np.concatenate(hashes)
            owners = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            places = np.concatenate([np.arange(len(h)) for h in hashes])
            order = np.argsort(flat, kind="stable")
            self.windows[size] = flat[order], owners[order], places[order]

    def leaks(self, text: str | None) -> list[tuple[int, float, int]]:
        """Items of which tiles cover at least the wanted share of words: number, share, tiles."""
        get = self.words.get
        numbers = np.array([get(w, 0) for w in word_list(text)], dtype=np.uint64)
        unknown = np.concatenate(([0], np.cumsum(numbers == 0)))
        rolling, found = None, []
        for size, (known, owners, places) in self.windows.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:max(0, len(unknown) - size)])
            if not len(starts):
                continue
            rolling = rolling or RollingHashes(numbers)
            hashes = rolling.of(size)[starts]
            different = np.unique(hashes)
            low, high = (np.searchsorted(known, different, side) for side in ("left", "right"))
            met = np.concatenate([np.zeros(0, np.int64), *[np.arange(a, b) for a, b in zip(low, high) if b > a]])
            for n in np.unique(owners[met]):
                item, mine = self.items[n], met[owners[met] == n]
                reach = np.zeros(len(item) + 1, dtype=np.int64)
                np.add.at(reach, places[mine], 1)
                np.add.at(reach, places[mine] + size, -1)
                if np.count_nonzero(np.cumsum(reach)) < self.coverage * len(item):
                    continue  # the windows themselves do not cover enough of the item
                tiles = tile(item, _near(numbers, starts[np.isin(hashes, known[mine])], size), size)
                share = sum(length for _, _, length in tiles) / len(item)
                if share >= self.coverage:
                    found.append((int(n), share, len(tiles)))
        return sorted(found)


def _near(numbers: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The numbers in the given windows; whatever lies between two of them becomes a single 0."""
    inside = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + size, -1)
    inside = np.cumsum(inside)[:-1] > 0
    edge = np.concatenate(([False], inside[:-1])) & ~inside
    return np.where(inside, numbers, np.uint64(0))[inside | edge]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list]:
    """The benchmark's rows in groups of about ``block_chars`` characters, each small enough for every task."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    count = 1 + int(chars // block_chars)
    for k in range(count):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k).orderBy("item", "text").collect()


def _leaks_udf(spark, index: PassageIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item:int,coverage:double,tiles:int>>")
    def leaks(batch: pd.Series) -> pd.Series:
        return pd.Series([[{"item": n, "coverage": share, "tiles": tiles} for n, share, tiles in shared.value.leaks(t)]
                          for t in batch], dtype=object)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_words: int = 5,
               coverage: float = 0.8, block_chars: int = 20_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item whose words the document holds.

    Returns the id and item columns, ``coverage`` (the share of the item's words
    in common runs of at least ``min_words`` words, in any order) and ``tiles``
    (the number of runs), where coverage reaches the threshold. Letter case,
    punctuation and white space do not matter. An item of fewer than ``min_words``
    words is found where it stands as a whole. In scripts that put no spaces between
    words, each character counts as one. NULL texts and items without a word match
    nothing; repeated rows give repeated pairs.

    The benchmark is a query set: it goes to every task in blocks of
    ``block_chars`` characters, and documents are read in place, never shuffled.
    """
    found = None
    for rows in _blocks(benchmark, item_col, item_text_col, block_chars):
        leaks = _leaks_udf(docs.sparkSession, PassageIndex([r["text"] for r in rows], min_words, coverage))
        schema = benchmark.select(F.col(item_col).alias("_item_id")).schema.add("item", IntegerType())
        names = docs.sparkSession.createDataFrame([(r["item"], n) for n, r in enumerate(rows)], schema)
        pairs = (docs.select(F.col(id_col), F.inline(leaks(F.col(text_col))))
                 .join(F.broadcast(names), "item").select(id_col, F.col("_item_id").alias(item_col), "coverage", "tiles"))
        found = pairs if found is None else found.unionByName(pairs)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text",
                      min_words: int = 5, coverage: float = 0.8, block_chars: int = 20_000_000) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_leaks`` finds nothing, without a shuffle."""
    for rows in _blocks(benchmark, item_text_col, item_text_col, block_chars):
        leaks = _leaks_udf(docs.sparkSession, PassageIndex([r["text"] for r in rows], min_words, coverage))
        docs = docs.where(F.size(leaks(F.col(text_col))) == 0)
    return docs
