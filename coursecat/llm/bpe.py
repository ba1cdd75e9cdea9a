"""Byte-pair encoding that encodes passages shared between documents once."""

from __future__ import annotations

import os
import string
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
ROLL = np.uint64(0x9E3779B97F4A7C15)
MARKS = string.punctuation
# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = [b for b in range(256) if b not in PRINTED]
BYTE_LETTERS = "".join(chr(b) if b in PRINTED else chr(256 + OTHERS.index(b)) for b in range(256))
# One in so many white-space positions ends a chunk.
MEAN_WORDS_BITS = 7
# Slots of each of the two tables that remember which chunk hashes occur more than once.
SKETCH_BITS = 26
CACHED_WORDS = 100_000
ROWS_AT_ONCE = 200


class WordCache:
    """Encodes texts with a tokenizer, each word once while it stays cached.

    Where a tokenizer treats words between white space independently, a text's
    tokens are those of its words in order; others encode each text as a whole.
    Likewise, where letters and the punctuation after them are independent, plain
    words skip the tokenizer's slow normalisation. Both are tried out on loading.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.by_word = all(self._whole(p) == [i for w in p.encode().split() for i in self._whole(w.decode())]
                           for p in ("a b", "one  two", " x\n'y z", "1 2\t.", "\u00e9 \u0301e \x0b<|endoftext|> s"))
        self.plain = self.by_word and all(
            self._whole(w + mark) == [*self._letters(w), *self._whole(mark)]
            for w in ("Word", "s", "LL", "unbelievably", "endoftext", "\u00c9t\u00c9", "Stra\u00dfe", "\u00f1and\u00fa")
            for mark in ("", ",", "'", "...", "!?)", "|>"))

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(charmap_decode(word.lower().encode(), "strict", BYTE_LETTERS)[0])]

    def _learn(self, word: bytes) -> bytes:
        ids = self.words.get(word) or self.older.get(word)
        if ids is None:
            text = word.decode()
            stem = text.rstrip(MARKS)
            # Letters below U+0130 have one lower-case form and are never composed of several characters.
            if not self.plain or not stem.isalpha() or max(stem) >= "\u0130":
                ids = array("i", self._whole(text)).tobytes()
            elif len(stem) < len(text):
                ids = self._learn(stem.encode()) + self._learn(text[len(stem):].encode())
            else:
                ids = array("i", self._letters(text)).tobytes()
        if len(self.words) >= CACHED_WORDS:
            self.words, self.older = {}, self.words
        self.words[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        if not self.by_word:
            return np.array(self._whole(text or ""), dtype=np.int32)
        words = (text or "").encode().split()
        found = [*map(self.words.get, words)]
        if None in found:
            found = [self._learn(w) if ids is None else ids for w, ids in zip(words, found)]
        return np.frombuffer(b"".join(found), dtype=np.int32)


@lru_cache(maxsize=2)
def word_cache(path: str) -> WordCache:
    return WordCache(path)


@lru_cache(maxsize=1)
def decoder(path: str) -> Callable[[np.ndarray], str]:
    """The tokenizer's own decoding; one that only joins tokens by spaces is done from a plain list of them."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values())
    tokens = [tokenizer.id_to_token(k) or "" for k in range(size)]
    return lambda ids: " ".join(map(tokens.__getitem__, ids.tolist()))


def chunks(text: str | None) -> list[bytes]:
    """Cut the UTF-8 text before white space where the hash of a window rolling over it says so.

    The window holds the 16 bytes before the cut. So cuts depend on nearby content
    alone, and a passage that documents share is cut alike wherever it stands.
    """
    data = (text or "").encode()
    spaces = np.flatnonzero(WHITE[np.frombuffer(data, dtype=np.uint8)])
    spaces = spaces[spaces >= 16]
    if not len(spaces):
        return [data]
    halves = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    mixed = (halves[spaces - 16] * ROLL + halves[spaces - 8]) * ROLL
    cuts = spaces[mixed >> np.uint64(64 - MEAN_WORDS_BITS) == 0].tolist()
    return [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)])]


def repaired(parts: list[bytes], encode: Callable[[str], np.ndarray]) -> list[bytes]:
    """Merge neighbouring chunks until encoding them apart agrees with encoding them together.

    Tokens can only differ at a join, so the words on both sides of it are
    encoded together and apart; where the results differ, the join goes and the
    merged chunk is held against the next one.
    """
    out = parts[:1]
    for part in parts[1:]:
        left, right = out[-1][-256:].split(), part[:256].split()
        if left and right:
            a, b = left[-1].decode(errors="ignore"), right[0].decode(errors="ignore")
            gap = part[:len(part) - len(part.lstrip())].decode()
            if list(encode(a + gap + b)) != [*encode(a), *encode(gap + b)]:
                out[-1] += part
                continue
        out.append(part)
    return out


def _slots(parts: list[bytes]) -> np.ndarray:
    """Two slots per chunk, one in each table."""
    hashes = np.array([xxhash.xxh3_64_intdigest(p) for p in parts], dtype=np.uint64)
    high, low = hashes >> np.uint64(64 - SKETCH_BITS), hashes & np.uint64((1 << SKETCH_BITS) - 1)
    return np.stack([high, low + np.uint64(1 << SKETCH_BITS)]).astype(np.int64)


def repeated_slots(texts: DataFrame) -> np.ndarray:
    """Two tables of 2**SKETCH_BITS bits, set where more than one chunk of the corpus falls.

    Their size is fixed. A chunk with a slot that is not set occurs once for
    certain; others may be shared, and are looked up exactly. In a corpus with
    many more chunks than slots all of them are looked up.
    """
    @F.pandas_udf("array<int>")
    def slots(batch: pd.Series) -> pd.Series:
        return pd.Series([_slots(chunks(t)).ravel().astype(np.int32) for t in batch], dtype=object)

    slot = F.col("slot")
    words = (texts.select(F.explode(slots(F.col(texts.columns[0]))).alias("slot"))
             .groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, slot & 63))").alias("bits")).toArrow())
    bitmap = np.zeros(2 << (SKETCH_BITS - 6), dtype=np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def packed(ids: np.ndarray) -> bytes:
    """Token ids as bytes, two for each where that is enough; the first byte tells."""
    return b"\2" + ids.astype("<u2").tobytes() if not len(ids) or ids.max() < 65536 else b"\4" + ids.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="<u2" if data[0] == 2 else np.int32, offset=1).astype(np.int32)


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, since tokens take several times the memory of their text."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     decode: bool = False) -> DataFrame:
    """Encode every text as the tokenizer file says, without adding special tokens.

    Returns the id and ``token_ids`` (array<int>) for each row; NULL and empty
    texts have no tokens. The tokens equal those of encoding each text whole.
    With ``decode``, adds what ``decode_documents`` would, in the same Python
    workers where possible.

    Texts are cut into content-defined chunks. A document whose chunks occur
    nowhere else is encoded where it is read. Chunks of the others are gathered by
    their 128-bit hash, encoded once each, and joined back in order; joins at
    which the tokens would differ have been removed before.
    """
    context = docs.sparkSession.sparkContext
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body"))
    seen = context.broadcast(repeated_slots(rows.select("body")))

    def shares(parts: list[bytes]) -> bool:
        slots = _slots(parts)
        return bool(np.any(np.all(seen.value[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1), axis=0)))

    def encode_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_cache(tokenizer_file).encode
        for rows in in_pieces(batches):
            texts = rows["body"].to_pylist()
            alone = [k for k, text in enumerate(texts) if not shares(chunks(text))]
            yield finished(rows["id"].take(pa.array(alone, pa.int32())), [encode(texts[k]) for k in alone])

    def shared_parts(text: str) -> list[bytes]:
        parts = chunks(text)
        return repaired(parts, word_cache(tokenizer_file).encode) if shares(parts) else []

    @F.pandas_udf("array<binary>")
    def part_keys(batch: pd.Series) -> pd.Series:
        return pd.Series([[xxhash.xxh3_128_digest(p) for p in shared_parts(t)] for t in batch], dtype=object)

    @F.pandas_udf("array<struct<key:binary,part:string>>")
    def part_texts(batch: pd.Series) -> pd.Series:
        known: set[bytes] = set()
        out = []
        for text in batch:
            new = {xxhash.xxh3_128_digest(p): p.decode() for p in shared_parts(text)}
            out.append([{"key": k, "part": p} for k, p in new.items() if k not in known])
            known.update(new)
        return pd.Series(out, dtype=object)

    @F.pandas_udf("binary")
    def encode(batch: pd.Series) -> pd.Series:
        return pd.Series([packed(word_cache(tokenizer_file).encode(t)) for t in batch], dtype=object)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_pieces(batches):
            ids = [np.concatenate([*map(unpacked, parts)]) for parts in rows["parts"].to_pylist()]
            yield finished(rows["id"], ids)

    def finished(keys: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        out = {"id": keys, "token_ids": pa.array(ids, pa.list_(pa.int32()))}
        if decode:
            out["decoded"] = pa.array(map(decoder(tokenizer_file), ids), pa.string())
        return pa.RecordBatch.from_pydict(out)

    texts = [F.lit("").alias("decoded")] * decode
    schema = rows.select("id", F.array().cast("array<int>").alias("token_ids"), *texts).schema
    alone = rows.mapInArrow(encode_unshared, schema)
    places = (rows.select("id", F.xxhash64("body").alias("hash"), F.posexplode(part_keys("body")).alias("pos", "key"))
              .groupBy("id", "hash", "pos", "key").agg(F.count(F.lit(1)).alias("copies")))
    parts = (rows.select(F.inline(part_texts("body"))).groupBy("key").agg(F.first("part").alias("part"))
             .select("key", encode("part").alias("ids")))
    gathered = (places.join(parts, "key").groupBy("id", "hash")
                .agg(F.array_sort(F.collect_list(F.struct("pos", "ids"))).alias("parts"), F.max("copies").alias("copies"))
                .select("id", F.col("parts.ids").alias("parts"), F.explode(F.sequence(F.lit(1), "copies")))
                .drop("col").mapInArrow(join, schema))
    return alone.unionByName(gathered).withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, tokenizer_file: str, ids_col: str = "token_ids",
                     text_col: str = "decoded") -> DataFrame:
    """Add the text that the tokenizer makes of each row's ids, special tokens included; NULL counts as no ids.

    ``text_col`` replaces a column of that name.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = decoder(tokenizer_file)
        for rows in in_pieces(batches):
            texts = [back(x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32)) for x in rows[ids_col]]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, text_col])

    tokens = tokens.drop(text_col)
    return tokens.mapInArrow(decode, tokens.select("*", F.lit("").alias(text_col)).schema)
