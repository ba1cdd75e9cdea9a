"""Clean a document corpus for training, in stages that each write Parquet.

Documents of poor quality go first, then lines that many documents share, near
copies, and documents that give away benchmark passages. The last stage encodes
what is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursecat.llm import bpe, decontaminate, line_dedup, quality, queries, simhash
from coursecat.session import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.fit(docs, queries.table(spark, sf_dir, "labels").where(~queries.held_out()))
    return docs.where(quality.quality_score(F.col("text"), model) >= queries.GOOD_ENOUGH)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that several documents hold, and count the characters anew."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encode_documents(docs, queries.word_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every result is kept in the shared checkpoint folder."""
    docs, place = queries.table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
