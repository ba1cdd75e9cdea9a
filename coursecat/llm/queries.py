"""Corpus queries: each reads the tables it needs from a folder and returns one frame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursecat.llm import (bpe, chat_format, decontaminate, embedding_dedup, html_text, language, line_dedup, manifest, pii,
                           quality, simhash, url_filter)

GOOD_ENOUGH = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The default tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digest(text) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (line_dedup.drop_repeated_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256")))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passage and how much of it they hold."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def held_out() -> F.Column:
    """A fifth of the documents never serves training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model trained on four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~held_out()))
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    tokens = bpe.encode_documents(table(spark, folder, "documents"), word_tokenizer(), decode=True)
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         digest(F.col("decoded")).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages")
    return (pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, and what training learns from them."""
    turns = F.col("turns")
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chat_format.format_conversations(conversations)
            .select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                    chat_format.learned_text(F.col("segments")).alias("learned"),
                    F.char_length("formatted").cast("bigint").alias("formatted_chars"))
            .select("conv_id", F.size(turns).cast("bigint").alias("n_turns"), digest(told).alias("turns_sha256"),
                    F.char_length("learned").cast("bigint").alias("loss_chars"),
                    digest(F.col("learned")).alias("loss_sha256"), "formatted_chars"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its address and the links between hosts."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    spans = F.col("spans")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return (pii.find_personal_data(table(spark, folder, "documents"))
            .select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                    digest(pii.listed(F.filter(spans, lambda s: s["base"]))).alias("base_sha256"),
                    pii.listed(spans).alias("spans")))


def manifest_audit(docs: DataFrame, received_col: str) -> DataFrame:
    """Build a manifest of documents and check copies of its rows against it.

    ``received_col`` holds the digest of a row's copy, or NULL where the copy is the row itself.
    """
    digest = manifest.row_digest("doc_id", "source", "lang", "n_chars", "text")
    folded = manifest.folded_root(F.coalesce(received_col, "leaf"), F.col("proof"))
    return (manifest.build_manifest(docs, digest, carried=[received_col])
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(F.array_join(manifest.siblings(F.col("proof")), ""), 256).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def known_languages() -> F.Column:
    """A quarter of the documents never serves training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 != 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model trained on three quarters of those with a known one."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs.where(known_languages()))
    return (docs.select("doc_id", F.coalesce(~known_languages(), F.lit(False)).alias("held_out"),
                        language.predict_language(F.col("text"), model).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.language").alias("lang_pred"), F.col("_found.score").alias("score")))
