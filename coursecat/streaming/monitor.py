"""Streaming crawl monitor: pages, failures, first failed offset and groups per crawl.

A stateful streaming aggregation by crawl id; the running totals live in the
state store of the checkpoint. Each micro-batch appends the complete (small)
summary with the time of writing; readers take the newest, also after the stream
was started anew.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from coursecat.plans.responses import crawl_page_facts, summarise_crawls
from coursecat.sources.landing import LISTING
from coursecat.streaming.upserts import read_response_stream


def crawl_monitor_stream(stream: DataFrame) -> DataFrame:
    """The per-crawl summary as a streaming aggregation."""
    return summarise_crawls(crawl_page_facts(stream.where(F.col("endpoint") == LISTING)))


def stream_crawl_monitor(spark: SparkSession, source_path: str, target_path: str, checkpoint: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the monitor; each micro-batch adds the whole summary at ``target_path``."""
    summary = crawl_monitor_stream(read_response_stream(spark, source_path, max_files_per_trigger))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.withColumn("written_ns", F.lit(time.time_ns())).write.mode("append").parquet(target_path)

    writer = (summary.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_crawl_monitor(spark: SparkSession, target_path: str) -> DataFrame:
    """The newest summary written by the monitor stream."""
    summaries = spark.read.parquet(target_path)
    newest = summaries.select(F.max("written_ns")).scalar()
    return summaries.where(F.col("written_ns") == newest).drop("written_ns")
