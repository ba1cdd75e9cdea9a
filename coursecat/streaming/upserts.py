"""Streaming upserts of landed answers into the raw tables.

The landed-answer log is read with ``readStream`` from Parquet files. Each
micro-batch runs in ``foreachBatch``:

* detail answers: the valid payloads of the batch are flattened, stamped with
  their ``fetched_at`` and merged into ``course_details`` by the newest-row
  rule, re-picking only the keys the batch touches once the table has been
  compacted. The rule picks one row from a total order, so merging batch by
  batch gives the same table as one merge of everything, whatever the arrival
  order; a replayed batch only re-adds rows that collapse as exact repeats.
* listing answers: usable pages depend on the whole crawl (a missing page stops
  it), so a batch can make pages of earlier ones usable. Every page is parsed once,
  when it lands: what the cut-offs need of it and its course rows go to two logs.
  Each batch works out the usable pages of its crawls from the first and merges the
  rows of those that were not usable before into ``courses``. A third log tells
  which pages are merged. Only where one of them no longer counts, since a page
  before it failed or an older answer turned up, is ``courses`` built anew from the
  rows stored before the stream started and those of all usable pages.

All logs are append-only. A replayed batch adds repeats, which collapse, and pages
count as merged only after their rows are in place.

Progress lives in the streaming checkpoint, so a stopped stream resumes where it
left off without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from coursecat.operators.latest import newest_per_key
from coursecat.plans.detail import flatten_course_details, valid_detail_rows
from coursecat.plans.jobs import compact_table
from coursecat.operators.pinning import pin
from coursecat.plans.listing import (
    flatten_listing_courses, page_documents, pages_with_groups, stamped_documents, usable_pages,
)
from coursecat.schemas import COURSE_DETAILS, COURSES, CRN, RESPONSES, STAMP
from coursecat.sources.catalogue import Catalogue
from coursecat.sources.landing import DETAIL, LISTING

STATE = "_stream_state"


def read_response_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed answers as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(RESPONSES.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- details -----------------------------------------------------------------------
def detail_rows_of_batch(batch: DataFrame) -> DataFrame:
    """course_details rows of the batch's valid payloads, stamped with their fetch time."""
    payloads = valid_detail_rows(batch.where(F.col("endpoint") == DETAIL))
    rows = flatten_course_details(payloads.withColumnRenamed("fetched_at", STAMP), keep=(STAMP,))
    return rows.select(*COURSE_DETAILS.columns)


def merge_detail_batch(cat: Catalogue, batch: DataFrame) -> None:
    """Upsert one batch of landed answers into ``course_details`` by the newest-row rule.

    Rows are appended to the folders of their keys, and those folders are compacted,
    together with any that others have appended to.
    """
    cat.append(COURSE_DETAILS.name, detail_rows_of_batch(batch))
    compact_table(cat, COURSE_DETAILS)


def stream_detail_upsert(spark: SparkSession, source_path: str, root: str, checkpoint: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the detail upsert stream from landed answers under ``source_path``."""
    cat = Catalogue(spark, root)
    stream = read_response_stream(spark, source_path, max_files_per_trigger)
    return _start(stream.where(F.col("endpoint") == DETAIL),
                  lambda batch, _batch_id: merge_detail_batch(cat, batch), checkpoint, available_now)


# ---- listings ----------------------------------------------------------------------
def _state(cat: Catalogue, name: str) -> str:
    return f"{cat.root}/{STATE}/{name}"


def derive_crawl_rows(answers: DataFrame) -> DataFrame:
    """courses rows of each crawl's usable pages (run from its smallest landed offset),
    stamped with the crawl's first fetch time, with the crawl id alongside."""
    return flatten_listing_courses(stamped_documents(answers), keep=("crawl_id", STAMP)).select(*COURSES.columns, "crawl_id")


PAGE_KEY = ("crawl_id", "start_row", "response_id")


def stamped_usable_pages(pages: DataFrame) -> DataFrame:
    """Keys of the usable pages of every crawl, with the crawl's first fetch time."""
    stamps = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias(STAMP))
    return usable_pages(pages, start_row=None).select(*PAGE_KEY).join(stamps, "crawl_id").select(*PAGE_KEY, STAMP)


def merge_listing_batch(cat: Catalogue, batch: DataFrame) -> None:
    """Parse one batch of listing answers and merge the pages that it makes usable into ``courses``."""
    spark = cat.spark
    landed = pin(pages_with_groups(batch.where(F.col("endpoint") == LISTING)))
    if landed.isEmpty():
        return
    landed.drop("_groups").write.mode("append").parquet(_state(cat, "listing_pages"))
    (flatten_listing_courses(page_documents(landed.where("_good")), keep=PAGE_KEY)
     .write.mode("append").parquet(_state(cat, "listing_rows")))
    pages, rows = (spark.read.parquet(_state(cat, name)).distinct() for name in ("listing_pages", "listing_rows"))
    touched = landed.select("crawl_id").distinct()
    usable = pin(stamped_usable_pages(pages.join(touched, "crawl_id", "left_semi")))

    merged_path = _state(cat, "listing_merged")
    fs, path = cat._fs(merged_path)
    version, merged = 0, usable.limit(0)
    if fs.exists(path):
        every = spark.read.parquet(merged_path)
        version = every.agg(F.max("version")).first()[0] or 0
        merged = every.where(F.col("version") == version).join(touched, "crawl_id", "left_semi").drop("version")

    def course_rows(of: DataFrame) -> DataFrame:
        return rows.join(of, list(PAGE_KEY)).select(*COURSES.columns)

    if merged.join(usable, [*PAGE_KEY, STAMP], "left_anti").isEmpty():
        usable = pin(usable.join(merged, [*PAGE_KEY, STAMP], "left_anti"))
        cat.append(COURSES.name, course_rows(usable))
        compact_table(cat, COURSES)
    else:
        usable, version = pin(stamped_usable_pages(pages)), version + 1
        base = spark.read.schema(COURSES.schema).parquet(_state(cat, "courses_base"))
        cat.replace_compacted(COURSES, newest_per_key(base.unionByName(course_rows(usable)), [CRN]), rows=cat.count(COURSES.name))
    usable.withColumn("version", F.lit(version)).write.mode("append").parquet(merged_path)


def stream_listing_upsert(spark: SparkSession, source_path: str, root: str, checkpoint: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the listing upsert stream; stored courses rows are kept once as the base."""
    cat = Catalogue(spark, root)
    base = _state(cat, "courses_base")
    fs, path = cat._fs(base)
    if not fs.exists(path):
        cat.scan(COURSES.name).write.parquet(base)
    stream = read_response_stream(spark, source_path, max_files_per_trigger)
    return _start(stream.where(F.col("endpoint") == LISTING),
                  lambda batch, _batch_id: merge_listing_batch(cat, batch),
                  checkpoint, available_now)
