"""Monitoring of the landed-answer log: quarantine reasons, status summary, crawl summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursecat.functions.json import is_object, json_array, member, with_parsed
from coursecat.plans.listing import usable_listing_pages
from coursecat.schemas import CRN
from coursecat.sources.landing import DETAIL, LISTING

QUARANTINE_COLUMNS = ("response_id", "endpoint", "crawl_id", "start_row", CRN, "status", "reason")


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Every landed answer no ingest can use, with the first reason that applies.

    Listing pages that pass every check but fall after their crawl's stop (run
    from the crawl's smallest landed offset) get ``after_stop``; a page with an
    empty groups array gets ``end_of_crawl``. Bodies are parsed once: the check
    keeps only narrow columns, which then meet the usable page ids in a join.
    """
    parsed = with_parsed(responses)
    groups = json_array("_v", "$.grouped.GroupID.groups")
    reason = (F.when(F.col("status") != 200, F.lit("bad_status"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~is_object("_v"), F.lit("not_json"))
              .when((F.col("endpoint") == LISTING) & groups.isNull(), F.lit("no_groups"))
              .when((F.col("endpoint") == DETAIL) & member("_v", "$.data").isNull(), F.lit("no_data"))
              .when((F.col("endpoint") == LISTING) & (F.size(groups) == 0), F.lit("end_of_crawl")))
    checked = parsed.select(*QUARANTINE_COLUMNS[:-1], reason.alias("_reason"))
    usable = usable_listing_pages(responses, start_row=None).select("response_id", F.lit(True).alias("_usable"))
    joined = checked.join(usable, on="response_id", how="left")
    after_stop = F.when((F.col("endpoint") == LISTING) & F.col("_usable").isNull(), F.lit("after_stop"))
    final = joined.withColumn("reason", F.coalesce(F.col("_reason"), after_stop))
    return final.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Answers per endpoint, crawl and status, with missing bodies, keys and fetch range."""
    key = F.when(F.col("endpoint") == LISTING, F.col("start_row").cast("string")).otherwise(F.col(CRN))
    return responses.groupBy("endpoint", "crawl_id", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("body").isNull(), F.lit(1))).alias("null_bodies"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def crawl_page_facts(listing_rows: DataFrame) -> DataFrame:
    """Per listing answer: failed flag and number of groups (0 when there is no groups array)."""
    parsed = with_parsed(listing_rows)
    groups = json_array("_v", "$.grouped.GroupID.groups")
    failed = (F.col("status") != 200) | F.col("body").isNull() | ~is_object("_v")
    return parsed.select("crawl_id", "start_row", "fetched_at",
                         F.coalesce(failed, F.lit(True)).alias("failed"),
                         F.coalesce(F.size(groups), F.lit(0)).cast("bigint").alias("n_groups"))


def summarise_crawls(facts: DataFrame) -> DataFrame:
    """Pages, failures, first failed offset, groups seen and fetch range per crawl."""
    return facts.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("failed_pages"),
        F.min(F.when(F.col("failed"), F.col("start_row"))).alias("first_failed_offset"),
        F.sum("n_groups").cast("bigint").alias("groups_seen"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def crawl_summary(responses: DataFrame) -> DataFrame:
    return summarise_crawls(crawl_page_facts(responses.where(F.col("endpoint") == LISTING)))

