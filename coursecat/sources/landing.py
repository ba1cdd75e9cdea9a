"""The landed-answer log: one row per HTTP answer of the listing and detail endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursecat.schemas import RESPONSES

LISTING = "listing"
DETAIL = "detail"


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed answers (Parquet) with the declared envelope schema."""
    return spark.read.schema(RESPONSES.schema).parquet(path)


def read_responses_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed answers kept as JSON Lines, one answer per line, body as text."""
    return spark.read.schema(RESPONSES.schema).json(path)


def listing_responses(responses: DataFrame) -> DataFrame:
    """Answers of the listing endpoint, one per page."""
    return responses.where(F.col("endpoint") == LISTING)


def detail_responses(responses: DataFrame) -> DataFrame:
    """Answers of the detail endpoint, one per requested course."""
    return responses.where(F.col("endpoint") == DETAIL)


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed listing pages: one row per requested page offset of a crawl; a failed page has no body."""
    return listing_responses(read_responses(spark, path))


def read_detail_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed detail answers: one row per requested course, with status and body."""
    return detail_responses(read_responses(spark, path))
