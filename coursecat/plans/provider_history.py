"""The provider model as it stood after each listing crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coursecat.functions.stats import weighted_mean
from coursecat.operators.latest import first_per_group, newest_values, tie_order
from coursecat.plans.courses import typed_courses
from coursecat.plans.history import crawl_stamps, first_crawl
from coursecat.plans.providers import LISTING_FACTS, NAME, UEN
from coursecat.schemas import CRN


def provider_model_history(courses: DataFrame, course_details: DataFrame) -> DataFrame:
    """Rows of the provider model for every listing stamp, with ``snapshot_at``.

    A snapshot covers what was stored before the next listing stamp, the last one
    covers everything. Each course counts once, by its newest covered listing row and
    details. Courses are not copied to every crawl: each gives one row per span of
    crawls in which nothing about it changes, the spans of a provider are summed up,
    and only these sums are spread over their crawls.
    """
    stamps = crawl_stamps(courses)
    first = first_crawl(stamps).alias("_from")

    listed = courses.select("*", first)
    listed = first_per_group(listed, [CRN, "_from"], tie_order(listed, [CRN, "_from"]))
    # A listing row's stamp is that of its crawl, so it tells the span's first crawl after typing, too.
    typed = typed_courses(listed).select(CRN, first, F.struct(*LISTING_FACTS).alias("_listing"))
    attended = (newest_values(course_details.where(F.col(CRN).isNotNull()).select("*", F.struct(CRN, first).alias("_at")),
                              "_at", ["count_attendees"])
                .select("_at.*", F.struct("count_attendees").alias("_details")))

    changes = Window.partitionBy(CRN).orderBy("_from")
    spans = (typed.unionByName(attended, allowMissingColumns=True).groupBy(CRN, "_from")
             .agg(F.max("_listing").alias("_listing"), F.max("_details").alias("_details"))
             .select(CRN, "_from", F.last("_listing", ignorenulls=True).over(changes).alias("_listing"),
                     F.last("_details", ignorenulls=True).over(changes).alias("_details"),
                     F.coalesce(F.lead("_from").over(changes) - 1, F.size(stamps)).alias("_to"))
             .where("_listing is not null").select(CRN, "_from", "_to", "_listing.*", "_details.*"))

    respondents, fees = F.col("count_quality_respondents"), F.col("course_fees_sgd")
    sums = spans.groupBy(UEN, NAME, "_from", "_to").agg(
        F.count(CRN).alias("courses"), F.sum("count_attendees").alias("attendees"), F.sum(respondents).alias("respondents"),
        F.sum(respondents * F.col("quality_rating_out_of_5")).alias("stars"), F.sum(fees).alias("fees"), F.count(fees).alias("priced"),
        F.min("course_created_date").alias("earliest"), F.max("course_created_date").alias("latest"))
    crawls = sums.withColumn("_crawl", F.explode(F.sequence("_from", "_to")))
    return (crawls.groupBy("_crawl", UEN, NAME).agg(
        F.sum("courses").alias("count_courses"), F.sum("attendees").alias("count_attendees"),
        F.sum("respondents").alias("count_quality_respondents"),
        weighted_mean("stars", "respondents").alias("average_rating_out_of_5"),
        weighted_mean("fees", "priced").alias("average_course_fees_sgd"),
        F.min("earliest").alias("earliest_course_created_date"), F.max("latest").alias("latest_course_created_date"))
        .withColumn("_crawl", F.element_at(stamps, F.col("_crawl"))).withColumnRenamed("_crawl", "snapshot_at"))
