"""Provider-level queries and the provider model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coursecat.functions.stats import weighted_mean
from coursecat.operators.joins import join_facts
from coursecat.plans.courses import compact_courses, latest_attendance, typed_courses
from coursecat.schemas import CRN, STAMP

UEN, NAME = "training_partner_uen", "training_partner_name"


# What the provider model needs of a typed listing row, besides the course.
LISTING_FACTS = (UEN, NAME, "count_quality_respondents", "quality_rating_out_of_5", "course_fees_sgd", "course_created_date")


def provider_listings(courses: DataFrame) -> DataFrame:
    """Typed listing rows with what the provider model needs of them."""
    return typed_courses(courses).select(CRN, *LISTING_FACTS)


def attach_attendance(courses: DataFrame, course_details: DataFrame) -> DataFrame:
    """Each typed listing row with its course's latest attendee count (NULL when none)."""
    return join_facts(provider_listings(courses), latest_attendance(course_details), CRN)


def model_providers(courses: DataFrame, course_details: DataFrame) -> DataFrame:
    """One row per (uen, name) over all stored listing rows; a renamed provider gets two.

    Every stored version of a course counts with the course's latest attendees. The
    versions are summed up per provider and course before attendance is joined, so a
    course with very many of them brings few rows to the join.
    """
    respondents, fees = F.col("count_quality_respondents"), F.col("course_fees_sgd")
    listed = provider_listings(courses).groupBy(UEN, NAME, CRN).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum(respondents).alias("_respondents"),
        F.sum(respondents * F.col("quality_rating_out_of_5")).alias("_stars"),
        F.sum(fees).alias("_fees"), F.count(fees).alias("_priced"),
        F.min("course_created_date").alias("_earliest"), F.max("course_created_date").alias("_latest"))
    out = join_facts(listed, latest_attendance(course_details), CRN).groupBy(UEN, NAME).agg(
        F.count(CRN).alias("count_courses"),
        F.sum(F.col("_versions") * F.col("count_attendees")).alias("count_attendees"),
        F.sum("_respondents").alias("count_quality_respondents"),
        weighted_mean("_stars", "_respondents").alias("average_rating_out_of_5"),
        weighted_mean("_fees", "_priced").alias("average_course_fees_sgd"),
        F.min("_earliest").alias("earliest_course_created_date"),
        F.max("_latest").alias("latest_course_created_date"),
    )
    return out.orderBy(F.col("count_attendees").desc_nulls_last())


def top_providers(courses: DataFrame, course_details: DataFrame, k: int = 10) -> DataFrame:
    """The k providers with the most attendees, ranked; ties by uen then name, NULL first."""
    order = [F.col("count_attendees").desc(), F.col(UEN).asc_nulls_first(), F.col(NAME).asc_nulls_first()]
    model = model_providers(courses, course_details).where(F.col("count_attendees").isNotNull())
    top = model.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", UEN, NAME, "count_courses", "count_attendees",
                         "average_rating_out_of_5").orderBy("rank")


def course_providers(courses: DataFrame) -> DataFrame:
    """Every (crn, uen, name) a course was listed under, both uen and name non-NULL."""
    return (courses.where(F.col(UEN).isNotNull() & F.col(NAME).isNotNull())
            .select(CRN, UEN, NAME).distinct())


def newest_first(stamp: str = STAMP):
    """A sort key that orders newer stamps first under ascending comparison."""
    return -F.unix_micros(F.col(stamp).cast("timestamp"))


def provider_renames(courses: DataFrame) -> DataFrame:
    """Provider uens seen under two or more distinct names, with the newest name."""
    named = courses.where(F.col(UEN).isNotNull() & F.col(NAME).isNotNull())
    out = named.groupBy(UEN).agg(
        F.sort_array(F.collect_set(NAME)).alias("names"),
        F.min(F.struct(newest_first().alias("k"), F.col(NAME).alias("n"))).alias("_latest"),
    )
    return (out.where(F.size("names") >= 2)
            .select(UEN, "names", F.col("_latest.n").alias("latest_name")))


def provider_of_course(courses: DataFrame) -> DataFrame:
    """The provider of each course's newest listing row."""
    return compact_courses(courses).select(CRN, UEN, NAME, "course_fees")
