"""Course-level building blocks and the course model.

Every satellite is reduced to one row per course before it meets the listing
rows, so joins never fan out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from coursecat.functions.text import blank_to_null, to_day, to_decimal_number, to_whole_number
from coursecat.operators.collect import empty_if_null, sorted_set
from coursecat.operators.latest import first_per_group, newest_per_key, newest_values
from coursecat.operators.pinning import pin
from coursecat.schemas import CRN, STAMP

TYPED_COURSE_COLUMNS = (
    CRN, "course_title", "course_created_date", "course_fees_sgd", "course_funding_method",
    "course_nearest_start_date", "course_duration", "count_quality_respondents",
    "quality_rating_out_of_5", "training_partner_uen", "training_partner_name", STAMP,
)


def compact_courses(courses: DataFrame) -> DataFrame:
    """Newest whole listing row per course reference number."""
    return newest_per_key(courses, [CRN])


def typed_courses(courses: DataFrame) -> DataFrame:
    """Listing rows typed for analysis; blank and unparseable text becomes NULL."""
    return courses.select(
        F.col(CRN),
        F.col("course_title"),
        to_day("course_created_date").alias("course_created_date"),
        F.col("course_fees").alias("course_fees_sgd"),
        F.col("course_funding_method"),
        to_day("course_nearest_start_date").alias("course_nearest_start_date"),
        F.col("course_duration"),
        to_whole_number("quality_count_respondents").alias("count_quality_respondents"),
        to_decimal_number("quality_rating_out_of_5").alias("quality_rating_out_of_5"),
        F.col("training_partner_uen"),
        F.col("training_partner_name"),
        F.col(STAMP),
    )


def latest_course_details(course_details: DataFrame) -> DataFrame:
    """Newest details row per course, typed for the course and provider models."""
    latest = newest_per_key(course_details, [CRN])
    return latest.select(
        CRN, "course_objective", "course_content", "entry_requirement",
        to_decimal_number("training_duration_hours").alias("training_duration_hours"),
        "count_attendees",
        blank_to_null("qualification_attained_id").alias("qualification_attained_id"),
        blank_to_null("qualification_attained_name").alias("qualification_attained_name"),
    )


def latest_attendance(course_details: DataFrame) -> DataFrame:
    """The attendee count of each course's newest details row; long texts are read only to break ties."""
    return newest_values(course_details, CRN, ["count_attendees"])


def latest_training_area(training_areas: DataFrame) -> DataFrame:
    """One area per course: newest stamp, then smallest id as text (so "10" before "2")."""
    order = [F.col(STAMP).desc_nulls_last(), F.col("area_of_training_id").asc_nulls_first(),
             F.col("area_of_training_text").asc_nulls_first()]
    picked = first_per_group(training_areas, [CRN], order)
    return picked.select(CRN, "area_of_training_id", "area_of_training_text")


def latest_training_mode(mode_of_trainings: DataFrame) -> DataFrame:
    """One mode per course from its newest fetch; among equal stamps the smallest, NULL first."""
    order = [F.col(STAMP).desc_nulls_last(), F.col("mode_of_training_description").asc_nulls_first()]
    picked = first_per_group(mode_of_trainings, [CRN], order)
    return picked.select(CRN, "mode_of_training_description")


def course_initiative_tags(featured: DataFrame, scheme: DataFrame) -> DataFrame:
    """Sorted distinct tags of both tag tables per course; untrimmed, case kept."""
    tags = (featured.select(CRN, F.col("featured_initiatives_tag").alias("tag"))
            .unionByName(scheme.select(CRN, F.col("scheme_initiatives_tag").alias("tag"))))
    return tags.groupBy(CRN).agg(sorted_set("tag").alias("initiatives_tags"))


def course_languages(languages: DataFrame) -> DataFrame:
    """Sorted distinct languages per course and their number; blank counts, NULL does not."""
    grouped = languages.groupBy(CRN).agg(sorted_set("language_of_instruction").alias("languages_of_instruction"))
    return grouped.withColumn("count_languages", F.size("languages_of_instruction").cast("bigint"))


def course_job_roles(job_roles: DataFrame) -> DataFrame:
    """Sorted distinct job roles per course."""
    return job_roles.groupBy(CRN).agg(sorted_set("job_role").alias("job_roles"))


MODEL_COURSES_COLUMNS = (
    CRN, "course_created_date", "course_title", "course_objective", "course_content",
    "course_fees_sgd", "course_funding_method", "course_nearest_start_date",
    "mode_of_training_description", "languages_of_instruction", "count_languages",
    "course_duration", "training_duration_hours", "entry_requirement",
    "qualification_attained_id", "qualification_attained_name", "area_of_training_id",
    "area_of_training_text", "job_roles", "count_attendees", "count_quality_respondents",
    "quality_rating_out_of_5", "training_partner_uen", "training_partner_name", "initiatives_tags",
)
_ARRAYS = ("languages_of_instruction", "job_roles", "initiatives_tags")
_DETAILS = "details"


def model_courses(courses: DataFrame, training_areas: DataFrame, languages: DataFrame,
                  featured: DataFrame, scheme: DataFrame, course_details: DataFrame,
                  mode_of_trainings: DataFrame, job_roles: DataFrame) -> DataFrame:
    """The course model: each listing row with its satellites, plus orphan rows.

    Each satellite is one row per crn and already hash-partitioned by crn, so
    stacking them and collecting one struct per satellite needs no further
    shuffle. That wide frame is pinned (computed once), then listing rows with
    a crn take it by a left join, which adaptive execution can split when one
    crn holds many listing rows; listing rows without a crn never match and
    bypass the join. A wide row whose crn no listing row carries (an anti join
    against the distinct listed crns) is split back into one row per satellite
    present: the details row keeps its crn, every other satellite's row gets a
    NULL crn.
    """
    satellites = {
        _DETAILS: latest_course_details(course_details),
        "tags": course_initiative_tags(featured, scheme),
        "languages": course_languages(languages),
        "roles": course_job_roles(job_roles),
        "area": latest_training_area(training_areas),
        "mode": latest_training_mode(mode_of_trainings),
    }
    sat_columns = {name: [c for c in df.columns if c != CRN] for name, df in satellites.items()}
    sat_types = {name: df.select(F.struct(*cols)).schema[0].dataType
                 for (name, df), cols in zip(satellites.items(), sat_columns.values())}

    def slot(name: str) -> str:
        return f"_sat_{name}"

    stacked = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.col(CRN), *[
            (F.struct(*sat_columns[name]) if other == name else F.lit(None).cast(sat_types[other])).alias(slot(other))
            for other in satellites])
        for name, df in satellites.items()])
    wide = stacked.groupBy(CRN).agg(*[F.collect_list(slot(name)).alias(slot(name)) for name in satellites])
    # Read twice below, so it is written once to the checkpoint folder.
    wide = pin(wide.select(F.col(CRN).alias("_wide_crn"),
                           *[F.get(slot(name), 0).alias(slot(name)) for name in satellites]))

    listing = typed_courses(courses).drop(STAMP).withColumn("_listed", F.lit(True))
    keyed = listing.where(F.col(CRN).isNotNull())
    matched = keyed.join(wide, keyed[CRN] == wide["_wide_crn"], "left")
    listed_keys = keyed.select(F.col(CRN).alias("_wide_crn")).distinct()
    unlisted = wide.join(listed_keys, on="_wide_crn", how="left_anti")
    rows = (matched.unionByName(unlisted, allowMissingColumns=True)
            .unionByName(listing.where(F.col(CRN).isNull()), allowMissingColumns=True))

    value_types = {f.name: f.dataType for t in sat_types.values() for f in t.fields}

    def value(column: str, sat: str | None, listed: bool):
        if column == CRN:
            if listed:
                return F.col(CRN)
            return F.col("_wide_crn") if sat == _DETAILS else F.lit(None).cast("string")
        if column in value_types:
            owner = next(name for name, cols in sat_columns.items() if column in cols)
            if listed or owner == sat:
                return F.col(f"{slot(owner)}.{column}")
            return F.lit(None).cast(value_types[column])
        return F.col(column) if listed else F.lit(None).cast(listing.schema[column].dataType)

    def out_row(sat: str | None, listed: bool):
        return F.struct(*[value(c, sat, listed).alias(c) for c in MODEL_COURSES_COLUMNS])

    orphans = F.filter(F.array(*[F.when(F.col(slot(name)).isNotNull(), out_row(name, False))
                                 for name in satellites]), lambda r: r.isNotNull())
    out = rows.select(F.explode(F.when(F.col("_listed"), F.array(out_row(None, True))).otherwise(orphans))
                      .alias("_row")).select("_row.*")
    for array_col in _ARRAYS:
        out = out.withColumn(array_col, empty_if_null(array_col))
    return out.select(*[F.col(c) for c in MODEL_COURSES_COLUMNS])
