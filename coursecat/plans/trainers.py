"""Trainer queries and the trainer model.

Rows with a NULL or blank uuid (about a tenth of the trainers table, a hot key)
are removed before any window or join. Names, e-mails and id numbers are
personal data: nothing here logs or prints them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from coursecat.operators.pinning import pin
from coursecat.functions.identity import age_label, birth_year
from coursecat.functions.text import month_start, to_day
from coursecat.operators.collect import blank_filled_set, empty_if_null
from coursecat.operators.joins import join_facts
from coursecat.operators.latest import newest_attributes, newest_values
from coursecat.plans.courses import latest_training_area
from coursecat.plans.providers import course_providers
from coursecat.plans.runs import compact_runs
from coursecat.schemas import CRN

UUID = "trainer_uuid"
RUN = "course_run_id"
IDENTITY = ("trainer_id_number", "trainer_id_type_code", "trainer_name")
AREA_ID, AREA_TEXT = "area_of_training_id", "area_of_training_text"
UEN, NAME = "training_partner_uen", "training_partner_name"


def identified_trainers(trainers: DataFrame) -> DataFrame:
    """Rows whose uuid is neither NULL nor blank."""
    return trainers.where(F.col(UUID).isNotNull() & (F.col(UUID) != ""))


def latest_trainer_attributes(trainers: DataFrame) -> DataFrame:
    """Every identified row with its trainer's newest id number, id type and name."""
    rows = newest_attributes(identified_trainers(trainers), UUID, IDENTITY)
    return rows.select(CRN, RUN, UUID, *IDENTITY, "trainer_email", "trainer_practice_area",
                       "trainer_experience")


def trainer_profile(trainers: DataFrame) -> DataFrame:
    """One row per identified trainer: newest identity, contact sets and runs taught.

    The sets are aggregated per uuid and joined to the newest identity, one row
    per uuid on each side, instead of joining the identity to every stored row.
    """
    rows = identified_trainers(trainers)
    sets = rows.groupBy(UUID).agg(
        blank_filled_set("trainer_email").alias("emails"),
        blank_filled_set("trainer_practice_area").alias("practice_areas"),
        blank_filled_set("trainer_experience").alias("experiences"),
        F.count_distinct(RUN).alias("count_course_runs"),
    )
    identity = newest_values(rows, UUID, IDENTITY)
    return identity.join(sets, on=UUID).select(
        UUID, *IDENTITY, "emails", "practice_areas", "experiences", "count_course_runs")


def trainer_course_bridge(trainers: DataFrame, training_areas: DataFrame,
                          courses: DataFrame) -> DataFrame:
    """Identified trainer x course x latest area x every provider the course was listed under.

    Trainer rows are first reduced to distinct (uuid, crn) pairs, so the joins
    work on pairs rather than on every stored link. Each side joined is unique
    per (crn) or per (crn, provider), so the result needs no further distinct.
    """
    pairs = identified_trainers(trainers).select(UUID, CRN).distinct()
    area = latest_training_area(training_areas)
    providers = course_providers(courses)
    return (join_facts(pairs, area.join(providers, on=CRN, how="full"), CRN, computed_rows=True)
            .select(UUID, CRN, AREA_ID, AREA_TEXT, UEN, NAME))


def trainer_courses(trainers: DataFrame) -> DataFrame:
    """Distinct pairs of an identified trainer and a course taught, written out for the joins that read them."""
    return pin(identified_trainers(trainers).select(UUID, CRN).distinct())


def trainer_area_counts(taught: DataFrame, training_areas: DataFrame) -> DataFrame:
    """Courses per trainer and area, keeping a group for courses with no area; ``taught`` has distinct pairs."""
    return (join_facts(taught, latest_training_area(training_areas), CRN)
            .groupBy(UUID, AREA_ID, AREA_TEXT).agg(F.count(CRN).alias("count_by_area_of_training")))


def _area_struct():
    return F.struct(F.col(AREA_ID).alias(AREA_ID), F.col(AREA_TEXT).alias(AREA_TEXT),
                    F.col("count_by_area_of_training").alias("count_by_area_of_training"))


def trainer_area_summary(area_counts: DataFrame) -> DataFrame:
    """Primary area, area breakdown and known-area count per trainer, in one aggregation.

    The primary area is the group with most courses; ties go to the smallest id,
    then text, NULL first. One ``min`` over (-count, id, text) keeps id and text
    from the same group.
    """
    pick = F.min(F.struct((-F.col("count_by_area_of_training")).alias("n"),
                          F.col(AREA_ID).alias("id"), F.col(AREA_TEXT).alias("text")))
    out = area_counts.groupBy(UUID).agg(
        pick.alias("_primary"),
        F.sort_array(F.collect_list(_area_struct())).alias("areas_of_training"),
        F.count_distinct(AREA_ID).alias("count_areas_of_training"),
    )
    return out.select(UUID, F.col("_primary.id").alias("primary_area_of_training_id"),
                      F.col("_primary.text").alias("primary_area_of_training_text"),
                      "areas_of_training", "count_areas_of_training")


def trainer_primary_area(area_counts: DataFrame) -> DataFrame:
    return trainer_area_summary(area_counts).select(
        UUID, "primary_area_of_training_id", "primary_area_of_training_text")


def trainer_area_breakdown(area_counts: DataFrame) -> DataFrame:
    return trainer_area_summary(area_counts).select(UUID, "areas_of_training", "count_areas_of_training")


def trainer_partners(taught: DataFrame, courses: DataFrame) -> DataFrame:
    """The distinct providers of each trainer's courses, and the number of their uens."""
    providers = course_providers(courses).groupBy(CRN).agg(
        F.collect_set(F.struct(F.col(UEN).alias(UEN), F.col(NAME).alias(NAME))).alias("_partners"))
    partners = (join_facts(taught, providers, CRN).select(UUID, F.explode_outer("_partners").alias("_partner")).distinct())
    partner = F.when(F.col("_partner").isNull(), F.struct(F.lit(None).cast("string").alias(UEN), F.lit(None).cast("string").alias(NAME))
                     ).otherwise(F.col("_partner"))
    return partners.groupBy(UUID).agg(F.sort_array(F.collect_set(partner)).alias("training_partners"),
                                      F.count_distinct(f"_partner.{UEN}").alias("count_training_partners"))


def courses_taught(taught: DataFrame) -> DataFrame:
    """The number of each trainer's courses, and their sorted list."""
    return taught.groupBy(UUID).agg(F.count(CRN).alias("count_courses"),
                                    F.sort_array(F.collect_list(CRN)).alias("course_reference_numbers"))


def with_birth_year_age(df: DataFrame, as_of: dt.date | str | Column,
                        id_number: str = "trainer_id_number") -> DataFrame:
    yob = birth_year(id_number)
    return (df.withColumn("year_of_birth", yob)
            .withColumn("age", age_label(id_number, "year_of_birth", as_of)))


def trainer_birth_year_age(trainers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Birth year and age label per identified trainer from the newest id number."""
    profile = trainer_profile(trainers).select(UUID, "trainer_id_number")
    return with_birth_year_age(profile, as_of)


MODEL_TRAINERS_COLUMNS = (
    UUID, "trainer_id_number", "trainer_id_type_code", "trainer_name", "emails",
    "training_partners", "count_training_partners", "practice_areas", "experiences",
    "primary_area_of_training_id", "primary_area_of_training_text", "count_areas_of_training",
    "areas_of_training", "count_courses", "count_course_runs", "course_reference_numbers",
    "year_of_birth", "age",
)


def model_trainers(trainers: DataFrame, training_areas: DataFrame, courses: DataFrame,
                   as_of: dt.date | str | Column) -> DataFrame:
    """One profile per identified trainer with providers, areas, courses, runs, birth year and age.

    ``as_of`` may be a column expression over the trainer's uuid.
    """
    profile = with_birth_year_age(trainer_profile(trainers), as_of)
    # Areas and providers are counted apart, so neither multiplies the rows of the other.
    taught = trainer_courses(trainers)
    out = (profile.join(courses_taught(taught), on=UUID, how="left").join(trainer_partners(taught, courses), on=UUID, how="left")
           .join(trainer_area_summary(trainer_area_counts(taught, training_areas)), on=UUID, how="left"))
    partner_type = "struct<training_partner_uen:string,training_partner_name:string>"
    area_type = ("struct<area_of_training_id:string,area_of_training_text:string,"
                 "count_by_area_of_training:bigint>")
    zero = F.lit(0).cast("bigint")
    out = (out.withColumn("training_partners", empty_if_null("training_partners", partner_type))
           .withColumn("areas_of_training", empty_if_null("areas_of_training", area_type))
           .withColumn("course_reference_numbers", empty_if_null("course_reference_numbers"))
           .withColumn("count_training_partners", F.coalesce("count_training_partners", zero))
           .withColumn("count_areas_of_training", F.coalesce("count_areas_of_training", zero))
           .withColumn("count_courses", F.coalesce("count_courses", zero)))
    return out.select(*MODEL_TRAINERS_COLUMNS).orderBy(F.col("count_areas_of_training").desc(), UUID)


def trainer_workload(trainers: DataFrame, course_runs: DataFrame) -> DataFrame:
    """Runs taught and their intake per identified trainer and run start month."""
    pairs = identified_trainers(trainers).select(UUID, RUN).distinct()
    runs = compact_runs(course_runs).select(
        RUN, month_start(to_day("course_run_start_date")).alias("start_month"), "course_intake_size")
    return (pairs.join(runs, on=RUN, how="inner")
            .groupBy(UUID, "start_month")
            .agg(F.count(F.lit(1)).alias("count_course_runs"),
                 F.sum("course_intake_size").alias("total_intake")))


def trainer_identity_conflicts(trainers: DataFrame) -> DataFrame:
    """Identified trainers whose id number or name differs between stored rows (NULL counts)."""
    def distinct_with_null(c):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("bigint"))

    out = identified_trainers(trainers).groupBy(UUID).agg(
        distinct_with_null("trainer_id_number").alias("id_numbers"),
        distinct_with_null("trainer_name").alias("names"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where((F.col("id_numbers") > 1) | (F.col("names") > 1))
