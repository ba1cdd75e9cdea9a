"""Catalogue reports: coverage, demand, history, orphans and crawl monitoring."""

from __future__ import annotations

from collections.abc import Mapping

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from coursecat.operators.latest import first_per_group, newest_values
from coursecat.operators.pinning import pin
from coursecat.plans.courses import compact_courses, latest_attendance, latest_training_area
from coursecat.schemas import CRN, STAMP

AREA = ("area_of_training_id", "area_of_training_text")


def area_of_training_summary(training_areas: DataFrame, courses: DataFrame,
                             course_runs: DataFrame, course_details: DataFrame) -> DataFrame:
    """Courses, runs, mean listed fee and total attendees per latest area of training."""
    area = pin(latest_training_area(training_areas).where(F.col(CRN).isNotNull()))
    fee = newest_values(courses, CRN, ["course_fees"])
    attendees = latest_attendance(course_details)
    per_course = area.join(fee, on=CRN, how="left").join(attendees, on=CRN, how="left")
    by_course = per_course.groupBy(*AREA).agg(
        F.count_distinct(CRN).alias("count_courses"),
        F.avg("course_fees").alias("average_course_fees_sgd"),
        F.sum("count_attendees").alias("total_attendees"),
    )
    # Both sides are plain tables, so the runs of a hot course can be split.
    runs = course_runs.where(F.col("course_run_id").isNotNull()).select(CRN, "course_run_id")
    by_run = (area.join(runs, on=CRN, how="inner").groupBy(*AREA)
              .agg(F.count_distinct("course_run_id").alias("count_course_runs")))
    cond = [by_course[c].eqNullSafe(by_run[c]) for c in AREA]
    joined = by_course.join(by_run, on=reduce(lambda a, b: a & b, cond), how="left")
    return joined.select(
        *[by_course[c] for c in AREA], "count_courses",
        F.coalesce("count_course_runs", F.lit(0).cast("bigint")).alias("count_course_runs"),
        "average_course_fees_sgd", "total_attendees")


def job_role_demand(job_roles: DataFrame, course_details: DataFrame) -> DataFrame:
    """Courses and their attendees per exact job role text; each course counts once."""
    pairs = job_roles.select("job_role", CRN).distinct()
    attendees = latest_attendance(course_details)
    return (pairs.join(attendees, on=CRN, how="left").groupBy("job_role")
            .agg(F.count(CRN).alias("count_courses"), F.sum("count_attendees").alias("total_attendees")))


def language_coverage(languages: DataFrame, courses: DataFrame) -> DataFrame:
    """Courses and providers per stored language text."""
    pairs = languages.select("language_of_instruction", CRN).distinct()
    provider = compact_courses(courses).select(CRN, "training_partner_uen")
    return (pairs.join(provider, on=CRN, how="left").groupBy("language_of_instruction")
            .agg(F.count_distinct(CRN).alias("count_courses"),
                 F.count_distinct("training_partner_uen").alias("count_providers")))


def orphan_satellite_keys(courses: DataFrame, satellites: Mapping[str, DataFrame]) -> DataFrame:
    """Course keys of satellite and detail tables that no listing row carries."""
    listed = courses.select(CRN).where(F.col(CRN).isNotNull()).distinct()
    frames = []
    for name, df in satellites.items():
        counts = (df.where(F.col(CRN).isNotNull()).groupBy(CRN)
                  .agg(F.count(F.lit(1)).alias("row_count")))
        frames.append(counts.join(listed, on=CRN, how="left_anti")
                      .select(F.lit(name).alias("table_name"), CRN, "row_count"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def delisted_courses(courses: DataFrame) -> DataFrame:
    """Courses whose newest listing row is older than the newest listing stamp overall."""
    newest = courses.select(F.max(STAMP)).scalar()
    per_course = courses.where(F.col(CRN).isNotNull()).groupBy(CRN).agg(
        F.max(STAMP).alias("last_seen_at"), F.count_distinct(STAMP).alias("listing_versions"))
    return per_course.where(F.col("last_seen_at") < newest)


def listing_snapshot_growth(courses: DataFrame) -> DataFrame:
    """Courses seen, new and gone at each listing stamp."""
    seen = courses.where(F.col(CRN).isNotNull()).select(CRN, STAMP).distinct()
    stamps = courses.select(STAMP).distinct()
    # One row per listing stamp; every course of a crawl shares its stamp, so the
    # join below is broadcast (size-checked) rather than shuffled on that hot key.
    following = stamps.withColumn("_next", F.lead(STAMP).over(Window.orderBy(STAMP)))
    counts_seen = seen.groupBy(STAMP).agg(F.count(F.lit(1)).alias("courses_seen"))
    first_seen = seen.groupBy(CRN).agg(F.min(STAMP).alias(STAMP))
    counts_new = first_seen.groupBy(STAMP).agg(F.count(F.lit(1)).alias("new_courses"))
    nexts = seen.join(following, on=STAMP).where(F.col("_next").isNotNull())
    still = seen.select(CRN, F.col(STAMP).alias("_next"))
    gone = (nexts.join(still, on=[CRN, "_next"], how="left_anti")
            .groupBy(F.col("_next").alias(STAMP)).agg(F.count(F.lit(1)).alias("gone_courses")))
    zero = F.lit(0).cast("bigint")
    out = (stamps.join(counts_seen, on=STAMP, how="left").join(counts_new, on=STAMP, how="left")
           .join(gone, on=STAMP, how="left"))
    return out.select(
        F.col(STAMP).alias("snapshot_at"),
        F.coalesce("courses_seen", zero).alias("courses_seen"),
        F.coalesce("new_courses", zero).alias("new_courses"),
        F.coalesce("gone_courses", zero).alias("gone_courses"),
    ).orderBy("snapshot_at")


# Listing fields whose changes the change log tracks, in alphabetical order.
TRACKED_FIELDS = (
    "course_duration", "course_fees", "course_title", "quality_rating_out_of_5",
    "training_partner_name", "training_partner_uen",
)


def course_change_log(courses: DataFrame) -> DataFrame:
    """Per course and stamp, the tracked fields that differ from the previous stored version."""
    keyed = courses.where(F.col(CRN).isNotNull())
    rest = [c for c in keyed.columns if c not in (CRN, STAMP)]
    versions = first_per_group(keyed, [CRN, STAMP], [F.col(c).asc_nulls_first() for c in rest])
    w = Window.partitionBy(CRN).orderBy(STAMP)
    prev = versions.select(
        CRN, STAMP, F.lag(STAMP).over(w).alias("previous_at"),
        *[F.col(c) for c in TRACKED_FIELDS],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED_FIELDS])
    changed = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in TRACKED_FIELDS]),
        lambda x: x.isNotNull())
    out = prev.where(F.col("previous_at").isNotNull()).select(
        CRN, F.col(STAMP).alias("changed_at"), "previous_at", changed.alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)
