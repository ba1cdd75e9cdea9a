"""The detail work list: which listed courses to fetch, in which batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursecat.operators.batches import batch_number, with_global_position
from coursecat.operators.latest import newest_per_key
from coursecat.plans.listing import flatten_listing_courses, stamped_documents
from coursecat.schemas import COURSES, CRN, STAMP


def worklist_keys(courses: DataFrame, start_from: str | None = None) -> DataFrame:
    """Distinct listed crns, bounded below by ``start_from`` (inclusive, code-point order)."""
    keys = courses.select(CRN)
    if start_from:
        keys = keys.where(F.col(CRN) >= F.lit(start_from))
    return keys.distinct()


def detail_worklist(courses: DataFrame, start_from: str | None = None) -> DataFrame:
    """Sorted distinct crns with 1-based positions, NULL first when no bound is given."""
    return with_global_position(worklist_keys(courses, start_from), F.col(CRN).asc_nulls_first())


def assign_detail_batches(courses: DataFrame, start_from: str | None = None, size: int = 100) -> DataFrame:
    """The work list cut into consecutive batches of ``size``; the last may be short."""
    return detail_worklist(courses, start_from).withColumn("batch", batch_number("position", size))


# Columns that change without a change to the course itself.
RATINGS = ("quality_count_respondents", "quality_rating_out_of_5")


def detail_refetch_worklist(responses: DataFrame, courses: DataFrame, course_details: DataFrame) -> DataFrame:
    """Courses of the landed crawls whose details should be requested again, and why.

    Compares the newest landed listing row of each course with the newest stored
    one: ``no_details`` if none are stored, ``new_listing`` if the course was never
    listed, ``changed`` if anything but its stamp and ratings differs. To be run
    before the crawls are ingested.
    """
    landed = flatten_listing_courses(stamped_documents(responses), keep=(STAMP,)).select(*COURSES.columns)
    new = newest_per_key(landed.where(F.col(CRN).isNotNull()), [CRN])
    old = newest_per_key(courses.where(F.col(CRN).isNotNull()), [CRN])
    compared = [c for c in COURSES.columns if c not in (CRN, STAMP, *RATINGS)]
    stored = old.select(CRN, F.struct(*compared).alias("_stored"))
    detailed = course_details.select(CRN).distinct().withColumn("_detailed", F.lit(True))
    reason = (F.when(F.col("_detailed").isNull(), "no_details")
              .when(F.col("_stored").isNull(), "new_listing")
              .when(~F.struct(*compared).eqNullSafe(F.col("_stored")), "changed"))
    return (new.join(stored, on=CRN, how="left").join(detailed, on=CRN, how="left")
            .select(CRN, reason.alias("reason"), F.col(STAMP).alias("listed_at"))
            .where("reason is not null").orderBy(CRN))


def source_row_check(courses: DataFrame) -> DataFrame:
    """One row: the listing table's row count and whether it has any rows."""
    return courses.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("courses").alias("table_name"), "row_count", (F.col("row_count") > 0).alias("ok"))


class EmptySourceTable(RuntimeError):
    """Raised when detail ingest finds no listing rows to work from."""


def require_rows(check: DataFrame) -> None:
    """Fail the calling job when the source check reports an empty table."""
    row = check.select("ok").first()
    if row is None or not row["ok"]:
        raise EmptySourceTable("the courses table is empty; detail ingest has nothing to fetch")
