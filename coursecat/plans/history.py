"""The trainer model as it stood after each listing crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from coursecat.functions.identity import age_label
from coursecat.operators.latest import first_per_group
from coursecat.operators.pinning import pin
from coursecat.plans.trainers import AREA_ID, AREA_TEXT, MODEL_TRAINERS_COLUMNS, NAME, UEN, UUID, identified_trainers, model_trainers
from coursecat.schemas import CRN, STAMP

# The number of a crawl as text of one length, which goes in front of a key and can be cut off again.
TAG_LENGTH = 10


def crawl_stamps(courses: DataFrame) -> Column:
    """The distinct listing stamps in order, as an array: one entry per crawl."""
    found = courses.where(F.col(STAMP).isNotNull()).agg(F.sort_array(F.collect_set(STAMP).cast("array<string>"))).first()[0]
    return F.array(*map(F.lit, found)).cast("array<timestamp_ntz>")


def first_crawl(stamps: Column) -> Column:
    """The number, from 1, of the first crawl whose snapshot covers a row.

    A snapshot covers what was stored before the next listing stamp, since a crawl's
    detail rows come after its listing rows; the last one covers all rows.
    """
    return F.greatest(F.lit(1), F.size(F.filter(stamps, lambda at: at <= F.col(STAMP))))


def area_changes(training_areas: DataFrame, crawl: Column) -> DataFrame:
    """Area rows that changed a course's latest area, with the crawl since which they count."""
    newest = [F.col(STAMP).desc_nulls_last(), F.col(AREA_ID).asc_nulls_first(), F.col(AREA_TEXT).asc_nulls_first()]
    picked = first_per_group(training_areas.withColumn("_from", crawl), [CRN, "_from"], newest)
    area = F.struct(AREA_ID, AREA_TEXT)
    before = F.lag(area).over(Window.partitionBy(CRN).orderBy("_from"))
    return picked.withColumn("_before", before).where(~area.eqNullSafe(F.col("_before"))).drop("_before")


def trainer_model_history(trainers: DataFrame, training_areas: DataFrame, courses: DataFrame) -> DataFrame:
    """Rows of the trainer model for every listing stamp, with ``snapshot_at``.

    Profiles are built only for crawls in which something about a trainer changes: own
    rows, or the area or the providers of a course taught. Each is then repeated for
    the crawls up to the next change, with the age as of the snapshot's day. All
    profiles are built at once, with the crawl's number in front of the keys. Holds
    personal data.
    """
    stamps = crawl_stamps(courses)
    crawl = first_crawl(stamps)
    rows = identified_trainers(trainers).withColumn("_from", crawl)
    taught = pin(rows.groupBy(UUID, CRN).agg(F.min("_from").alias("_from")))
    areas = pin(area_changes(training_areas, crawl))
    providers = pin(courses.withColumn("_from", crawl).where(F.col(UEN).isNotNull() & F.col(NAME).isNotNull())
                    .groupBy(CRN, UEN, NAME).agg(F.min("_from").alias("_from")))

    course_changes = pin(areas.select(CRN, F.col("_from").alias("_since")).union(providers.select(CRN, "_from")).distinct())
    changes = (rows.select(UUID, "_from")
               .union(taught.join(course_changes, CRN).select(UUID, F.greatest("_from", "_since"))).distinct())
    following = F.lead("_from").over(Window.partitionBy(UUID).orderBy("_from"))
    spans = pin(changes.select(UUID, F.col("_from").alias("_at"), F.coalesce(following - 1, F.size(stamps)).alias("_to")))
    needed = pin(taught.join(spans, UUID).where("_at >= _from").select(CRN, "_at").distinct())

    def tagged(table: DataFrame, crawls: DataFrame, on: str, *keys: str) -> DataFrame:
        """Copies of rows for each of the crawls of their trainer or course that cover them."""
        copies = table.join(crawls.select(on, "_at"), on).where("_at >= _from")
        tag = F.lpad(F.col("_at").cast("string"), TAG_LENGTH, "0")
        return copies.select(*[F.concat(tag, c).alias(c) if c in keys else F.col(c) for c in table.columns if c != "_from"])

    def untagged(key: Column) -> Column:
        return F.substr(key, F.lit(TAG_LENGTH + 1))

    at = F.left(F.col(UUID), F.lit(TAG_LENGTH)).cast("int")
    model = model_trainers(tagged(rows, spans, UUID, UUID, CRN), tagged(areas, needed, CRN, CRN),
                           tagged(providers, needed, CRN, CRN), as_of=F.element_at(stamps, at))
    profiles = model.select("*", at.alias("_at")).withColumns({
        UUID: untagged(F.col(UUID)), "course_reference_numbers": F.transform("course_reference_numbers", untagged)})
    spread = profiles.join(spans, [UUID, "_at"]).withColumn("_crawl", F.explode(F.sequence("_at", "_to")))
    return (spread.withColumn("snapshot_at", F.element_at(stamps, F.col("_crawl")))
            .withColumn("age", age_label("trainer_id_number", "year_of_birth", F.col("snapshot_at")))
            .select("snapshot_at", *MODEL_TRAINERS_COLUMNS))
