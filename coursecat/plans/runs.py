"""Course-run queries: dates, address keys, rooms, and the run and location models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from coursecat.functions.address import ADDRESS_PARTS, address_key, complete_address
from coursecat.functions.text import month_start, to_day
from coursecat.operators.collect import blank_filled_set, empty_if_null
from coursecat.operators.defaults import fill_defaults
from coursecat.operators.joins import join_facts
from coursecat.operators.latest import newest_per_key
from coursecat.plans.courses import latest_training_area
from coursecat.plans.providers import provider_of_course
from coursecat.schemas import CRN

RUN = "course_run_id"
KEY = "address_room_uuid"


def compact_runs(course_runs: DataFrame) -> DataFrame:
    """Newest whole row per course run id."""
    return newest_per_key(course_runs, [RUN])


def registration_gaps(course_runs: DataFrame) -> DataFrame:
    """Signed days from registration close to start, and from registration open to close."""
    start = to_day("course_run_start_date")
    reg_start = to_day("registration_start_date")
    reg_end = to_day("registration_end_date")
    return course_runs.select(
        RUN, CRN,
        start.alias("course_run_start_date"),
        reg_start.alias("registration_start_date"),
        reg_end.alias("registration_end_date"),
        F.datediff(start, reg_end).cast("bigint").alias("days_registration_end_2_course_start"),
        F.datediff(reg_end, reg_start).cast("bigint").alias("days_registration_start2end"),
    )


def run_address_keys(course_runs: DataFrame) -> DataFrame:
    """Each stored run with its room address key."""
    return course_runs.select(RUN, CRN, address_key().alias(KEY))


def room_usage(course_runs: DataFrame) -> DataFrame:
    """Distinct courses and runs per complete address; the all-blank address is one group."""
    complete = course_runs.where(complete_address()).withColumn(KEY, address_key())
    return complete.groupBy(KEY, *ADDRESS_PARTS).agg(
        F.count_distinct(CRN).alias("count_courses"),
        F.count_distinct(RUN).alias("count_course_runs"),
    )


def model_locations(course_runs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each complete run address geocoded by postal code; a repeated code multiplies rows."""
    rooms = room_usage(course_runs)
    lookup = addresses.select(
        F.col("postal_code"), "block_number", "road_name", "latitude", "longitude")
    joined = rooms.join(lookup, rooms["address_postal_code"] == lookup["postal_code"], "left")
    out = joined.select(
        KEY, "address_postal_code",
        F.coalesce("block_number", "address_block").alias("address_block"),
        F.coalesce("road_name", "address_street").alias("address_street"),
        "address_building", "address_floor", "address_unit", "address_room",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "count_courses", "count_course_runs",
    )
    return out.orderBy(F.col("address_postal_code").asc_nulls_first(), F.col("address_room").asc_nulls_first())


def run_roster(trainers: DataFrame) -> DataFrame:
    """Per run: sorted distinct trainer uuids (NULL shown as blank) and distinct non-NULL count."""
    return trainers.groupBy(RUN).agg(
        blank_filled_set("trainer_uuid").alias("trainer_uuids"),
        F.count_distinct("trainer_uuid").alias("count_trainers_with_info"),
    )


MODEL_COURSE_RUNS_COLUMNS = (
    RUN, CRN, "area_of_training_id", "area_of_training_text", "course_run_start_date",
    "course_run_end_date", "registration_start_date", "registration_end_date",
    "course_run_training_mode", "course_intake_size", KEY, "training_partner_uen",
    "training_partner_name", "trainer_uuids", "count_trainers_with_info",
    "days_registration_end_2_course_start", "days_registration_start2end",
)


def model_course_runs(course_runs: DataFrame, courses: DataFrame, training_areas: DataFrame,
                      trainers: DataFrame) -> DataFrame:
    """Each stored run with dates, address key, provider, latest area, roster and gaps."""
    start = to_day("course_run_start_date")
    reg_start = to_day("registration_start_date")
    reg_end = to_day("registration_end_date")
    runs = course_runs.select(
        RUN, CRN,
        start.alias("course_run_start_date"),
        to_day("course_run_end_date").alias("course_run_end_date"),
        reg_start.alias("registration_start_date"),
        reg_end.alias("registration_end_date"),
        "course_run_training_mode", "course_intake_size",
        address_key().alias(KEY),
        F.datediff(start, reg_end).cast("bigint").alias("days_registration_end_2_course_start"),
        F.datediff(reg_end, reg_start).cast("bigint").alias("days_registration_start2end"),
    )
    provider = provider_of_course(courses).drop("course_fees")
    area = latest_training_area(training_areas)
    roster = run_roster(trainers)
    out = (join_facts(runs, provider.join(area, on=CRN, how="full"), CRN)
           .join(roster, on=RUN, how="left")
           .withColumn("trainer_uuids", empty_if_null("trainer_uuids")))
    out = fill_defaults(out, {"count_trainers_with_info": 0})
    return (out.select(*MODEL_COURSE_RUNS_COLUMNS)
            .orderBy(F.col(CRN).desc_nulls_last(), F.col(RUN).asc_nulls_first()))


def open_runs(course_runs: DataFrame, courses: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Current runs open for registration on ``as_of``, with their course's provider name."""
    day = F.lit(as_of).cast("date")
    runs = compact_runs(course_runs)
    reg_start, reg_end = to_day("registration_start_date"), to_day("registration_end_date")
    open_now = runs.where((reg_start <= day) & (day <= reg_end)).select(
        RUN, CRN, reg_end.alias("registration_end_date"),
        to_day("course_run_start_date").alias("course_run_start_date"),
        "course_run_training_mode", "course_intake_size")
    provider = provider_of_course(courses).select(CRN, "training_partner_name")
    return (join_facts(open_now, provider, CRN, computed_rows=True)
            .select(RUN, CRN, "registration_end_date", "course_run_start_date",
                    "course_run_training_mode", "course_intake_size", "training_partner_name")
            .orderBy("registration_end_date", RUN))


def runs_by_month_and_mode(course_runs: DataFrame) -> DataFrame:
    """Current runs and total intake per start month and training mode."""
    runs = compact_runs(course_runs)
    return (runs.withColumn("start_month", month_start(to_day("course_run_start_date")))
            .groupBy("start_month", "course_run_training_mode")
            .agg(F.count(F.lit(1)).alias("count_course_runs"),
                 F.sum("course_intake_size").alias("total_intake")))


def ungeocoded_postal_codes(course_runs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Postal codes of complete run addresses missing from the lookup, with runs and courses."""
    complete = course_runs.where(complete_address())
    codes = addresses.select(F.col("postal_code").alias("address_postal_code")).distinct()
    missing = complete.join(codes, on="address_postal_code", how="left_anti")
    return missing.groupBy("address_postal_code").agg(
        F.count_distinct(RUN).alias("count_course_runs"),
        F.count_distinct(CRN).alias("count_courses"),
    )


def address_key_collisions(course_runs: DataFrame) -> DataFrame:
    """Address keys standing for two or more distinct seven-part addresses."""
    keyed = course_runs.withColumn(KEY, address_key()).where(F.col(KEY).isNotNull())
    out = keyed.groupBy(KEY).agg(
        F.count_distinct(*[F.col(p) for p in ADDRESS_PARTS]).alias("count_addresses"),
        F.count_distinct(RUN).alias("count_course_runs"),
    )
    return out.where(F.col("count_addresses") >= 2)
