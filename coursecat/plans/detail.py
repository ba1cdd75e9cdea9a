"""Detail payloads: validation and the five detail tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from coursecat.functions.json import (
    is_object, is_string, json_array, json_field, json_integer, json_kind, json_text,
    member, object_or_empty, with_parsed,
)
from coursecat.functions.text import strip_text
from coursecat.schemas import CRN
from coursecat.sources.landing import detail_responses


def valid_detail_rows(responses: DataFrame) -> DataFrame:
    """Status-200 detail answers whose body is a JSON object with a ``data`` key.

    Adds ``d``: the data object, or an empty object when data is null or not an
    object, so every field of it then reads as missing.
    """
    rows = detail_responses(responses).where((F.col("status") == 200) & F.col("body").isNotNull())
    parsed = with_parsed(rows)
    data = member("_v", "$.data")
    valid = parsed.where(is_object("_v") & data.isNotNull()).withColumn("_data", data)
    kind = (F.when(is_object("_data"), F.lit("object"))
            .when(json_kind("_data") == "VOID", F.lit("null"))
            .otherwise(F.lit("other")))
    return valid.withColumn("data_kind", kind).withColumn("d", object_or_empty("_data"))


def valid_detail_payloads(responses: DataFrame) -> DataFrame:
    return valid_detail_rows(responses).select("response_id", CRN, "data_kind")


def _crn(v: str = "d") -> Column:
    return json_field(v, "$.courseReferenceNumber").alias(CRN)


# Detail data field behind each text column of the course_details table.
DETAIL_FIELDS = (
    ("course_title", "courseTitle"),
    ("course_objective", "courseObjective"),
    ("course_content", "courseContent"),
    ("entry_requirement", "entryRequirement"),
    ("training_days", "numberOfTrainingDay"),
    ("training_duration_hours", "totalTrainingDurationHour"),
)


# Columns of the payload that its rows carry along.
KEEP = ("response_id",)


def flatten_course_details(payloads: DataFrame, keep: tuple[str, ...] = KEEP) -> DataFrame:
    """One course_details row per valid payload (without the stamp)."""
    qualification = object_or_empty(member("d", "$.qualificationAttained"))
    return payloads.select(
        *keep, _crn(),
        *[json_field("d", f"$.{field}").alias(column) for column, field in DETAIL_FIELDS],
        json_integer("d", "$.courseAttendeeCount").alias("count_attendees"),
        json_field(qualification, "$.qualificationAttainedCode").alias("qualification_attained_id"),
        json_field(qualification, "$.description").alias("qualification_attained_name"),
    )


def flatten_training_modes(payloads: DataFrame, keep: tuple[str, ...] = KEEP) -> DataFrame:
    """One row per modeOfTrainings element; a non-object element gives a blank description."""
    modes = payloads.select(*keep, _crn(), F.explode(json_array("d", "$.modeOfTrainings")).alias("_m"))
    description = F.when(is_object("_m"), json_field("_m", "$.description")).otherwise(F.lit(""))
    return modes.select(*keep, CRN, description.alias("mode_of_training_description"))


# Run element field behind each column of the course_runs table.
RUN_FIELDS = (
    ("course_run_id", "courseRunId"),
    ("course_run_start_date", "courseStartDate"),
    ("course_run_end_date", "courseEndDate"),
    ("registration_start_date", "registrationOpeningDate"),
    ("registration_end_date", "registrationClosingDate"),
    ("course_run_training_mode", "modeOfTraining"),
    ("course_intake_size", "intakeSize"),
    ("address_block", "block"),
    ("address_street", "street"),
    ("address_floor", "floor"),
    ("address_unit", "unit"),
    ("address_building", "building"),
    ("address_postal_code", "postalCode"),
    ("address_room", "room"),
)


def _object_runs(payloads: DataFrame, keep: tuple[str, ...] = KEEP) -> DataFrame:
    runs = payloads.select(*keep, _crn(), F.explode(json_array("d", "$.courseRuns")).alias("_r"))
    return runs.where(is_object("_r"))


def flatten_course_runs(payloads: DataFrame, keep: tuple[str, ...] = KEEP) -> DataFrame:
    """One course_runs row per object element of courseRuns; other elements are skipped."""
    cols = []
    for column, field in RUN_FIELDS:
        path = f"$.{field}"
        expr = json_integer("_r", path) if column == "course_intake_size" else json_field("_r", path)
        cols.append(expr.alias(column))
    return _object_runs(payloads, keep).select(*keep, CRN, *cols)


# Trainer object field behind each column of the trainers table.
TRAINER_FIELDS = (
    ("trainer_id", "trainerId"),
    ("trainer_id_number", "idNumber"),
    ("trainer_id_type_code", "idTypeCode"),
    ("trainer_uuid", "uuid"),
    ("trainer_name", "name"),
    ("trainer_email", "email"),
    ("trainer_practice_area", "domainAreaOfPractice"),
    ("trainer_qualification_level", "qualificationLevel"),
    ("trainer_experience", "experience"),
)


def flatten_trainers(payloads: DataFrame, keep: tuple[str, ...] = KEEP) -> DataFrame:
    """One trainers row per object link of each object run; a missing trainer gives blanks."""
    runs = _object_runs(payloads, keep).select(*keep, CRN, json_field("_r", "$.courseRunId").alias("course_run_id"),
                                         F.explode(json_array("_r", "$.linkCourseRunTrainer")).alias("_l"))
    links = runs.where(is_object("_l")).withColumn("_t", object_or_empty(member("_l", "$.trainer")))
    return links.select(*keep, CRN, "course_run_id",
                        *[json_field("_t", f"$.{field}").alias(column) for column, field in TRAINER_FIELDS])


def flatten_job_roles(payloads: DataFrame, keep: tuple[str, ...] = KEEP) -> DataFrame:
    """Comma-separated job roles split, stripped, blanks dropped, repeats kept."""
    text = F.when(is_string("d", "$.relevantJobRoles"), json_text("d", "$.relevantJobRoles"))
    pieces = F.filter(F.transform(F.split(text, ","), strip_text), lambda p: p != "")
    return payloads.select(*keep, _crn(), F.explode(pieces).alias("job_role"))


DETAIL_FLATTENERS = {
    "course_details": flatten_course_details,
    "mode_of_trainings": flatten_training_modes,
    "job_roles": flatten_job_roles,
    "course_runs": flatten_course_runs,
    "trainers": flatten_trainers,
}
