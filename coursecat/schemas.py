"""Declared schemas and keys of the landed answers, raw tables and lookup.

Nothing is inferred: every reader passes one of these schemas, so a column that
is missing from a file reads as NULL instead of changing the table's type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

CRN = "course_reference_number"
STAMP = "_accessed_at"


# The column types the declarations below use.
_TYPES = {"string": StringType(), "bigint": LongType(), "int": IntegerType(),
          "double": DoubleType(), "timestamp_ntz": TimestampNTZType()}


def schema_of(ddl: str) -> StructType:
    """A StructType from "name type, name type, ..." (no Spark session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return schema_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _spec(name: str, ddl: str, *key: str) -> TableSpec:
    return TableSpec(name, ddl, tuple(key))


# Landed API answers: one row per HTTP answer, body kept as JSON text.
RESPONSES = _spec(
    "api_responses",
    "response_id bigint, endpoint string, crawl_id string, start_row bigint, "
    "course_reference_number string, status int, body string, fetched_at timestamp_ntz",
    "response_id",
)

COURSES = _spec(
    "courses",
    "course_uuid string, course_reference_number string, course_created_date string, "
    "course_nearest_start_date string, course_funding_method string, "
    "quality_count_respondents string, quality_rating_out_of_5 string, course_title string, "
    "course_duration string, course_fees double, training_partner_name string, "
    "training_partner_uen string, training_partner_course_reference string, "
    "_accessed_at timestamp_ntz",
    CRN,
)
TRAINING_AREAS = _spec(
    "training_areas",
    "course_reference_number string, area_of_training_id string, area_of_training_text string, "
    "_accessed_at timestamp_ntz",
    CRN, "area_of_training_id",
)
LANGUAGES = _spec(
    "languages",
    "course_reference_number string, language_of_instruction string, _accessed_at timestamp_ntz",
    CRN, "language_of_instruction",
)
FEATURED_INITIATIVES = _spec(
    "featured_initiatives",
    "course_reference_number string, featured_initiatives_tag string, _accessed_at timestamp_ntz",
    CRN, "featured_initiatives_tag",
)
SCHEME_INITIATIVES = _spec(
    "scheme_initiatives",
    "course_reference_number string, scheme_initiatives_tag string, _accessed_at timestamp_ntz",
    CRN, "scheme_initiatives_tag",
)
COURSE_DETAILS = _spec(
    "course_details",
    "course_reference_number string, course_title string, course_objective string, "
    "course_content string, entry_requirement string, training_days string, "
    "training_duration_hours string, count_attendees bigint, qualification_attained_id string, "
    "qualification_attained_name string, _accessed_at timestamp_ntz",
    CRN,
)
MODE_OF_TRAININGS = _spec(
    "mode_of_trainings",
    "course_reference_number string, mode_of_training_description string, _accessed_at timestamp_ntz",
    CRN, "mode_of_training_description",
)
JOB_ROLES = _spec(
    "job_roles",
    "course_reference_number string, job_role string, _accessed_at timestamp_ntz",
    CRN, "job_role",
)
COURSE_RUNS = _spec(
    "course_runs",
    "course_reference_number string, course_run_id string, course_run_start_date string, "
    "course_run_end_date string, registration_start_date string, registration_end_date string, "
    "course_run_training_mode string, course_intake_size bigint, address_block string, "
    "address_street string, address_floor string, address_unit string, address_building string, "
    "address_postal_code string, address_room string, _accessed_at timestamp_ntz",
    "course_run_id",
)
TRAINERS = _spec(
    "trainers",
    "course_reference_number string, course_run_id string, trainer_id string, "
    "trainer_id_number string, trainer_id_type_code string, trainer_uuid string, "
    "trainer_name string, trainer_email string, trainer_practice_area string, "
    "trainer_qualification_level string, trainer_experience string, _accessed_at timestamp_ntz",
    "course_run_id", "trainer_id_number", "trainer_uuid",
)

# Postal-code lookup supplied by the user; files may spell latitude as "latitutde".
ADDRESSES = _spec(
    "addresses",
    "postal_code string, block_number string, road_name string, latitude double, longitude double",
    "postal_code",
)

LISTING_TABLES = (COURSES, TRAINING_AREAS, LANGUAGES, FEATURED_INITIATIVES, SCHEME_INITIATIVES)
DETAIL_TABLES = (COURSE_DETAILS, MODE_OF_TRAININGS, JOB_ROLES, COURSE_RUNS, TRAINERS)
RAW_TABLES = {spec.name: spec for spec in LISTING_TABLES + DETAIL_TABLES}
ALL_TABLES = {**RAW_TABLES, RESPONSES.name: RESPONSES, ADDRESSES.name: ADDRESSES}

MODEL_NAMES = ("courses", "course_runs", "training_providers", "training_locations", "trainers")
