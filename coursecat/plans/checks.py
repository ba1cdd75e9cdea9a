"""Checks that the five models fit together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from coursecat.operators.pinning import pin
from coursecat.schemas import CRN

RUN, ROOM, UUID = "course_run_id", "address_room_uuid", "trainer_uuid"
UEN, NAME = "training_partner_uen", "training_partner_name"


def _result(name: str, per_value: DataFrame, failed: Column) -> DataFrame:
    return per_value.agg(F.count(F.lit(1)).alias("values_checked"), F.count_if(failed).alias("failures")) \
        .select(F.lit(name).alias("check_name"), "values_checked", "failures")


def missing_references(name: str, values: DataFrame, known: DataFrame) -> DataFrame:
    """Count the distinct non-NULL ``values`` and those that are not among ``known``; both have one column."""
    both = (values.toDF("value").withColumn("known", F.lit(False))
            .unionByName(known.toDF("value").withColumn("known", F.lit(True))).where("value is not null"))
    found = both.groupBy("value").agg(F.bool_or("known").alias("known"), F.bool_and("known").alias("unused"))
    return _result(name, found.where("not unused"), ~F.col("known"))


def repeated_keys(name: str, values: DataFrame) -> DataFrame:
    """Count the distinct non-NULL values of a column and those that more than one row holds."""
    rows = values.toDF("value").where("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return _result(name, rows, F.col("n") > 1)


def check_models(models: dict[str, DataFrame]) -> DataFrame:
    """One row per check over the five models: how many values were checked and how many fail.

    Courses, runs, providers, rooms and trainers that one model names must be in
    the model that describes them; course and run keys must be unique. ``models``
    maps the names of the stored models to their rows.
    """
    provider = F.when(F.col(UEN).isNotNull(), F.struct(UEN, NAME))
    courses = pin(models["courses"].select(CRN))
    runs = pin(models["course_runs"].select(CRN, RUN, ROOM, "trainer_uuids", provider.alias("provider")))
    trainers = pin(models["trainers"].select(UUID, "course_reference_numbers"))
    checks = [
        missing_references("run_course", runs.select(CRN), courses),
        missing_references("trainer_course", trainers.select(F.explode("course_reference_numbers")), courses),
        missing_references("run_provider", runs.select("provider"), models["training_providers"].select(provider)),
        missing_references("run_room", runs.select(ROOM), models["training_locations"].select(ROOM)),
        missing_references("run_trainer", runs.select(F.explode("trainer_uuids").alias("t")).where("t != ''"),
                           trainers.select(UUID)),
        repeated_keys("course_key", courses),
        repeated_keys("run_key", runs.select(RUN)),
    ]
    return reduce(DataFrame.unionByName, checks)
