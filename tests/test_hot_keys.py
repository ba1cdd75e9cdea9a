"""Joins split the rows of a course that holds most of a table (made-up rows)."""

import pytest

from coursecat.operators.latest import newest_values
from coursecat.plans import estimates, providers, reports, runs, trainers
from coursecat.schemas import RAW_TABLES, STAMP

MANY = 30_000


@pytest.fixture(scope="module")
def tables(spark):
    """Four rows in five belong to one course."""
    crn = "if(id % 5 = 0, concat('C', id), 'HOT')"
    values = {"course_reference_number": crn, "course_run_id": "concat('R', id)", "trainer_uuid": "concat('T', id)",
              "area_of_training_id": "cast(id % 7 as string)", "training_partner_uen": "concat('U', id % 9)",
              "training_partner_name": "'N'", "count_attendees": "id", "registration_start_date": "'2026-01-01'",
              "registration_end_date": "'2026-12-31'", STAMP: "timestamp_ntz'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id)"}
    return {name: spark.range(MANY).selectExpr(*[
        f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in spec.schema])
        for name, spec in RAW_TABLES.items()}


QUERIES = {
    "attach_attendance": lambda t: providers.attach_attendance(t["courses"], t["course_details"]),
    "model_course_runs": lambda t: runs.model_course_runs(t["course_runs"], t["courses"], t["training_areas"], t["trainers"]),
    "open_runs": lambda t: runs.open_runs(t["course_runs"], t["courses"], "2026-10-01"),
    "area_of_training_summary": lambda t: reports.area_of_training_summary(
        t["training_areas"], t["courses"], t["course_runs"], t["course_details"]),
    "approx_provider_reach": lambda t: estimates.approx_provider_reach(t["courses"], t["trainers"], t["course_runs"]),
    "trainer_area_counts": lambda t: trainers.trainer_area_counts(trainers.trainer_courses(t["trainers"]), t["training_areas"]),
}


@pytest.mark.parametrize("name", QUERIES)
def test_hot_course_is_split(tables, executed_plans, name):
    with executed_plans() as plans:
        QUERIES[name](tables).collect()
    assert any("skewed" in plan for plan in plans)


def test_area_counts_read_no_provider_rows(spark, sf001):
    from coursecat import entrypoints
    assert "training_partner" not in entrypoints.trainer_area_counts(spark, sf001)._jdf.queryExecution().toString()


@pytest.mark.parametrize("tied", [False, True])
def test_newest_values_read_wide_rows_only_for_ties(spark, executed_plans, scratch, tied):
    """Values equal those of the newest whole row; the long text is read if two rows share the newest stamp."""
    rows = [("A", 1, "z", 1), ("A", 2, "x", 2), ("B", 5, "x", 3), ("B", 5, "y", 3), (None, 1, "x", 4), ("C", None, "x", 5)]
    rows += [("A", 2, "a", 9)] if tied else []
    frame = spark.createDataFrame(rows, "k string, s int, long_text string, v int").selectExpr(
        "k", "timestamp_ntz'2026-01-01 00:00:00' + make_interval(0, 0, 0, s) as at", "long_text", "v")
    frame.write.parquet(f"{scratch}/t")
    with executed_plans() as plans:
        got = newest_values(spark.read.parquet(f"{scratch}/t"), "k", ["v"], "at").collect()
    assert {tuple(r) for r in got} == {("A", 9 if tied else 2), ("B", 3), (None, 4), ("C", 5)}
    assert any("long_text" in plan for plan in plans) == tied
