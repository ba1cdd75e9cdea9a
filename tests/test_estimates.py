"""Estimates stay within their stated error against exact answers."""

import os

from pyspark.sql import functions as F

from coursecat import entrypoints
from coursecat.plans.courses import compact_courses, latest_training_area
from coursecat.plans.trainers import identified_trainers


def test_provider_reach_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    cat = entrypoints.catalogue(spark, folder)
    provider = (compact_courses(cat.scan("courses")).where(F.col("training_partner_uen").isNotNull())
                .select("course_reference_number", "training_partner_uen"))
    trainers = identified_trainers(cat.scan("trainers")).select("course_reference_number", "trainer_uuid")
    runs = cat.scan("course_runs").where(F.col("course_run_id").isNotNull()).select(
        "course_reference_number", "course_run_id")
    exact_trainers = dict(provider.join(trainers, "course_reference_number").groupBy("training_partner_uen")
                          .agg(F.count_distinct("trainer_uuid")).collect())
    exact_runs = dict(provider.join(runs, "course_reference_number").groupBy("training_partner_uen")
                      .agg(F.count_distinct("course_run_id")).collect())
    got = entrypoints.approx_provider_reach(spark, folder).collect()
    assert got
    for row in got:
        for estimate, exact in ((row.approx_trainers, exact_trainers.get(row.training_partner_uen, 0)),
                                (row.approx_runs, exact_runs.get(row.training_partner_uen, 0))):
            if exact < 100:
                assert estimate == exact
            else:
                assert abs(estimate - exact) <= 0.05 * exact


def test_fee_quartiles_are_fees_of_the_group_near_the_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    cat = entrypoints.catalogue(spark, folder)
    area = latest_training_area(cat.scan("training_areas"))
    fees = compact_courses(cat.scan("courses")).where(F.col("course_fees").isNotNull()).select(
        "course_reference_number", "course_fees")
    groups = {}
    for r in area.join(fees, "course_reference_number").collect():
        groups.setdefault((r.area_of_training_id, r.area_of_training_text), []).append(r.course_fees)
    got = entrypoints.fee_quantiles_by_area(spark, folder).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.area_of_training_id, row.area_of_training_text)])
        n = len(values)
        assert row.count_fees == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.25, row.fee_p25), (0.5, row.fee_median), (0.75, row.fee_p75)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rank - q * n) for rank in ranks) <= slack
