"""Estimates for dashboards where a small, bounded error is acceptable.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which are
exact for small sets and near 0.8% relative error at lgConfigK 14; quantiles
use ``percentile_approx``, which returns actual values of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursecat.operators.pinning import pin
from coursecat.plans.courses import latest_training_area
from coursecat.plans.providers import provider_of_course
from coursecat.plans.trainers import identified_trainers
from coursecat.schemas import CRN

SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _approx_distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))


def approx_provider_reach(courses: DataFrame, trainers: DataFrame, course_runs: DataFrame) -> DataFrame:
    """Exact courses and estimated distinct trainers and runs per provider uen."""
    # Written out, so that the trainers and runs of a hot course can be split.
    provider = pin(provider_of_course(courses).where(F.col("training_partner_uen").isNotNull())
                   .select(CRN, "training_partner_uen"))
    courses_per = provider.groupBy("training_partner_uen").agg(F.count_distinct(CRN).alias("count_courses"))
    trainer_pairs = identified_trainers(trainers).select(CRN, "trainer_uuid")
    reach_trainers = (provider.join(trainer_pairs, on=CRN).groupBy("training_partner_uen")
                      .agg(_approx_distinct("trainer_uuid").alias("approx_trainers")))
    run_pairs = course_runs.where(F.col("course_run_id").isNotNull()).select(CRN, "course_run_id")
    reach_runs = (provider.join(run_pairs, on=CRN).groupBy("training_partner_uen")
                  .agg(_approx_distinct("course_run_id").alias("approx_runs")))
    zero = F.lit(0).cast("bigint")
    out = (courses_per.join(reach_trainers, on="training_partner_uen", how="left")
           .join(reach_runs, on="training_partner_uen", how="left"))
    return out.select("training_partner_uen", "count_courses",
                      F.coalesce(F.col("approx_trainers").cast("bigint"), zero).alias("approx_trainers"),
                      F.coalesce(F.col("approx_runs").cast("bigint"), zero).alias("approx_runs"))


def fee_quantiles_by_area(training_areas: DataFrame, courses: DataFrame) -> DataFrame:
    """Exact fee count and estimated quartiles per latest area of training."""
    area = latest_training_area(training_areas)
    fees = provider_of_course(courses).where(F.col("course_fees").isNotNull()).select(CRN, "course_fees")
    joined = area.join(fees, on=CRN)
    q = F.percentile_approx("course_fees", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = joined.groupBy("area_of_training_id", "area_of_training_text").agg(
        F.count(F.lit(1)).alias("count_fees"), q.alias("_q"))
    return out.select("area_of_training_id", "area_of_training_text", "count_fees",
                      F.col("_q")[0].alias("fee_p25"), F.col("_q")[1].alias("fee_median"),
                      F.col("_q")[2].alias("fee_p75"))
