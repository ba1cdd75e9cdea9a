"""Physical plans stay JVM-side and distributed."""

import contextlib
import inspect
import io

import pytest

from coursecat import entrypoints

QUERIES = [name for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
           if fn.__module__ == entrypoints.__name__ and not name.startswith("_")
           and name not in ("catalogue", "responses")]

# Queries whose plans may hold a single-partition exchange, and why it stays small:
# global totals after map-side partial aggregation, a scalar newest stamp,
# windows over the distinct listing stamps or over one row per partition.
SINGLE_PARTITION_OK = {
    "assign_detail_batches", "detail_worklist", "compaction_report", "raw_key_duplicates",
    "source_row_check", "delisted_courses", "listing_snapshot_growth", "trainer_model_history", "provider_model_history", "check_models",
    "search_courses", "preview_backfill",
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, sf001, name):
    plan = plan_text(getattr(entrypoints, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan, f"{name} moves all rows to one partition"


def test_scan_prunes_columns(spark, sf001):
    plan = plan_text(entrypoints.registration_gaps(spark, sf001))
    assert "ReadSchema: struct<course_reference_number:string,course_run_id:string,course_run_start_date" in plan
    assert "address_block" not in plan


def test_compaction_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(entrypoints.compact_courses(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_identified_trainer_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(entrypoints.trainer_identity_conflicts(spark, sf001))
    assert "PushedFilters: [IsNotNull(trainer_uuid), Not(EqualTo(trainer_uuid,))]" in plan


def test_small_lookup_is_broadcast_by_measured_bytes(spark, sf001):
    plan = plan_text(entrypoints.model_locations(spark, sf001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["flatten_course_details", "flatten_trainers", "quarantine_bad_responses",
                                  "crawl_monitor"])
def test_bodies_are_parsed_once(spark, sf001, name):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(entrypoints, name)(spark, sf001).explain(mode="extended")
    physical = buf.getvalue().split("== Physical Plan ==")[1]
    assert physical.count("parseJson(body") == 1
