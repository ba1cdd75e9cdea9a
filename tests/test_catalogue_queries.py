"""Search, refetch list, model history and model checks against plain versions."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from coursecat import entrypoints
from coursecat.plans import checks, listing
from coursecat.plans.trainers import model_trainers
from coursecat.plans.worklist import RATINGS
from coursecat.schemas import COURSES, CRN, STAMP
from tests.compare import normalise


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def test_search_equals_plain_scores(spark, folder):
    courses = {r[CRN]: r for r in entrypoints.compact_courses(spark, folder).collect() if r[CRN] is not None}
    details = {r[CRN]: r for r in entrypoints.latest_course_details(spark, folder).collect()}
    docs = {}
    for crn, row in courses.items():
        more = details.get(crn)
        parts = [row.course_title, more and more.course_objective, more and more.course_content]
        docs[crn] = [w.lower() for w in re.findall(r"[^\W_]+", " ".join(p or "" for p in parts))]
    mean = sum(map(len, docs.values())) / len(docs)
    scores = {}
    for word in {"data", "the", "course"}:
        holders = [crn for crn, words in docs.items() if word in words]
        for crn in holders:
            f = docs[crn].count(word)
            scores[crn] = scores.get(crn, 0) + (math.log(1 + (len(docs) - len(holders) + 0.5) / (len(holders) + 0.5))
                                                * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(docs[crn]) / mean)))
    got = entrypoints.search_courses(spark, folder, "The DATA, the course!", k=1000).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert {r[CRN]: round(r.score, 9) for r in got} == {k: round(v, 9) for k, v in scores.items()}
    assert [(-r.score, r[CRN]) for r in got] == sorted((-r.score, r[CRN]) for r in got)
    assert all(r.course_title == courses[r[CRN]].course_title for r in got)
    assert entrypoints.search_courses(spark, folder, "?!").count() == 0


def test_refetch_list_equals_plain_comparison(spark, folder):
    landed = listing.flatten_listing_courses(listing.stamped_documents(entrypoints.responses(spark, folder)), keep=(STAMP,))
    newest = entrypoints.newest_per_key(landed.select(*COURSES.columns), [CRN])
    old = {r[CRN]: r for r in entrypoints.compact_courses(spark, folder).collect()}
    detailed = {r[CRN] for r in entrypoints.latest_course_details(spark, folder).collect()}
    want = []
    for row in newest.collect():
        crn, same = row[CRN], [c for c in COURSES.columns if c not in (STAMP, *RATINGS)]
        if crn is None:
            continue
        reason = ("no_details" if crn not in detailed else "new_listing" if crn not in old else
                  "changed" if any(row[c] != old[crn][c] for c in same) else None)
        if reason:
            want.append((crn, reason, row[STAMP]))
    got = [tuple(r) for r in entrypoints.detail_refetch_worklist(spark, folder).collect()]
    assert got == sorted(want) and got


def test_every_snapshot_equals_the_model_of_its_rows(spark, folder):
    tables = [entrypoints.catalogue(spark, folder).scan(t) for t in ("trainers", "training_areas", "courses")]
    history = spark.createDataFrame(*(lambda df: (df.collect(), df.schema))(entrypoints.trainer_model_history(spark, folder)))
    stamps = sorted(r[0] for r in tables[2].select(STAMP).distinct().collect() if r[0])
    assert {r[0] for r in history.select("snapshot_at").distinct().collect()} <= set(stamps)
    middle = len(stamps) // 2
    for at, until in [(stamps[0], stamps[1]), (stamps[middle], stamps[middle + 1]), (stamps[-1], None)]:
        rows = [t.where(F.col(STAMP) < F.lit(until)) if until else t for t in tables]
        assert rows_of(history.where(F.col("snapshot_at") == F.lit(at)).drop("snapshot_at")) \
            == rows_of(model_trainers(*rows, as_of=at.date()))


def test_built_models_fit_together(spark, folder):
    got = {r.check_name: (r.values_checked, r.failures) for r in entrypoints.check_models(spark, folder).collect()}
    assert len(got) == 7
    assert all(got[name][1] == 0 for name in ("run_provider", "run_room", "run_trainer"))


def test_broken_models_are_noticed(spark):
    values = spark.createDataFrame([("a",), ("a",), ("b",), ("",), (None,)], "v string")
    known = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    assert checks.missing_references("x", values, known).first() == ("x", 3, 2)
    assert checks.repeated_keys("y", values).first() == ("y", 3, 1)
    assert checks.repeated_keys("z", values.limit(0)).first() == ("z", 0, 0)
