"""The Spark flatteners agree with plain-Python flatteners over the sf0.01 answers."""

import os
from collections import Counter

import pytest

from coursecat.plans import detail as D
from coursecat.plans import listing as L
from coursecat.sources.landing import read_responses
from tests import brute as B


def _num(v):
    try:
        return round(float(v), 6)
    except (TypeError, ValueError):
        return v


def bag(rows, numeric=()):
    return Counter(tuple(_num(v) if i in numeric else v for i, v in enumerate(r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def answers(folder):
    return B.load(folder)


@pytest.fixture(scope="module")
def spark_answers(spark, folder):
    return read_responses(spark, f"{folder}/api_responses.parquet")


def test_usable_pages(spark_answers, answers):
    want = bag((r["crawl_id"], r["start_row"], r["response_id"], len(g)) for r, g in B.usable_pages(answers))
    got = bag(tuple(r) for r in L.usable_listing_pages(spark_answers).collect())
    assert got == want


def test_listing_courses(spark_answers, answers):
    fields = ["Course_Ref_No", "Course_Created_Date", "Course_Start_Date_Nearest", "Course_Funding",
              "Course_Quality_NumberOfRespondents", "Course_Quality_Stars_Rating", "Course_Title",
              "Len_of_Course_Duration_facet"]
    tail = ["Organisation_Name", "UEN", "EXT_Course_Ref_No"]
    want = bag(((gv, *[B.field(d, f) for f in fields], B.number(d, "Tol_Cost_of_Trn_Per_Trainee"),
                 *[B.field(d, f) for f in tail]) for _, _, gv, d in B.documents(answers)), numeric=(5, 6, 9))
    docs = L.listing_document_rows(spark_answers)
    got = bag((tuple(r) for r in L.flatten_listing_courses(docs).collect()), numeric=(5, 6, 9))
    assert got == want


def test_listing_satellites(spark_answers, answers):
    docs = B.documents(answers)
    docs_spark = L.listing_document_rows(spark_answers)
    areas = []
    for _, _, _, d in docs:
        ids = B.get(d, "Area_of_Training")
        texts = B.get(d, "Area_of_Training_text")
        ids = ids if isinstance(ids, list) else []
        texts = texts if isinstance(texts, list) else []
        areas += [(B.field(d, "Course_Ref_No"), B.text(i), B.text(t)) for i, t in zip(ids, texts)]
    assert bag(tuple(r) for r in L.flatten_training_areas(docs_spark).collect()) == bag(areas)

    def items(name, clean):
        out = []
        for _, _, _, d in docs:
            values = B.get(d, name)
            if isinstance(values, list):
                out += [(B.field(d, "Course_Ref_No"), clean(B.text(v))) for v in values]
        return bag(out)

    assert bag(tuple(r) for r in L.flatten_languages(docs_spark).collect()) == items(
        "Medium_of_Instruction_text", B.strip)
    assert bag(tuple(r) for r in L.flatten_featured_tags(docs_spark).collect()) == items(
        "Tags_text_FeaturedInitiatives", lambda v: v)
    assert bag(tuple(r) for r in L.flatten_scheme_tags(docs_spark).collect()) == items(
        "Tags_text_SFInitiatives", lambda v: v)


def test_detail_tables(spark_answers, answers):
    valid = B.valid_details(answers)
    payloads = D.valid_detail_rows(spark_answers)
    def crn(d):
        return B.field(d, "courseReferenceNumber")


    want_details = []
    for r, d in valid:
        q = B.get(d, "qualificationAttained")
        q = q if isinstance(q, dict) else {}
        want_details.append((r["response_id"], crn(d), *[B.field(d, f) for f in (
            "courseTitle", "courseObjective", "courseContent", "entryRequirement", "numberOfTrainingDay",
            "totalTrainingDurationHour")], B.integer(d, "courseAttendeeCount"),
            B.field(q, "qualificationAttainedCode"), B.field(q, "description")))
    got = bag((tuple(r) for r in D.flatten_course_details(payloads).collect()), numeric=(6, 7))
    assert got == bag(want_details, numeric=(6, 7))

    modes, runs, trainers, roles = [], [], [], []
    run_fields = ("courseRunId", "courseStartDate", "courseEndDate", "registrationOpeningDate",
                  "registrationClosingDate", "modeOfTraining")
    address = ("block", "street", "floor", "unit", "building", "postalCode", "room")
    trainer_fields = ("trainerId", "idNumber", "idTypeCode", "uuid", "name", "email", "domainAreaOfPractice",
                      "qualificationLevel", "experience")
    for r, d in valid:
        rid = r["response_id"]
        m = B.get(d, "modeOfTrainings")
        if isinstance(m, list):
            modes += [(rid, crn(d), B.field(e, "description") if isinstance(e, dict) else "") for e in m]
        rs = B.get(d, "courseRuns")
        for run in (rs if isinstance(rs, list) else []):
            if not isinstance(run, dict):
                continue
            runs.append((rid, crn(d), *[B.field(run, f) for f in run_fields], B.integer(run, "intakeSize"),
                         *[B.field(run, f) for f in address]))
            links = B.get(run, "linkCourseRunTrainer")
            for link in (links if isinstance(links, list) else []):
                if not isinstance(link, dict):
                    continue
                t = B.get(link, "trainer")
                t = t if isinstance(t, dict) else {}
                trainers.append((rid, crn(d), B.field(run, "courseRunId"), *[B.field(t, f) for f in trainer_fields]))
        jr = B.get(d, "relevantJobRoles")
        if isinstance(jr, str):
            roles += [(rid, crn(d), p.strip()) for p in jr.split(",") if p.strip()]
    assert bag(tuple(r) for r in D.flatten_training_modes(payloads).collect()) == bag(modes)
    assert bag(tuple(r) for r in D.flatten_course_runs(payloads).collect()) == bag(runs)
    assert bag(tuple(r) for r in D.flatten_trainers(payloads).collect()) == bag(trainers)
    assert bag(tuple(r) for r in D.flatten_job_roles(payloads).collect()) == bag(roles)
