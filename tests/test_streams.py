"""Streams must not depend on when answers arrive or how often a stream starts over."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from coursecat.functions.text import to_decimal_number
from coursecat.plans.listing import pages_with_groups
from coursecat.schemas import COURSE_DETAILS, COURSES, RESPONSES
from coursecat.sources.catalogue import Catalogue
from coursecat.streaming import monitor, upserts

DAY = dt.datetime(2026, 10, 1)


def page(response_id, start_row, course, status=200):
    """A made-up listing page with one course, or a failed answer."""
    body = json.dumps({"grouped": {"GroupID": {"groups": [
        {"groupValue": course, "doclist": {"docs": [{"Course_Ref_No": course, "Course_Title": course}]}}]}}})
    return (response_id, "listing", "crawl", start_row, None, status, body if status == 200 else None, DAY)


@pytest.fixture()
def store(spark, scratch):
    cat = Catalogue(spark, scratch)
    for spec in (COURSES, COURSE_DETAILS):
        cat.replace(spec.name, spark.createDataFrame([], spec.schema))
    return cat


def land(spark, folder, *rows):
    spark.createDataFrame(list(rows), RESPONSES.schema).coalesce(1).write.mode("append").parquet(folder)


def courses(cat):
    return sorted(r[0] for r in cat.scan("courses").select("course_reference_number").collect())


def follow(spark, cat, folder, checkpoint):
    upserts.stream_listing_upsert(spark, folder, cat.root, os.path.join(cat.root, checkpoint)).awaitTermination()


def test_late_failed_first_page_takes_the_crawl_back(spark, store):
    folder = os.path.join(store.root, "landing")
    land(spark, folder, page(1, 24, "A"))
    follow(spark, store, folder, "first")
    assert courses(store) == ["A"]
    land(spark, folder, page(2, 0, "B", status=500))
    follow(spark, store, folder, "first")
    assert courses(store) == []


def test_replay_with_a_new_checkpoint_sees_new_pages(spark, store):
    folder = os.path.join(store.root, "landing")
    land(spark, folder, page(1, 0, "A"))
    follow(spark, store, folder, "first")
    land(spark, folder, page(2, 24, "B"))
    follow(spark, store, folder, "second")
    assert courses(store) == ["A", "B"]


def test_every_page_is_parsed_once(spark, store, monkeypatch):
    """Pages land out of order over several batches; each is parsed when it lands, and courses follow."""
    parsed = []

    def counted(answers):
        parsed.append(answers.count())
        return pages_with_groups(answers)

    monkeypatch.setattr(upserts, "pages_with_groups", counted)
    folder = os.path.join(store.root, "landing")
    for number, (offset, seen) in enumerate([(0, ["A0"]), (48, ["A0"]), (24, ["A0", "A24", "A48"]), (72, ["A0", "A24", "A48", "A72"])]):
        land(spark, folder, page(number, offset, f"A{offset}"))
        follow(spark, store, folder, "first")
        assert courses(store) == seen
    assert parsed == [1, 1, 1, 1]
    land(spark, folder, page(-1, 24, "B24"))  # an answer with a smaller number replaces a merged one
    follow(spark, store, folder, "first")
    assert courses(store) == ["A0", "A48", "A72", "B24"]


def test_detail_merge_leaves_one_row_per_key_without_valid_payloads(spark, store):
    row = [None] * len(COURSE_DETAILS.schema)
    names = COURSE_DETAILS.schema.names
    row[names.index("course_reference_number")], row[names.index("_accessed_at")] = "A", DAY
    answers = spark.createDataFrame([(1, "detail", None, None, "B", 404, None, DAY)], RESPONSES.schema)
    for _ in range(2):  # repeats appended between merges go as well
        store.append("course_details", spark.createDataFrame([tuple(row)] * 2, COURSE_DETAILS.schema))
        upserts.merge_detail_batch(store, answers)
        assert store.scan("course_details").count() == 1


def test_monitor_shows_the_newest_summary_after_a_checkpoint_reset(spark, scratch):
    folder, target = os.path.join(scratch, "landing"), os.path.join(scratch, "summary")
    for number in range(2):
        land(spark, folder, page(number, 24 * number, "A"))
        monitor.stream_crawl_monitor(spark, folder, target, os.path.join(scratch, "one"), max_files_per_trigger=1).awaitTermination()
    land(spark, folder, page(3, 48, "C"))
    monitor.stream_crawl_monitor(spark, folder, target, os.path.join(scratch, "two")).awaitTermination()
    assert [r["pages_landed"] if "pages_landed" in r else r[1] for r in monitor.read_crawl_monitor(spark, target).collect()] == [3]


def test_only_decimal_numbers_are_read(spark):
    texts = ["4.5", " 12 ", "1e2", "-3", "5d", "4.5f", "inf", "Infinity", "nan", "", "1e999", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = [r[0] for r in rows.orderBy("k").select(to_decimal_number(F.col("t"))).collect()]
    assert got == [4.5, 12.0, 100.0, -3.0] + [None] * 8
