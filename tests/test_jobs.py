"""Writing jobs and streams on a scratch copy of the sf0.001 tables."""

import os

import pytest
from pyspark.sql import functions as F

from coursecat.operators.latest import newest_per_key
from coursecat.plans import jobs
from coursecat.plans import listing as L
from coursecat.plans.detail import flatten_course_details, valid_detail_rows
from coursecat.plans.responses import crawl_summary
from coursecat.plans.worklist import EmptySourceTable
from coursecat.schemas import COURSE_DETAILS, COURSES, CRN, DETAIL_TABLES, LISTING_TABLES, RAW_TABLES
from coursecat.sources import catalogue
from coursecat.sources.catalogue import MODELS, Catalogue
from coursecat.sources.landing import read_responses
from coursecat.streaming import monitor, upserts
from tests.compare import normalise


@pytest.fixture()
def warehouse(spark, data_dir, scratch):
    source = Catalogue(spark, os.path.join(data_dir, "sf0.001"))
    root = os.path.join(scratch, "warehouse")
    target = Catalogue(spark, root)
    for name in list(RAW_TABLES) + ["addresses"]:
        source.scan(name).write.parquet(target.path(name))
    responses = read_responses(spark, source.path("api_responses"))
    responses.repartition(3, "response_id").write.parquet(target.path("api_responses"))
    return root


def snapshot(cat, name, namespace="raw"):
    return sorted((tuple(normalise(v) for v in r) for r in cat.scan(name, namespace=namespace).collect()),
                  key=repr)


def first_crawl(responses):
    usable = L.usable_listing_pages(responses)
    return (responses.join(usable.select("crawl_id").distinct(), "crawl_id", "left_semi")
            .groupBy("crawl_id").agg(F.min("fetched_at").alias("t")).orderBy("crawl_id").first())


def test_listing_ingest_is_idempotent_and_keeps_keys(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    responses = read_responses(spark, cat.path("api_responses"))
    crawl = first_crawl(responses)
    keys_before = {r[0] for r in cat.scan("courses").select("course_reference_number").distinct().collect()}
    report = {r.table_name: r for r in jobs.ingest_listings(spark, warehouse, responses, crawl.crawl_id, crawl.t).collect()}
    for spec in RAW_TABLES.values():
        if spec.name in report:
            df = cat.scan(spec.name)
            assert df.count() == report[spec.name].rows_after == df.select(*spec.key).distinct().count()
    keys_after = {r[0] for r in cat.scan("courses").select("course_reference_number").distinct().collect()}
    assert keys_before <= keys_after
    first = {name: snapshot(cat, name) for name in report}
    jobs.ingest_listings(spark, warehouse, responses, crawl.crawl_id, crawl.t)
    assert {name: snapshot(cat, name) for name in report} == first


def test_compaction_is_idempotent(spark, warehouse):
    first = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.compact_raw_tables(spark, warehouse).collect()}
    assert all(after <= before for before, after in first.values())
    second = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.compact_raw_tables(spark, warehouse).collect()}
    assert all(before == after == first[name][1] for name, (before, after) in second.items())


def test_failed_table_still_compacts_the_others(spark, warehouse, monkeypatch):
    cat = Catalogue(spark, warehouse)
    responses = read_responses(spark, cat.path("api_responses"))

    def broken(_payloads):
        raise ValueError("made-up failure for the test")

    monkeypatch.setitem(jobs.DETAIL_FLATTENERS, "job_roles", broken)
    with pytest.raises(jobs.JobFailed):
        jobs.ingest_details(spark, warehouse, responses, responses.select(F.max("fetched_at")).first()[0])
    for name in ("course_details", "mode_of_trainings", "course_runs", "trainers", "job_roles"):
        spec = RAW_TABLES[name]
        df = cat.scan(name)
        assert df.count() == df.select(*spec.key).distinct().count()


def test_detail_ingest_fails_on_empty_listing(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    cat.replace("courses", cat.scan("courses").limit(0))
    responses = read_responses(spark, cat.path("api_responses"))
    with pytest.raises(EmptySourceTable):
        jobs.ingest_details(spark, warehouse, responses, responses.select(F.max("fetched_at")).first()[0])


def test_model_build_is_repeatable(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    counts = {r.model_name: r.row_count for r in jobs.build_models(spark, warehouse, "2025-06-01").collect()}
    assert set(counts) == {"courses", "course_runs", "training_providers", "training_locations", "trainers"}
    first = {name: snapshot(cat, name, MODELS) for name in counts}
    jobs.build_models(spark, warehouse, "2025-06-01")
    assert {name: snapshot(cat, name, MODELS) for name in counts} == first


def test_detail_stream_equals_batch_merge(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    stored = cat.scan("course_details")
    responses = read_responses(spark, cat.path("api_responses"))
    payloads = valid_detail_rows(responses)
    rows = flatten_course_details(payloads).join(
        payloads.select("response_id", F.col("fetched_at").alias("_accessed_at")), "response_id")
    expected = newest_per_key(stored.unionByName(rows.select(*COURSE_DETAILS.columns)), ["course_reference_number"])
    expected_rows = sorted((tuple(normalise(v) for v in r) for r in expected.collect()), key=repr)
    q = upserts.stream_detail_upsert(spark, cat.path("api_responses"), warehouse,
                                     os.path.join(warehouse, "_ck_detail"), max_files_per_trigger=1)
    q.awaitTermination()
    assert snapshot(cat, "course_details") == expected_rows


def test_listing_stream_equals_batch_merge(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    stored = cat.scan("courses")
    responses = read_responses(spark, cat.path("api_responses"))
    derived = upserts.derive_crawl_rows(responses.where(F.col("endpoint") == "listing")).drop("crawl_id")
    expected = newest_per_key(stored.unionByName(derived), ["course_reference_number"])
    expected_rows = sorted((tuple(normalise(v) for v in r) for r in expected.collect()), key=repr)
    q = upserts.stream_listing_upsert(spark, cat.path("api_responses"), warehouse,
                                      os.path.join(warehouse, "_ck_listing"), max_files_per_trigger=1)
    q.awaitTermination()
    assert snapshot(cat, "courses") == expected_rows
    assert cat.scan("courses").columns == COURSES.columns


def test_crawl_monitor_stream_equals_batch(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    target = os.path.join(warehouse, "monitor")
    q = monitor.stream_crawl_monitor(spark, cat.path("api_responses"), target,
                                     os.path.join(warehouse, "_ck_monitor"), max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(tuple(normalise(v) for v in r) for r in monitor.read_crawl_monitor(spark, target).collect())
    want = sorted(tuple(normalise(v) for v in r)
                  for r in crawl_summary(read_responses(spark, cat.path("api_responses"))).collect())
    assert got == want


def _land(responses, folder, parts, order_desc):
    ordered = responses.orderBy(F.col("response_id").desc() if order_desc else F.col("response_id"))
    ordered.repartitionByRange(parts, F.col("response_id").desc() if order_desc else F.col("response_id")) \
        .write.mode("append").parquet(folder)


def test_streams_restart_and_ignore_arrival_order(spark, warehouse, scratch):
    cat = Catalogue(spark, warehouse)
    responses = read_responses(spark, cat.path("api_responses"))
    stored_courses, stored_details = cat.scan("courses"), cat.scan("course_details")

    derived = upserts.derive_crawl_rows(responses.where(F.col("endpoint") == "listing")).drop("crawl_id")
    want_courses = sorted((tuple(normalise(v) for v in r) for r in
                           newest_per_key(stored_courses.unionByName(derived), ["course_reference_number"]).collect()),
                          key=repr)
    payloads = valid_detail_rows(responses)
    rows = flatten_course_details(payloads).join(
        payloads.select("response_id", F.col("fetched_at").alias("_accessed_at")), "response_id")
    want_details = sorted((tuple(normalise(v) for v in r) for r in newest_per_key(
        stored_details.unionByName(rows.select(*COURSE_DETAILS.columns)), ["course_reference_number"]).collect()),
        key=repr)

    # Newest answers land first, in two waves; the streams stop in between and resume.
    landing = os.path.join(scratch, "landing")
    first_half = responses.where(F.col("response_id") > responses.select(F.percentile_approx("response_id", 0.5)).first()[0])
    second_half = responses.subtract(first_half)
    _land(first_half, landing, 3, order_desc=True)
    for _ in range(2):
        upserts.stream_listing_upsert(spark, landing, warehouse, os.path.join(scratch, "ck_l"),
                                      max_files_per_trigger=1).awaitTermination()
        upserts.stream_detail_upsert(spark, landing, warehouse, os.path.join(scratch, "ck_d"),
                                     max_files_per_trigger=1).awaitTermination()
        if second_half is not None:
            _land(second_half, landing, 2, order_desc=True)
            second_half = None
    assert snapshot(cat, "courses") == want_courses
    assert snapshot(cat, "course_details") == want_details


def test_payload_failure_still_compacts_every_table(spark, warehouse, monkeypatch):
    cat = Catalogue(spark, warehouse)
    responses = read_responses(spark, cat.path("api_responses"))

    def broken(_responses):
        raise ValueError("made-up failure for the test")

    monkeypatch.setattr(jobs, "valid_detail_rows", broken)
    with pytest.raises(jobs.JobFailed):
        jobs.ingest_details(spark, warehouse, responses, responses.select(F.max("fetched_at")).first()[0])
    for name in ("course_details", "mode_of_trainings", "job_roles", "course_runs", "trainers"):
        df = cat.scan(name)
        assert df.count() == df.select(*RAW_TABLES[name].key).distinct().count()


def test_ingest_into_compacted_tables_equals_full_compaction(spark, warehouse):
    jobs.compact_raw_tables(spark, warehouse)
    cat = Catalogue(spark, warehouse)
    before = {name: spark.createDataFrame(cat.scan(name).collect(), RAW_TABLES[name].schema)
              for name in ("course_details", "course_runs", "trainers")}
    responses = read_responses(spark, cat.path("api_responses"))
    stamp = responses.select(F.max("fetched_at")).first()[0]
    assert all(cat.stale_buckets(RAW_TABLES[name])[0] == [] for name in before)
    jobs.ingest_details(spark, warehouse, responses, stamp)
    listed = cat.scan("courses").select("course_reference_number").where(F.col("course_reference_number").isNotNull())
    payloads = valid_detail_rows(responses).join(listed.distinct(), "course_reference_number", "left_semi")
    for name, old in before.items():
        new = jobs.stamp_snapshot(jobs.DETAIL_FLATTENERS[name](payloads).drop("response_id"), stamp)
        new = new.select(*[F.col(f.name).cast(f.dataType) for f in RAW_TABLES[name].schema.fields])
        want = newest_per_key(old.unionByName(new), list(RAW_TABLES[name].key))
        assert snapshot(cat, name) == sorted((tuple(normalise(v) for v in r) for r in want.collect()), key=repr)


def test_crawl_monitor_with_processing_time_trigger(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    target = os.path.join(warehouse, "monitor_continuous")
    q = monitor.stream_crawl_monitor(spark, cat.path("api_responses"), target,
                                     os.path.join(warehouse, "_ck_monitor_continuous"), available_now=False)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = sorted(tuple(normalise(v) for v in r) for r in monitor.read_crawl_monitor(spark, target).collect())
    want = sorted(tuple(normalise(v) for v in r)
                  for r in crawl_summary(read_responses(spark, cat.path("api_responses"))).collect())
    assert got == want


def merged(cat, specs, new_rows):
    """What each table should hold once ``new_rows`` (a function of the table's spec) are merged in."""
    out = {}
    for spec in specs:
        new = new_rows(spec).select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        rows = newest_per_key(cat.scan(spec.name).unionByName(new), list(spec.key)).collect()
        out[spec.name] = sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
    return out


def test_resumed_ingests_take_only_what_is_left(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    responses = read_responses(spark, cat.path("api_responses"))
    crawl = first_crawl(responses)
    docs = L.listing_document_rows(responses.where(F.col("crawl_id") == crawl.crawl_id), L.PAGE_SIZE)
    assert 0 < docs.count() < L.listing_document_rows(responses.where(F.col("crawl_id") == crawl.crawl_id)).count()
    want = merged(cat, LISTING_TABLES, lambda s: jobs.stamp_snapshot(L.LISTING_FLATTENERS[s.name](docs), crawl.t))
    jobs.ingest_listings(spark, warehouse, responses, crawl.crawl_id, crawl.t, start_row=L.PAGE_SIZE + 5)
    assert {name: snapshot(cat, name) for name in want} == want

    keys = sorted(r[0] for r in cat.scan("courses").select(CRN).distinct().collect() if r[0])
    start = keys[len(keys) // 2]
    left = valid_detail_rows(responses).where(F.col(CRN).isin(keys[len(keys) // 2:]))
    want = merged(cat, DETAIL_TABLES, lambda s: jobs.stamp_snapshot(jobs.DETAIL_FLATTENERS[s.name](left), crawl.t))
    jobs.ingest_details(spark, warehouse, responses, crawl.t, start_from=start)
    assert {name: snapshot(cat, name) for name in want} == want


def test_backfill_merges_everything_once(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    responses = read_responses(spark, cat.path("api_responses"))
    stored = {name: cat.count(name) for name in RAW_TABLES}
    docs = L.stamped_documents(responses)
    want = merged(cat, LISTING_TABLES, lambda s: L.LISTING_FLATTENERS[s.name](docs, keep=("_accessed_at",)))
    first = {r.table_name: r for r in jobs.backfill_landed_responses(spark, warehouse, responses).collect()}
    assert set(first) == set(RAW_TABLES) and all(first[n].stored_rows == stored[n] for n in stored)
    tables = {name: snapshot(cat, name) for name in RAW_TABLES}
    assert {name: tables[name] for name in want} == want
    assert all(len(tables[name]) == first[name].rows_after for name in RAW_TABLES)
    listed = [r[0] for r in cat.scan("courses").select(CRN).collect() if r[0] is not None]
    payloads = valid_detail_rows(responses).where(F.col(CRN).isin(listed))
    assert first["course_details"].new_rows == payloads.count() > 0
    second = {r.table_name: r for r in jobs.backfill_landed_responses(spark, warehouse, responses).collect()}
    assert {n: r.new_rows for n, r in second.items()} == {n: r.new_rows for n, r in first.items()}
    assert {name: snapshot(cat, name) for name in RAW_TABLES} == tables


def test_refresh_equals_its_steps(spark, warehouse, scratch):
    responses = read_responses(spark, Catalogue(spark, warehouse).path("api_responses"))
    crawl = first_crawl(responses)
    other = Catalogue(spark, os.path.join(scratch, "stepwise"))
    for name in [*RAW_TABLES, "addresses"]:
        Catalogue(spark, warehouse).scan(name).write.parquet(other.path(name))
    report = {r.table_name: r.row_count for r in
              jobs.refresh_catalogue(spark, warehouse, responses, crawl.crawl_id, crawl.t, "2025-06-01").collect()}
    jobs.ingest_listings(spark, other.root, responses, crawl.crawl_id, crawl.t)
    jobs.ingest_details(spark, other.root, responses, crawl.t)
    built = {r.model_name: r.row_count for r in jobs.build_models(spark, other.root, "2025-06-01").collect()}
    want = {**{name: other.count(name) for name in RAW_TABLES}, **{f"models.{name}": n for name, n in built.items()}}
    assert report == want


def test_written_quarantine_equals_the_query(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    responses = read_responses(spark, cat.path("api_responses"))
    got = jobs.quarantine_responses(spark, warehouse, responses)
    want = jobs.quarantine_bad_responses(responses)
    assert got.columns == want.columns and got.count() > 0
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_stored_answers_are_kept_without_their_bodies(spark, warehouse, monkeypatch):
    kept = []
    for module in (jobs, L):
        monkeypatch.setattr(module, "pin", lambda df, pin=module.pin: kept.append(df.columns) or pin(df))
    cat = Catalogue(spark, warehouse)
    responses = read_responses(spark, cat.path("api_responses"))
    L.listing_documents(responses)
    jobs.listed_payloads(responses, cat.scan("courses").select(CRN).distinct())
    assert len(kept) == 2 and kept[1] == ["response_id", "fetched_at", "d"]
    assert not {"body", "_v", "_data"} & {c for columns in kept for c in columns}


def files_of(cat, name):
    """Path and time of writing of every data file, by folder."""
    found = {}
    for folder, _, names in os.walk(cat.path(name)):
        for n in names:
            if n.endswith(".parquet"):
                found.setdefault(os.path.basename(folder), set()).add((n, os.stat(os.path.join(folder, n)).st_mtime_ns))
    return found


def test_ingest_of_one_course_leaves_other_folders_alone(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    jobs.compact_raw_tables(spark, warehouse)
    before = {spec.name: files_of(cat, spec.name) for spec in DETAIL_TABLES}
    assert all(len(files) > 10 for files in before.values())
    responses = read_responses(spark, cat.path("api_responses"))
    listed = cat.scan("courses").select(CRN).distinct()
    course = valid_detail_rows(responses).join(listed, CRN, "left_semi").agg(F.min(CRN)).first()[0]
    only = responses.where(F.col(CRN) == course)
    jobs.ingest_details(spark, warehouse, only, responses.select(F.max("fetched_at")).first()[0])
    for name in ("course_details", "mode_of_trainings", "job_roles"):
        after = files_of(cat, name)
        changed = {folder for folder in after if after[folder] != before[name].get(folder)}
        assert len(changed) <= 1 and set(before[name]) <= set(after)
    assert cat.scan("course_details").where(F.col(CRN) == course).count() == 1


def test_rows_appended_by_others_are_noticed(spark, warehouse):
    cat = Catalogue(spark, warehouse)
    jobs.compact_raw_tables(spark, warehouse)
    whole = snapshot(cat, "languages")
    cat.append("languages", cat.scan("languages").limit(3))
    stale, rows = cat.stale_buckets(RAW_TABLES["languages"])
    assert 1 <= len(stale) <= 3 and rows == len(whole) + 3
    assert jobs.compact_table(cat, RAW_TABLES["languages"]) == (len(whole) + 3, len(whole))
    assert snapshot(cat, "languages") == whole and cat.stale_buckets(RAW_TABLES["languages"])[0] == []


def test_outgrown_tables_are_dealt_out_anew(spark, warehouse, monkeypatch):
    cat = Catalogue(spark, warehouse)
    jobs.compact_raw_tables(spark, warehouse)
    whole = snapshot(cat, "trainers")
    monkeypatch.setattr(catalogue, "ROWS_PER_BUCKET", 1)
    monkeypatch.setattr(jobs, "ROWS_PER_BUCKET", 1)
    jobs.compact_table(cat, RAW_TABLES["trainers"])
    assert cat.buckets("trainers") == len(whole)
    assert snapshot(cat, "trainers") == whole and cat.stale_buckets(RAW_TABLES["trainers"])[0] == []
