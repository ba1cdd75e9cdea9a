"""Releases without trainers' names, and previews of a backfill."""

import hashlib
import hmac
import os

import pytest

from coursecat import entrypoints
from coursecat.plans import jobs, preview, release
from coursecat.schemas import MODEL_NAMES, RAW_TABLES
from coursecat.sources.catalogue import MODELS, Catalogue
from coursecat.sources.landing import read_responses
from tests.compare import normalise

SECRET = "made up for the test"
DAY = "2026-10-01"


@pytest.fixture(params=["sf0.001", "odd"])
def cat(request, spark, data_dir, scratch):
    source, target = Catalogue(spark, os.path.join(data_dir, request.param)), Catalogue(spark, os.path.join(scratch, "warehouse"))
    for name in [*RAW_TABLES, "addresses"]:
        source.scan(name).write.parquet(target.path(name))
    read_responses(spark, source.path("api_responses")).write.parquet(target.path("api_responses"))
    return target


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def key_of(uuid, secret=SECRET):
    return hmac.new(secret.encode(), uuid.encode(), hashlib.sha256).hexdigest()


def test_release_equals_the_models_but_for_trainers(spark, cat, executed_plans):
    jobs.build_models(spark, cat.root, DAY)
    with executed_plans() as plans:
        got = release.publish_dataset(spark, cat.root, SECRET)
    assert plans and not any(SECRET in plan or "\\x05\\x17" in plan for plan in plans)
    models = {name: cat.scan(name, namespace=MODELS) for name in MODEL_NAMES}
    released = {name: cat.scan(name, namespace=release.RELEASE) for name in MODEL_NAMES}
    for name in ("courses", "training_providers", "training_locations"):
        assert rows_of(released[name]) == rows_of(models[name])
    plain = [{**r.asDict(), "trainer_key": key_of(r.trainer_uuid)} for r in models["trainers"].collect()]
    assert not {*release.PERSONAL, "trainer_uuid"} & set(got.columns)
    assert rows_of(got) == sorted((tuple(normalise(r[c]) for c in got.columns) for r in plain), key=repr)
    runs = [{**r.asDict(), "trainer_uuids": sorted(key_of(u) if u else u for u in r.trainer_uuids)}
            for r in models["course_runs"].collect()]
    assert rows_of(released["course_runs"]) == sorted((tuple(map(normalise, r.values())) for r in runs), key=repr)


@pytest.mark.parametrize("cat", ["odd"], indirect=True)
def test_secrets_decide_the_keys(spark, cat):
    def keys(secret):
        return {r[0] for r in release.publish_dataset(spark, cat.root, secret).select("trainer_key").collect()}

    long = SECRET * 9  # longer than a block of the hash
    uuids = {r.trainer_uuid for r in entrypoints.model_trainers(spark, cat.root).collect()}
    assert keys(long) == {key_of(u, long) for u in uuids}
    assert not keys(None) & keys(None)
    with pytest.raises(ValueError):
        release.publish_dataset(spark, cat.root, "")


@pytest.mark.parametrize("cat", ["odd"], indirect=True)
def test_preview_tells_what_a_backfill_does(spark, cat):
    def counts():
        return {r.model_name: tuple(r)[1:] for r in entrypoints.preview_backfill(spark, cat.root, DAY).collect()}

    before = {name: rows_of(cat.scan(name)) for name in RAW_TABLES}
    got = counts()
    assert {name: rows_of(cat.scan(name)) for name in RAW_TABLES} == before
    jobs.compact_raw_tables(spark, cat.root)
    old = {name: rows_of(df) for name, df in jobs.model_frames(cat, DAY).items()}
    jobs.backfill_landed_responses(spark, cat.root, entrypoints.responses(spark, cat.root))
    new = {name: rows_of(df) for name, df in jobs.model_frames(cat, DAY).items()}
    for name in MODEL_NAMES:
        left = list(new[name])
        same = sum(1 for row in old[name] if row in left and (left.remove(row) or True))
        assert got[name] == (same, len(new[name]) - same, len(old[name]) - same)
    assert any(added for _, added, _ in got.values())
    assert counts() == {name: (len(new[name]), 0, 0) for name in MODEL_NAMES}


def test_rows_match_one_to_one_with_close_numbers(spark):
    schema = "name string, size double, tags array<string>"
    old = spark.createDataFrame([("a", 1.0, ["x"]), ("a", 1.0, ["x"]), ("b", None, None), (None, 3.0, []), ("c", 2.0, [None]),
                                 ("d", 5.0, [])], schema)
    new = spark.createDataFrame([("a", 1.0 + 1e-12, ["x"]), ("b", None, None), (None, 3.0, []), ("c", 2.0, [""]),
                                 ("d", 5.0001, []), ("d", 5.0 - 1e-11, [])], schema)
    assert tuple(preview.compare_rows(old, new).first()) == (4, 2, 2)
    assert tuple(preview.compare_rows(old, new.limit(0)).first()) == (0, 0, 6)
    assert tuple(preview.compare_rows(old.limit(0), new.limit(0)).first()) == (0, 0, 0)
