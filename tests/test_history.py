"""Models and tables over time against the same work done for one moment at a time."""

import os

import pytest
from pyspark.sql import functions as F

from coursecat import entrypoints
from coursecat.operators.latest import newest_per_key
from coursecat.plans import archive, jobs
from coursecat.plans.providers import model_providers
from coursecat.schemas import CRN, RAW_TABLES, STAMP
from coursecat.sources.catalogue import Catalogue
from tests.compare import normalise


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and a == pytest.approx(b, rel=1e-9))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_provider_history_equals_models_of_what_was_stored(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    cat = Catalogue(spark, folder)
    courses, details = cat.scan("courses"), cat.scan("course_details")
    stamps = [r[0] for r in courses.select(STAMP).distinct().orderBy(STAMP).collect()]
    history = entrypoints.provider_model_history(spark, folder)
    found = spark.createDataFrame(history.collect(), history.schema)
    assert found.select("snapshot_at").distinct().count() == len(stamps)
    for at, following in list(zip(stamps, [*stamps[1:], None]))[-4:]:
        covered = [t if following is None else t.where(F.col(STAMP) < F.lit(following)) for t in (courses, details)]
        want = rows_of(model_providers(newest_per_key(covered[0], [CRN]), covered[1]))
        got = rows_of(found.where(F.col("snapshot_at") == F.lit(at)).drop("snapshot_at"))
        assert len(got) == len(want) and all(close(a, b) for x, y in zip(got, want) for a, b in zip(x, y))


def test_archive_keeps_every_version(spark, data_dir, scratch):
    source, cat = Catalogue(spark, os.path.join(data_dir, "odd")), Catalogue(spark, os.path.join(scratch, "warehouse"))
    for name in RAW_TABLES:
        cat.append(name, source.scan(name))
    first = rows_of(archive.archive_table_history(spark, cat.root))
    kept = {name: rows_of(cat.scan(name, namespace=archive.HISTORY)) for name in RAW_TABLES}
    for name in ("courses", "languages", "trainers"):
        spec, rows = RAW_TABLES[name], cat.scan(name)
        content = [c for c in spec.columns if c != STAMP]
        for moment in [r[0] for r in rows.select(STAMP).distinct().orderBy(STAMP).collect()][::3]:
            valid = cat.scan(name, namespace=archive.HISTORY).where(
                (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
            want = newest_per_key(rows.where(F.col(STAMP) <= F.lit(moment)), spec.key).select(*content)
            assert rows_of(valid.select(*content)) == rows_of(want)
    jobs.compact_raw_tables(spark, cat.root)
    second = archive.archive_table_history(spark, cat.root).collect()
    assert {name: rows_of(cat.scan(name, namespace=archive.HISTORY)) for name in RAW_TABLES} == kept
    assert [r["stored_rows"] == r["current_versions"] for r in second] == [True] * len(RAW_TABLES)
    assert sorted((r["table_name"], r["versions"]) for r in second) == sorted((r[0], r[2]) for r in first)


def test_sorted_files_let_readers_skip_rows(spark, scratch):
    """Half of the keys are wanted; about half of the rows are read (made-up courses, small row groups)."""
    cat, conf = Catalogue(spark, os.path.join(scratch, "w")), spark._jsc.hadoopConfiguration()
    rows = spark.range(60_000).select(*[
        (F.format_string("C%06d", "id") if c.name == CRN else F.sha2(F.col("id").cast("string"), 256) if c.name == "course_title"
         else F.lit(None)).cast(c.dataType).alias(c.name) for c in RAW_TABLES["courses"].schema])
    conf.setInt("parquet.block.size", 16 * 1024)
    try:
        cat.append("courses", rows)
        jobs.compact_table(cat, RAW_TABLES["courses"])
    finally:
        conf.unset("parquet.block.size")
    wanted = cat.scan("courses").where(F.col(CRN) >= "C030000").select("course_title")
    assert len(wanted.collect()) == 30_000
    scanned = wanted._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    assert 30_000 <= scanned < 42_000
