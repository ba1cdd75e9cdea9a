"""Landing readers and staged table replacement."""

import os

import pytest
from pyspark.sql import functions as F

from coursecat.sources.catalogue import Catalogue
from coursecat.sources.landing import read_detail_payloads, read_listing_pages, read_responses, read_responses_json
from tests.compare import normalise


def test_json_lines_landing_round_trip(spark, sf001, scratch):
    parquet = read_responses(spark, f"{sf001}/api_responses.parquet")
    path = os.path.join(scratch, "landing.jsonl")
    parquet.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    back = read_responses_json(spark, path)
    def rows(df):
        return sorted(tuple(normalise(v) for v in r) for r in df.collect())

    assert rows(back) == rows(parquet)
    assert read_listing_pages(spark, f"{sf001}/api_responses.parquet").where(F.col("endpoint") != "listing").count() == 0
    assert read_detail_payloads(spark, f"{sf001}/api_responses.parquet").where(F.col("endpoint") != "detail").count() == 0


def test_replace_keeps_old_table_until_new_one_is_complete(spark, scratch):
    cat = Catalogue(spark, os.path.join(scratch, "w"))
    cat.replace("t", spark.range(3))
    # the new version is computed from the table it replaces
    cat.replace("t", spark.read.parquet(cat.path("t")).where("id > 0"))
    assert sorted(r.id for r in spark.read.parquet(cat.path("t")).collect()) == [1, 2]
    retired = os.listdir(os.path.join(scratch, "w", "_retired"))
    assert len(retired) == 1

    def failing(_):
        raise ValueError("made-up failure for the test")

    bad = spark.range(5).withColumn("x", F.udf(failing)("id"))
    with pytest.raises(Exception):
        cat.replace("t", bad)
    assert sorted(r.id for r in spark.read.parquet(cat.path("t")).collect()) == [1, 2]
    assert not os.listdir(os.path.join(scratch, "w", "_staging"))
