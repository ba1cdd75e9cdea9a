"""Results do not depend on input order or partition counts."""

import pytest
from pyspark.sql import functions as F

from coursecat import entrypoints
from coursecat.plans import courses as C
from coursecat.plans import trainers as T
from coursecat.operators.latest import newest_per_key
from tests.compare import normalise


def rows(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("partitions", [1, 3, 13])
def test_models_ignore_partitioning(spark, sf001, partitions):
    cat = entrypoints.catalogue(spark, sf001)
    base_trainers = T.model_trainers(cat.scan("trainers"), cat.scan("training_areas"), cat.scan("courses"), "2026-01-01")
    base_courses = C.compact_courses(cat.scan("courses"))
    expected = rows(base_trainers), rows(base_courses)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        shuffled = {name: cat.scan(name).orderBy(F.rand(partitions)).repartition(partitions)
                    for name in ("trainers", "training_areas", "courses")}
        got = (rows(T.model_trainers(shuffled["trainers"], shuffled["training_areas"], shuffled["courses"],
                                     "2026-01-01")),
               rows(newest_per_key(shuffled["courses"], ["course_reference_number"])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == expected
