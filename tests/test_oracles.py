"""Every query with oracle SQL matches DuckDB, on the sf0.01 tables and on the odd tables."""

import os

import pytest

from coursecat import entrypoints
from coursecat.oracles import oracle_queries
from tests.compare import diff, duck, spark_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    query = getattr(entrypoints, name)
    problems = diff(spark_rows(query(spark, path)), duck(path, ORACLES[name]))
    assert not problems, problems


def test_every_oracle_has_a_query():
    assert all(hasattr(entrypoints, name) for name in ORACLES)
