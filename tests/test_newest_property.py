"""The newest-row pick agrees with a plain-Python pick on random tables (NULLs, ties, repeats)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from coursecat.operators.latest import newest_per_key

STAMPS = [dt.datetime(2025, 1, 1) + dt.timedelta(days=d) for d in range(3)]
SCHEMA = "k string, a string, b bigint, _accessed_at timestamp_ntz"

rows_strategy = st.lists(
    st.tuples(st.sampled_from([None, "", "x", "y"]), st.sampled_from([None, "", "A", "a", " a"]),
              st.sampled_from([None, -1, 0, 7]), st.sampled_from(STAMPS)),
    min_size=0, max_size=30)


def python_pick(rows):
    def null_first(v):
        return (v is not None, v if v is not None else 0)

    best = {}
    for row in rows:
        k, a, b, ts = row
        rank = (-ts.timestamp(), null_first(a), null_first(b))
        if k not in best or rank < best[k][0]:
            best[k] = (rank, row)
    return sorted((r for _, r in best.values()), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(min_value=1, max_value=4))
def test_newest_per_key_matches_python(spark, rows, partitions):
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = sorted((tuple(r) for r in newest_per_key(df, ["k"]).collect()), key=repr)
    assert got == python_pick(rows)
