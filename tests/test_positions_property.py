"""Global positions agree with Python's sorted order for random keys and partition counts."""

from hypothesis import HealthCheck, given, settings, strategies as st

from coursecat.plans.worklist import assign_detail_batches
from tests.rows import table


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.one_of(st.none(), st.text(alphabet="ACRS-019é", max_size=6)), max_size=60),
       partitions=st.integers(min_value=1, max_value=6), size=st.integers(min_value=1, max_value=7))
def test_positions_and_batches(spark, keys, partitions, size):
    courses = table(spark, "courses", [dict(course_reference_number=k) for k in keys]).repartition(partitions)
    got = sorted((r.position, r.course_reference_number, r.batch)
                 for r in assign_detail_batches(courses, size=size).collect())
    distinct = sorted(set(keys), key=lambda k: (k is not None, (k or "").encode("utf-8")))
    assert got == [(i + 1, k, i // size) for i, k in enumerate(distinct)]
