"""Usable pages agree with a plain-Python paging walk on random crawls (made-up pages)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings, strategies as st

from coursecat.plans.listing import usable_listing_pages
from coursecat.schemas import RESPONSES
from tests import brute

page_strategy = st.tuples(
    st.sampled_from(["a", "b"]),                 # crawl
    st.integers(min_value=0, max_value=5),       # page index
    st.sampled_from([200, 200, 200, 503]),       # status
    st.sampled_from([None, 0, 1, 2, -1]),        # groups: None = no groups key, -1 = truncated body
)


def body(groups):
    if groups == -1:
        return '{"grouped": {"GroupID": {"groups": [{"groupValue"'
    if groups is None:
        return json.dumps({"maintenance": True})
    return json.dumps({"grouped": {"GroupID": {"groups": [{"groupValue": str(i)} for i in range(groups)]}}})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pages=st.lists(page_strategy, max_size=14), start_row=st.sampled_from([0, 10, 24, 50]))
def test_usable_pages_match_paging_walk(spark, pages, start_row):
    rows = []
    for i, (crawl, idx, status, groups) in enumerate(pages):
        rows.append(dict(response_id=i + 1, endpoint="listing", crawl_id=crawl, start_row=idx * 24,
                         course_reference_number=None, status=status,
                         body=None if status != 200 else body(groups), fetched_at=dt.datetime(2026, 1, 1)))
    df = spark.createDataFrame([tuple(r[f.name] for f in RESPONSES.schema.fields) for r in rows], RESPONSES.schema)
    got = sorted(tuple(r) for r in usable_listing_pages(df, start_row).collect())
    want = sorted((r["crawl_id"], r["start_row"], r["response_id"], len(g))
                  for r, g in brute.usable_pages(rows, start_row))
    assert got == want
