"""Quarantine reasons on hand-built answers; all bodies are made up for the test."""

from coursecat.plans.responses import crawl_summary, quarantine_bad_responses
from tests.rows import detail_answer, doc, listing_page, responses


def test_each_reason(spark):
    good = [doc("C1")]
    rows = responses(spark, [
        listing_page(1, "c", 0, good),
        listing_page(2, "c", 24, None, status=503),            # bad status
        listing_page(3, "c", 48, good),                        # after the stop
        listing_page(4, "d", 0, None, body="{trunc"),          # not JSON
        listing_page(5, "e", 0, None, body='{"maintenance":true}'),  # no groups array
        listing_page(6, "f", 0, good),
        listing_page(7, "f", 24, []),                          # empty groups: end of crawl
        listing_page(8, "f", 0, good),                         # duplicate offset, larger id
        listing_page(9, "g", 0, None, status=200, body=None),  # no body
        detail_answer(10, "C1", {"data": {"courseReferenceNumber": "C1"}}),
        detail_answer(11, "C2", {"status": 500}),              # no data key
        detail_answer(12, "C3", None, status=404),
        detail_answer(13, "C4", "[1, 2]"),                     # JSON but not an object
    ])
    got = {r.response_id: r.reason for r in quarantine_bad_responses(rows).collect()}
    assert got == {2: "bad_status", 3: "after_stop", 4: "not_json", 5: "no_groups", 7: "end_of_crawl",
                   8: "after_stop", 9: "no_body", 11: "no_data", 12: "bad_status", 13: "not_json"}


def test_crawl_summary_counts(spark):
    rows = responses(spark, [
        listing_page(1, "c", 0, [doc("A"), doc("B")]),
        listing_page(2, "c", 24, None, status=503),
        listing_page(3, "c", 48, [doc("C")], status=200),
        listing_page(4, "c", 72, None, body="{x"),
    ])
    r = crawl_summary(rows).first()
    assert (r.pages, r.failed_pages, r.first_failed_offset, r.groups_seen) == (4, 2, 24, 3)
