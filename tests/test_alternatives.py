"""Alternatives of a course equal a comparison of all pairs, without making all pairs (made-up courses)."""

import math
import random

import pytest

from coursecat.plans.alternatives import course_alternatives
from coursecat.schemas import RAW_TABLES

K = 3


def tables(spark, courses):
    """``courses`` maps a reference number to provider, fee and roles."""
    listed = spark.createDataFrame([(crn, uen, fee) for crn, (uen, fee, _) in courses.items()], "crn string, uen string, fee double")
    roles = spark.createDataFrame([(crn, role) for crn, (_, _, roles) in courses.items() for role in roles], "crn string, role string")
    values = {"course_reference_number": "crn", "training_partner_uen": "uen", "course_fees": "fee", "job_role": "role",
              "_accessed_at": "timestamp_ntz'2026-01-01 00:00:00'"}
    return [frame.selectExpr(*[f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}"
                               for f in RAW_TABLES[name].schema]) for name, frame in (("courses", listed), ("job_roles", roles))]


def expected(courses):
    rows = set()
    for crn, (uen, _, roles) in courses.items():
        others = []
        for other, (other_uen, fee, other_roles) in courses.items():
            if other_uen != uen and roles & other_roles:
                unknown = fee is None or math.isnan(fee)
                others.append((-len(roles & other_roles) / len(roles | other_roles), unknown, 0 if unknown else fee, other))
        rows |= {(crn, n, other, -distance) for n, (distance, _, _, other) in enumerate(sorted(others)[:K], 1)}
    return rows


def found(frame):
    return {(r.course_reference_number, r["rank"], r.alternative_reference_number, r.similarity) for r in frame.collect()}


@pytest.mark.parametrize("n_roles", [5, 12, 60])
def test_equals_all_pairs(spark, n_roles):
    pick = random.Random(n_roles)
    courses = {f"C{i}": (pick.choice(["U1", "U1", "U1", "U2", "U3", "", None]), pick.choice([None, math.nan, 5.0, 7.5, 100.0]),
                         {f"R{pick.randrange(n_roles)}" for _ in range(pick.choice([1, 2, 3, 4, 7, 11]))}) for i in range(150)}
    assert found(course_alternatives(*tables(spark, courses), K)) == expected(courses)


def test_common_role_makes_no_pairs(spark, joined_rows):
    """All courses share one role, and each has another of its own."""
    courses = {f"C{i}": (f"U{i % 9}", float(i % 50), {"common", f"R{i}"}) for i in range(600)}
    frames = tables(spark, courses)
    with joined_rows() as counts:
        got = found(course_alternatives(*frames, K))
    assert got == expected(courses)
    assert counts and max(counts) < 20 * len(courses)
