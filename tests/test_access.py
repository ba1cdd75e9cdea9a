"""Distances to training rooms all over the globe, against every pair of points."""

import math

import pytest

from coursecat.functions.address import ADDRESS_PARTS
from coursecat.plans.access import EARTH_RADIUS_KM, training_access
from coursecat.schemas import CRN
from tests.rows import table

# Made-up codes: both sides of the date line, both poles, two positions of one code, and places without a position.
PLACES = [("east", 10.0, 179.999), ("west", 10.0, -179.999), ("north", 90.0, 0.0), ("near north", 89.99, 120.0),
          ("south", -90.0, 45.0), ("two", 1.30, 103.80), ("two", 1.31, 103.80), ("two", 1.30, 103.80), ("close", 1.305, 103.801),
          ("lost", None, 103.8), ("odd", float("nan"), 1.0)]


def distance(a, b):
    u, v = ([math.cos(math.radians(p[1])) * math.cos(math.radians(p[2])), math.cos(math.radians(p[1])) * math.sin(math.radians(p[2])),
             math.sin(math.radians(p[1]))] for p in (a, b))
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.dist(u, v) / 2))


@pytest.mark.parametrize("codes, radius", [(["west", "two", "two", "lost", "nowhere"], 2.0), (["near north"], 0.0), (["lost"], 2.0)])
def test_access_equals_all_pairs(spark, codes, radius):
    addresses = spark.createDataFrame([(c, None, None, lat, lon) for c, lat, lon in PLACES],
                                      "postal_code string, block_number string, road_name string, latitude double, longitude double")
    runs = [{CRN: f"c{k % 2}", "course_run_id": f"r{k}", "address_postal_code": code} for k, code in enumerate(codes)]
    runs.append({CRN: "c9", "course_run_id": "r9", "address_postal_code": "south", ADDRESS_PARTS[0]: None})
    points = {p for p in PLACES if p[1] is not None and p[1] == p[1]}
    want = {}
    for point in points:
        near = [(distance(point, room), k) for room in points for k, code in enumerate(codes) if room[0] == code]
        reached = {k for km, k in near if km <= radius}
        want[point] = (round(min(near)[0], 5) if near else None, len({k % 2 for k in reached}), len(reached))
    got = training_access(addresses, table(spark, "course_runs", runs), radius).collect()
    assert {tuple(r)[:3]: (r.nearest_room_km if r.nearest_room_km is None else round(r.nearest_room_km, 5), *tuple(r)[4:])
            for r in got} == want and len(got) == len(want)
