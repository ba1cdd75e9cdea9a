"""How far training rooms are from every postal code, and what is taught within reach."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from coursecat.functions.address import complete_address
from coursecat.operators.joins import join_facts
from coursecat.operators.pinning import pin
from coursecat.plans.runs import RUN, compact_runs
from coursecat.schemas import CRN

EARTH_RADIUS_KM = 6371.0
# The search for the nearest room widens by this factor until every point has one.
WIDEN = 4


def training_access(addresses: DataFrame, course_runs: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Per located postal code, the distance to the nearest room and the courses and runs within ``radius_km``.

    A room is a position of a postal code at which a current run with a complete address
    takes place. A code with two positions gives two rows, and its runs count at both, but
    once for each point in reach. Where no run has a position, distances are NULL.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    points = pin(addresses.where(known[0] & known[1]).select(F.struct("postal_code", "latitude", "longitude").alias("point")).distinct())
    runs = pin(compact_runs(course_runs).where(complete_address())
               .select(F.col("address_postal_code").alias("room_code"), CRN, RUN))
    codes = runs.select("room_code").distinct()
    rooms = pin(points.withColumn("room_code", F.col("point.postal_code")).join(codes, on="room_code", how="left_semi")
                .select("room_code", F.col("point").alias("room")))

    reach = pin(_within(points, rooms, radius_km).groupBy("point", "room_code").agg(F.min("km").alias("km")))
    # Every run has one postal code, so runs add up over codes; a course may be taught at several.
    run_counts = runs.groupBy("room_code").agg(F.count(RUN).alias("runs"))
    counted = join_facts(reach, run_counts, "room_code").groupBy("point").agg(F.sum("runs").alias("count_course_runs"))
    taught = pin(runs.where(F.col(CRN).isNotNull()).select("room_code", CRN).distinct())
    courses = reach.join(taught, on="room_code").groupBy("point").agg(F.count_distinct(CRN).alias("count_courses"))

    out = (points.join(_nearest(points, rooms, reach, radius_km), on="point", how="left")
           .join(courses, on="point", how="left").join(counted, on="point", how="left"))
    return out.select("point.*", "nearest_room_km", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                      for c in ("count_courses", "count_course_runs")])


def _nearest(points: DataFrame, rooms: DataFrame, reach: DataFrame, km: float) -> DataFrame:
    """The distance to each point's nearest room: within ``reach``, or else in ever wider circles."""
    def closest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("point").agg(F.min("km").alias("nearest_room_km"))

    found = pin(closest(reach))
    nearest = found
    km = max(km, 1.0)
    while not rooms.isEmpty():
        points = pin(points.join(found, on="point", how="left_anti"))
        if points.isEmpty() or km > WIDEN * math.pi * EARTH_RADIUS_KM:
            break
        km *= WIDEN
        found = pin(closest(_within(points, rooms, km)))
        nearest = nearest.unionByName(found)
    return nearest


def _within(points: DataFrame, rooms: DataFrame, km: float) -> DataFrame:
    """Pairs of points and rooms at most ``km`` apart along the Earth's surface, with their distance.

    Positions are dealt into cubes as wide as the straight line between two places ``km``
    apart, so partners lie in the same or a neighbouring cube, also at the poles and the date line.
    """
    width = 2 * EARTH_RADIUS_KM * math.sin(min(max(km, 0.0) / (2 * EARTH_RADIUS_KM), math.pi / 2)) * (1 + 1e-9) + 1e-6

    def cube(place: str, shifts: tuple[int, ...]):
        lat, lon = F.radians(f"{place}.latitude"), F.radians(f"{place}.longitude")
        axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
        x, y, z = (F.floor(axis * (EARTH_RADIUS_KM / width)) for axis in axes)
        return F.explode(F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z"))
                                   for i in shifts for j in shifts for k in shifts])).alias("cube")

    lat, other_lat = F.radians("point.latitude"), F.radians("room.latitude")
    across = F.radians(F.col("room.longitude") - F.col("point.longitude"))
    bow = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin(across / 2), 2)
    return (points.select("point", cube("point", (0,))).join(rooms.select("*", cube("room", (-1, 0, 1))), on="cube")
            .select("point", "room_code", (2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(bow, F.lit(1.0))))).alias("km"))
            .where(F.col("km") <= km))
