"""Courses of other providers that prepare for similar job roles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from coursecat.operators.joins import join_facts
from coursecat.operators.pinning import pin
from coursecat.plans.courses import compact_courses, course_job_roles
from coursecat.schemas import CRN, STAMP

UEN = "training_partner_uen"
# Similar courses are searched first, others only for courses that still lack alternatives. Powers of
# two, so that multiplying by a number of roles is exact.
LEAST_SIMILAR = (0.5, 0.25, 0.0)
# Sets of more roles have too many subsets to look them all up.
FEW_ROLES = 6


def course_alternatives(courses: DataFrame, job_roles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar courses of other providers for each course, and the difference in fee.

    Similarity is the share of job roles that two courses have in common, of all roles
    of either. Equal similarities are ordered by fee, unknown fees last, then by reference
    number. Courses without roles, or without a match at another provider, are left out.

    Courses with the same roles have the same matches, so matches are searched per set of
    roles. Courses that share the same roles with a set, and have equally many in all, are
    equally similar to it: of these only the first can be among its matches. They are picked
    once for every combination of roles, and sets look up the combinations they contain.
    """
    listed = compact_courses(courses.where(F.col(CRN).isNotNull()))
    roles = course_job_roles(job_roles).where(F.size("job_roles") > 0)
    offers = pin(listed.join(roles, on=CRN).select(
        CRN, "course_title", UEN, "training_partner_name", F.col(STAMP).alias("last_listed_at"),
        F.nanvl("course_fees", F.lit(None).cast("double")).alias("fee"),
        F.unhex(F.sha2(F.to_json("job_roles"), 256)).alias("role_set"), "job_roles"))
    sets = pin(offers.select("role_set", "job_roles").distinct())
    details = F.struct(F.col("fee").isNull().alias("no_fee"), "fee", CRN)
    best = pin(_first_offers(offers.select("role_set", "job_roles", UEN, details.alias("offer")), ["role_set"], k))
    combined = pin(_first_offers(
        best.where(F.size("job_roles") <= FEW_ROLES)
        .select(F.explode(_subsets("job_roles")).alias("shared"), F.size("job_roles").alias("n_roles"),
                "job_roles", UEN, "offer"),
        ["shared", "n_roles"], k))
    large = None if sets.where(F.size("job_roles") > FEW_ROLES).isEmpty() else _rare_roles_first(sets)

    matched, pending = [], sets
    for least in LEAST_SIMILAR:
        candidates = _offers_by_subset(pending, combined, least)
        if large is not None:
            pairs = _pairs_with_large_sets(large.join(pending, on="role_set", how="left_semi"), large, least)
            candidates = candidates.unionByName(
                pairs.join(best, on="role_set").select("wanted_set", UEN, "similarity", "offer"))
        ranked = candidates.select(
            "wanted_set", UEN, F.struct((-F.col("similarity")).alias("distance"), "offer.*").alias("offer"))
        found = pin(_first_offers(ranked, ["wanted_set"], k).groupBy(F.col("wanted_set").alias("role_set"))
                    .agg(F.sort_array(F.collect_list(F.struct("offer", UEN))).alias("others")))
        if least:
            # Leaving any one provider out must leave k offers.
            found = found.where((F.size(F.array_distinct(f"others.{UEN}")) > k) | (F.size("others") >= 2 * k))
        matched.append(found)
        pending = pin(pending.join(found, on="role_set", how="left_anti"))
        if pending.isEmpty():
            break

    first = F.slice(F.filter("others", lambda o: ~o[UEN].eqNullSafe(F.col(UEN))), 1, k)
    ranks = (offers.join(reduce(DataFrame.unionByName, matched), on="role_set")
             .select(CRN, F.col("fee").alias("own_fee"), F.posexplode(first).alias("position", "other"))
             .select(F.col(CRN).alias("wanted"), "own_fee", "position", F.col("other.offer.distance").alias("distance"),
                     F.col(f"other.offer.{CRN}").alias(CRN)))
    return (join_facts(ranks, offers.drop("job_roles", "role_set"), CRN, how="inner", computed_rows=True)
            .select(F.col("wanted").alias(CRN), (F.col("position") + 1).alias("rank"),
                    F.col(CRN).alias("alternative_reference_number"), F.col("course_title").alias("alternative_title"),
                    F.col("training_partner_name").alias("alternative_partner_name"), (-F.col("distance")).alias("similarity"),
                    (F.col("fee") - F.col("own_fee")).alias("fee_difference_sgd"), "last_listed_at"))


def _subsets(roles: str) -> Column:
    """Every combination of one or more of ``roles``, each in their order."""
    none = F.array().cast("array<string>")
    every = F.aggregate(roles, F.array(none), lambda found, role: F.concat(
        found, F.transform(found, lambda subset: F.concat(subset, F.array(role)))))
    return F.filter(every, lambda subset: F.size(subset) > 0)


def _similarity(shared: Column, left: Column, right: Column) -> Column:
    return shared / (left + right - shared)


def _offers_by_subset(wanted: DataFrame, combined: DataFrame, least: float) -> DataFrame:
    """Offers with a similarity of ``least`` or more to sets, where both have few roles.

    An offer comes with each combination that it shares with a set. It counts for the
    largest, which holds all the roles they share.
    """
    n_shared, n_wanted = F.size("shared"), F.size("wanted_roles")
    similarity = _similarity(n_shared, n_wanted, F.col("n_roles"))
    left = (wanted.where(F.size("job_roles") <= FEW_ROLES)
            .select(F.col("role_set").alias("wanted_set"), F.col("job_roles").alias("wanted_roles"),
                    F.explode(_subsets("job_roles")).alias("shared"))
            .where(n_shared >= n_wanted * F.lit(least)))
    return (left.join(combined.where(n_shared >= F.col("n_roles") * F.lit(least)), on="shared")
            .where((similarity >= least) & (F.size(F.array_intersect("wanted_roles", "job_roles")) == n_shared))
            .select("wanted_set", UEN, similarity.alias("similarity"), "offer"))


def _rare_roles_first(sets: DataFrame) -> DataFrame:
    """Each set of roles once, as structs that sort by how many sets hold the role."""
    members = pin(sets.select("role_set", F.explode("job_roles").alias("role")))
    holders = members.groupBy("role").agg(F.count(F.lit(1)).alias("holders"))
    return pin(join_facts(members, holders, "role").groupBy("role_set")
               .agg(F.sort_array(F.collect_list(F.struct("holders", "role"))).alias("roles")))


def _pairs_with_large_sets(wanted: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs with a similarity of ``least`` or more, and above 0, of which one set or both have many roles."""
    large = F.size("roles") > FEW_ROLES
    return (_similar_sets(wanted.where(large), sets, least)
            .unionByName(_similar_sets(wanted.where(~large), sets.where(large), least)))


def _similar_sets(wanted: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs of sets with a similarity of ``least`` or more, and above 0.

    Such sets share so many roles that the rarest shared one is among the first of both.
    Pairs meet at that role alone, so common roles rarely bring sets together.
    """
    def first_roles(roles: str) -> Column:
        size = F.size(roles)
        return F.explode(F.slice(roles, F.lit(1), size - F.ceil(size * F.lit(least)).cast("int") + 1)).alias("role")

    left = wanted.select(F.col("role_set").alias("wanted_set"), F.col("roles").alias("wanted_roles"), first_roles("roles"))
    right = sets.select("role_set", "roles", first_roles("roles"))
    shared = F.array_intersect("wanted_roles", "roles")
    similarity = _similarity(F.size(shared), F.size("wanted_roles"), F.size("roles"))
    return (left.join(right, on="role").where(F.array_min(shared) == F.col("role"))
            .select("wanted_set", "role_set", similarity.alias("similarity")).where(F.col("similarity") >= least))


def _first_offers(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Per ``keys``, the offers that can be among the first ``k`` once any one provider is left out.

    Without a provider's first ``k``, the ``k`` that follow or precede them are among the first ``2 * k``.
    """
    by_provider = Window.partitionBy(*keys, UEN).orderBy("offer")
    overall = Window.partitionBy(*keys).orderBy("offer")
    return (rows.withColumn("_n", F.row_number().over(by_provider)).where(F.col("_n") <= k)
            .withColumn("_n", F.row_number().over(overall)).where(F.col("_n") <= 2 * k).drop("_n"))
