"""Full-text search over the newest version of every listed course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from coursecat.operators.pinning import pin
from coursecat.plans.courses import compact_courses, latest_course_details
from coursecat.schemas import CRN

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# How fast repeats of a word stop counting, and how much long texts are discounted (BM25's k1 and b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Lower-cased runs of letters, combining marks and decimal digits of any script."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def search_courses(courses: DataFrame, course_details: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The ``k`` courses that match ``query`` best by title, objective and content, ranked by BM25.

    Word order, case and repeats in the query do not matter; courses without any
    of its words are left out, and equal scores are ordered by reference number.
    Texts are read once: what is kept of each is its length and its matching words.
    """
    listed = compact_courses(courses.where(F.col(CRN).isNotNull())).select(CRN, "course_title", "training_partner_name")
    details = latest_course_details(course_details).select(CRN, "course_objective", "course_content")
    text = F.concat_ws(" ", "course_title", "course_objective", "course_content")
    docs = pin(listed.join(details, on=CRN, how="left").withColumn("_words", words(text))
               .select(CRN, "course_title", "training_partner_name", F.size("_words").alias("_length"),
                       F.filter("_words", lambda w: F.array_contains(words(F.lit(query)), w)).alias("_found")))

    count, mean = docs.agg(F.count(F.lit(1))).scalar(), docs.agg(F.avg("_length")).scalar()
    spread = docs.select(F.explode(F.array_distinct("_found")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # One entry per word of the query.
    holders = spread.agg(F.map_from_entries(F.collect_list(F.struct("word", "n")))).scalar()

    hits = (docs.where(F.size("_found") > 0).withColumn("_word", F.explode("_found"))
            .groupBy(CRN, "course_title", "training_partner_name", "_length", "_word").agg(F.count(F.lit(1)).alias("_f"))
            .withColumn("_n", F.element_at(holders, F.col("_word"))))
    rarity = F.log(1 + (count - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    discount = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("_length") / mean)
    weight = rarity * (SATURATION + 1) * F.col("_f") / (F.col("_f") + discount)
    order = [F.col("score").desc(), F.col(CRN).asc()]
    best = (hits.groupBy(CRN, "course_title", "training_partner_name").agg(F.sum(weight).alias("score"))
            .orderBy(*order).limit(k))
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", CRN, "course_title", "training_partner_name", "score"))
