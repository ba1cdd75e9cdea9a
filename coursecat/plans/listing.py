"""Listing crawls: usable pages, one document per course group, and the five listing tables.

A paging run asks for offsets b, b+24, b+48, ... and stops at the first offset
that is missing or bad. Instead of walking each crawl in one task, every page
gets its index (offset - b) / 24 and the cut-off per crawl is the smallest of:
the first bad index, the first index missing after a present one, and 0 when
index 0 itself is missing. Those are plain aggregations and an anti-join keyed
by (crawl, index), so a huge crawl spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from coursecat.functions.json import (
    is_object, json_array, json_field, json_number, json_text, with_parsed,
)
from coursecat.functions.text import strip_text
from coursecat.operators.latest import first_per_group
from coursecat.operators.pinning import pin
from coursecat.schemas import CRN, STAMP
from coursecat.sources.landing import listing_responses

# Groups returned per listing request; page offsets are multiples of it.
PAGE_SIZE = 24
GROUPS_PATH = "$.grouped.GroupID.groups"

_IDX, _CUT, _BASE = "_page_index", "_cut", "_base"


def parsed_listing_pages(responses: DataFrame) -> DataFrame:
    """Listing answers with the body parsed once and the page checks evaluated."""
    pages = with_parsed(listing_responses(responses))
    groups = json_array("_v", GROUPS_PATH)
    return (pages
            .withColumn("_json_object", is_object("_v"))
            .withColumn("_groups", groups)
            .withColumn("n_groups", F.size(groups).cast("bigint"))
            .withColumn("_good", (F.col("status") == 200) & F.col("body").isNotNull()
                        & F.col("_json_object") & groups.isNotNull() & (F.size(groups) > 0)))


def page_base(start_row) -> Column:
    """``start_row`` rounded down to a page boundary."""
    c = F.col(start_row) if isinstance(start_row, str) else F.lit(start_row)
    return (F.floor(c / PAGE_SIZE) * PAGE_SIZE).cast("bigint")


def usable_pages(pages: DataFrame, start_row: int | None = 0) -> DataFrame:
    """The pages that a paging run from ``start_row`` accepts, with all their columns.

    ``pages`` has one row per answer: crawl_id, start_row, response_id, ``_good`` and
    whatever is to be kept. ``start_row=None`` starts each crawl at its smallest landed offset.
    """
    columns = pages.columns
    if start_row is None:
        first = pages.groupBy("crawl_id").agg(page_base(F.min("start_row")).alias(_BASE))
        pages = pages.join(first, on="crawl_id")
    else:
        pages = pages.withColumn(_BASE, page_base(max(start_row, 0)))
    aligned = pages.where((F.col("start_row") >= F.col(_BASE))
                          & ((F.col("start_row") - F.col(_BASE)) % PAGE_SIZE == 0))
    aligned = aligned.withColumn(_IDX, ((F.col("start_row") - F.col(_BASE)) / PAGE_SIZE).cast("bigint"))
    # Several answers at one offset: the smallest response_id counts. The pages
    # feed the cut-off branches and the final filter, so they are computed once.
    pages = pin(first_per_group(aligned, ["crawl_id", "start_row"], [F.col("response_id").asc()]))

    present = pages.select("crawl_id", _IDX, "_good")
    bad = present.where(~F.col("_good")).select("crawl_id", F.col(_IDX).alias(_CUT))
    after = present.select("crawl_id", (F.col(_IDX) + 1).alias(_IDX))
    gaps = after.join(present.select("crawl_id", _IDX), on=["crawl_id", _IDX], how="left_anti")
    first_missing = (present.groupBy("crawl_id").agg(F.min(_IDX).alias("_first"))
                     .where(F.col("_first") > 0).select("crawl_id", F.lit(0).cast("bigint").alias(_CUT)))
    cuts = (bad.unionByName(gaps.select("crawl_id", F.col(_IDX).alias(_CUT))).unionByName(first_missing)
            .groupBy("crawl_id").agg(F.min(_CUT).alias(_CUT)))
    usable = pages.join(cuts, on="crawl_id").where(F.col(_IDX) < F.col(_CUT))
    return usable.select(*columns)


PAGE_COLUMNS = ("crawl_id", "start_row", "response_id", "fetched_at", "n_groups", "_good")


def pages_with_groups(responses: DataFrame) -> DataFrame:
    """Listing answers with the parsed groups of good pages, without the bodies."""
    return parsed_listing_pages(responses).select(*PAGE_COLUMNS, F.when(F.col("_good"), F.col("_groups")).alias("_groups"))


def usable_listing_pages(responses: DataFrame, start_row: int | None = 0) -> DataFrame:
    """Per crawl, the pages a paging run from ``start_row`` accepts. No page content is stored on the way."""
    return (usable_pages(parsed_listing_pages(responses).select(*PAGE_COLUMNS), start_row)
            .select("crawl_id", "start_row", "response_id", "n_groups"))


def listing_document_rows(responses: DataFrame, start_row: int | None = 0) -> DataFrame:
    """One row per course group of the usable pages, with its first doc as VARIANT."""
    return page_documents(usable_pages(pages_with_groups(responses), start_row))


def page_documents(pages: DataFrame) -> DataFrame:
    """One row per course group of pages with parsed groups, with its first doc as VARIANT.

    A group without a usable ``doclist.docs`` array reads as an empty doc; a
    group with an empty docs array gives no row; later docs are ignored.
    """
    groups = pages.select("crawl_id", "start_row", "response_id", "fetched_at",
                          F.posexplode("_groups").alias("group_index", "_g"))
    docs = json_array("_g", "$.doclist.docs")
    kept = groups.where(docs.isNull() | (F.size(docs) > 0))
    return kept.select(
        "crawl_id", "start_row", "response_id", "fetched_at",
        F.col("group_index").cast("bigint").alias("group_index"),
        json_field("_g", "$.groupValue").alias("group_value"),
        F.when(docs.isNull(), F.parse_json(F.lit("{}"))).otherwise(F.get(docs, 0)).alias("doc"),
    )


def listing_documents(responses: DataFrame, start_row: int | None = 0) -> DataFrame:
    """Listing documents with the doc rendered as compact JSON text."""
    rows = listing_document_rows(responses, start_row)
    return rows.select("crawl_id", "start_row", "group_index", "group_value",
                       F.to_json("doc").alias("doc"))


# Listing doc field behind each column of the courses table.
COURSE_FIELDS = (
    (CRN, "Course_Ref_No"),
    ("course_created_date", "Course_Created_Date"),
    ("course_nearest_start_date", "Course_Start_Date_Nearest"),
    ("course_funding_method", "Course_Funding"),
    ("quality_count_respondents", "Course_Quality_NumberOfRespondents"),
    ("quality_rating_out_of_5", "Course_Quality_Stars_Rating"),
    ("course_title", "Course_Title"),
    ("course_duration", "Len_of_Course_Duration_facet"),
    ("course_fees", "Tol_Cost_of_Trn_Per_Trainee"),
    ("training_partner_name", "Organisation_Name"),
    ("training_partner_uen", "UEN"),
    ("training_partner_course_reference", "EXT_Course_Ref_No"),
)


def stamped_documents(responses: DataFrame) -> DataFrame:
    """Documents of every landed crawl, run from its smallest offset and stamped with its first fetch."""
    listing = listing_responses(responses)
    stamps = listing.groupBy("crawl_id").agg(F.min("fetched_at").alias(STAMP))
    return listing_document_rows(listing, start_row=None).join(stamps, on="crawl_id")


def _crn() -> Column:
    return json_field("doc", "$.Course_Ref_No").alias(CRN)


def flatten_listing_courses(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One courses row per listing document (without the stamp); ``keep`` passes columns through."""
    cols = [F.col(c) for c in keep] + [F.col("group_value").alias("course_uuid")]
    for column, field in COURSE_FIELDS:
        path = f"$.{field}"
        expr = json_number("doc", path) if column == "course_fees" else json_field("doc", path)
        cols.append(expr.alias(column))
    return docs.select(*cols)


def flatten_training_areas(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Area ids and texts paired by position, stopping at the shorter array."""
    empty = F.array().cast("array<variant>")
    ids = F.coalesce(json_array("doc", "$.Area_of_Training"), empty)
    texts = F.coalesce(json_array("doc", "$.Area_of_Training_text"), empty)
    pairs = docs.select(*keep, _crn(), texts.alias("_texts"), F.posexplode(ids).alias("_pos", "_id"))
    pairs = pairs.where(F.col("_pos") < F.size("_texts"))
    return pairs.select(
        *keep, CRN, json_text("_id").alias("area_of_training_id"),
        json_text(F.try_element_at("_texts", F.col("_pos") + 1)).alias("area_of_training_text"))


def _explode_texts(docs: DataFrame, keep: tuple[str, ...], field: str, column: str, strip: bool) -> DataFrame:
    items = docs.select(*keep, _crn(), F.explode(json_array("doc", f"$.{field}")).alias("_e"))
    value = json_text("_e")
    return items.select(*keep, CRN, (strip_text(value) if strip else value).alias(column))


def flatten_languages(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One languages row per element, Unicode white space stripped; blanks kept."""
    return _explode_texts(docs, keep, "Medium_of_Instruction_text", "language_of_instruction", strip=True)


def flatten_featured_tags(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One featured_initiatives row per element, exactly as sent."""
    return _explode_texts(docs, keep, "Tags_text_FeaturedInitiatives", "featured_initiatives_tag", strip=False)


def flatten_scheme_tags(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One scheme_initiatives row per element, exactly as sent."""
    return _explode_texts(docs, keep, "Tags_text_SFInitiatives", "scheme_initiatives_tag", strip=False)


LISTING_FLATTENERS = {
    "courses": flatten_listing_courses,
    "training_areas": flatten_training_areas,
    "languages": flatten_languages,
    "featured_initiatives": flatten_featured_tags,
    "scheme_initiatives": flatten_scheme_tags,
}
