"""Catalogue-level queries: each reads what it needs from a warehouse root.

Every function takes ``(spark, root)`` plus optional parameters and returns a
lazy DataFrame; the building blocks they compose take DataFrames, carry the
docstrings that define each result, and live in ``coursecat.plans``. The README
lists every query with a one-line description.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursecat.operators import profile
from coursecat.operators.latest import newest_per_key
from coursecat.plans import access, alternatives, preview
from coursecat.plans import checks as K
from coursecat.plans import courses as C
from coursecat.plans import detail as D
from coursecat.plans import estimates as X
from coursecat.plans import history as H
from coursecat.plans import jobs as J
from coursecat.plans import listing as L
from coursecat.plans import responses as A
from coursecat.plans import worklist as W
from coursecat.plans import provider_history
from coursecat.plans import providers as P
from coursecat.plans import reports as R
from coursecat.plans import runs as U
from coursecat.plans import search as S
from coursecat.plans import trainers as T
from coursecat.schemas import RAW_TABLES
from coursecat.session import apply_runtime_conf
from coursecat.sources.catalogue import Catalogue
from coursecat.sources.landing import read_responses

# Date used for trainer ages and open registrations when none is given.
DEFAULT_AS_OF = dt.date(2026, 10, 1)


def catalogue(spark: SparkSession, root: str) -> Catalogue:
    apply_runtime_conf(spark)
    return Catalogue(spark, root)


def _raw(spark, root) -> dict[str, DataFrame]:
    cat = catalogue(spark, root)
    return {name: cat.scan(name) for name in RAW_TABLES}


# ---- courses ---------------------------------------------------------------
def compact_courses(spark, root) -> DataFrame:
    return C.compact_courses(catalogue(spark, root).scan("courses"))


def compact_table(spark, root, table_name: str = "course_runs") -> DataFrame:
    """The newest whole row per key of one raw table; any other name fails with KeyError."""
    return newest_per_key(catalogue(spark, root).scan(table_name), list(RAW_TABLES[table_name].key))


def compact_trainers(spark, root) -> DataFrame:
    return newest_per_key(catalogue(spark, root).scan("trainers"), list(RAW_TABLES["trainers"].key))


def typed_courses(spark, root) -> DataFrame:
    return C.typed_courses(catalogue(spark, root).scan("courses"))


def latest_course_details(spark, root) -> DataFrame:
    return C.latest_course_details(catalogue(spark, root).scan("course_details"))


def latest_training_area(spark, root) -> DataFrame:
    return C.latest_training_area(catalogue(spark, root).scan("training_areas"))


def latest_training_mode(spark, root) -> DataFrame:
    return C.latest_training_mode(catalogue(spark, root).scan("mode_of_trainings"))


def course_initiative_tags(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return C.course_initiative_tags(cat.scan("featured_initiatives"), cat.scan("scheme_initiatives"))


def course_languages(spark, root) -> DataFrame:
    return C.course_languages(catalogue(spark, root).scan("languages"))


def course_job_roles(spark, root) -> DataFrame:
    return C.course_job_roles(catalogue(spark, root).scan("job_roles"))


def model_courses(spark, root) -> DataFrame:
    t = _raw(spark, root)
    return C.model_courses(t["courses"], t["training_areas"], t["languages"],
                           t["featured_initiatives"], t["scheme_initiatives"], t["course_details"],
                           t["mode_of_trainings"], t["job_roles"])


def search_courses(spark, root, query: str = "data analysis", k: int = 10) -> DataFrame:
    cat = catalogue(spark, root)
    return S.search_courses(cat.scan("courses"), cat.scan("course_details"), query, k)


def course_alternatives(spark, root, k: int = 5) -> DataFrame:
    cat = catalogue(spark, root)
    return alternatives.course_alternatives(cat.scan("courses"), cat.scan("job_roles"), k)


# ---- providers -------------------------------------------------------------
def attach_attendance(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return P.attach_attendance(cat.scan("courses"), cat.scan("course_details"))


def model_providers(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return P.model_providers(cat.scan("courses"), cat.scan("course_details"))


def top_providers(spark, root, k: int = 10) -> DataFrame:
    cat = catalogue(spark, root)
    return P.top_providers(cat.scan("courses"), cat.scan("course_details"), k)


def course_providers(spark, root) -> DataFrame:
    return P.course_providers(catalogue(spark, root).scan("courses"))


def provider_renames(spark, root) -> DataFrame:
    return P.provider_renames(catalogue(spark, root).scan("courses"))


# ---- runs and locations ----------------------------------------------------
def registration_gaps(spark, root) -> DataFrame:
    return U.registration_gaps(catalogue(spark, root).scan("course_runs"))


def run_address_keys(spark, root) -> DataFrame:
    return U.run_address_keys(catalogue(spark, root).scan("course_runs"))


def room_usage(spark, root) -> DataFrame:
    return U.room_usage(catalogue(spark, root).scan("course_runs"))


def model_locations(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return U.model_locations(cat.scan("course_runs"), cat.addresses())


def run_roster(spark, root) -> DataFrame:
    return U.run_roster(catalogue(spark, root).scan("trainers"))


def model_course_runs(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return U.model_course_runs(cat.scan("course_runs"), cat.scan("courses"),
                               cat.scan("training_areas"), cat.scan("trainers"))


def open_runs(spark, root, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    cat = catalogue(spark, root)
    return U.open_runs(cat.scan("course_runs"), cat.scan("courses"), as_of)


def runs_by_month_and_mode(spark, root) -> DataFrame:
    return U.runs_by_month_and_mode(catalogue(spark, root).scan("course_runs"))


def ungeocoded_postal_codes(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return U.ungeocoded_postal_codes(cat.scan("course_runs"), cat.addresses())


def training_access(spark, root, radius_km: float = 2.0) -> DataFrame:
    cat = catalogue(spark, root)
    return access.training_access(cat.addresses(), cat.scan("course_runs"), radius_km)


def address_key_collisions(spark, root) -> DataFrame:
    return U.address_key_collisions(catalogue(spark, root).scan("course_runs"))


# ---- trainers ---------------------------------------------------------------
def _trainer_areas(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return T.trainer_area_counts(T.trainer_courses(cat.scan("trainers")), cat.scan("training_areas"))


def latest_trainer_attributes(spark, root) -> DataFrame:
    return T.latest_trainer_attributes(catalogue(spark, root).scan("trainers"))


def trainer_profile(spark, root) -> DataFrame:
    return T.trainer_profile(catalogue(spark, root).scan("trainers"))


def trainer_course_bridge(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return T.trainer_course_bridge(cat.scan("trainers"), cat.scan("training_areas"), cat.scan("courses"))


def trainer_area_counts(spark, root) -> DataFrame:
    return _trainer_areas(spark, root)


def trainer_primary_area(spark, root) -> DataFrame:
    return T.trainer_primary_area(_trainer_areas(spark, root))


def trainer_area_breakdown(spark, root) -> DataFrame:
    return T.trainer_area_breakdown(_trainer_areas(spark, root))


def trainer_partners(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return T.trainer_partners(T.trainer_courses(cat.scan("trainers")), cat.scan("courses"))


def trainer_birth_year_age(spark, root, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return T.trainer_birth_year_age(catalogue(spark, root).scan("trainers"), as_of)


def model_trainers(spark, root, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    cat = catalogue(spark, root)
    return T.model_trainers(cat.scan("trainers"), cat.scan("training_areas"), cat.scan("courses"), as_of)


def provider_model_history(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return provider_history.provider_model_history(cat.scan("courses"), cat.scan("course_details"))


def trainer_model_history(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return H.trainer_model_history(cat.scan("trainers"), cat.scan("training_areas"), cat.scan("courses"))


def trainer_workload(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return T.trainer_workload(cat.scan("trainers"), cat.scan("course_runs"))


def trainer_identity_conflicts(spark, root) -> DataFrame:
    return T.trainer_identity_conflicts(catalogue(spark, root).scan("trainers"))


# ---- reports ----------------------------------------------------------------
def area_of_training_summary(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return R.area_of_training_summary(cat.scan("training_areas"), cat.scan("courses"),
                                      cat.scan("course_runs"), cat.scan("course_details"))


def job_role_demand(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return R.job_role_demand(cat.scan("job_roles"), cat.scan("course_details"))


def language_coverage(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return R.language_coverage(cat.scan("languages"), cat.scan("courses"))


def orphan_satellite_keys(spark, root) -> DataFrame:
    t = _raw(spark, root)
    return R.orphan_satellite_keys(t.pop("courses"), t)


def check_models(spark, root, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Checks of the models as a build from the raw tables would give them."""
    return K.check_models(J.model_frames(catalogue(spark, root), as_of))


def preview_backfill(spark, root, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return preview.preview_backfill(catalogue(spark, root), responses(spark, root), as_of)


def delisted_courses(spark, root) -> DataFrame:
    return R.delisted_courses(catalogue(spark, root).scan("courses"))


def listing_snapshot_growth(spark, root) -> DataFrame:
    return R.listing_snapshot_growth(catalogue(spark, root).scan("courses"))


def course_change_log(spark, root) -> DataFrame:
    return R.course_change_log(catalogue(spark, root).scan("courses"))


def compaction_report(spark, root) -> DataFrame:
    t = _raw(spark, root)
    return profile.compaction_report({n: (df, RAW_TABLES[n].key) for n, df in t.items()})


def raw_key_duplicates(spark, root) -> DataFrame:
    t = _raw(spark, root)
    return profile.raw_key_duplicates({n: (df, RAW_TABLES[n].key) for n, df in t.items()})


def raw_table_quality(spark, root) -> DataFrame:
    return profile.column_quality(_raw(spark, root))


# ---- landed answers -------------------------------------------------------------
def responses(spark, root) -> DataFrame:
    return read_responses(spark, catalogue(spark, root).path("api_responses"))


def usable_listing_pages(spark, root, start_row: int = 0) -> DataFrame:
    return L.usable_listing_pages(responses(spark, root), start_row)


def _crawl(spark, root, crawl_id: str | None) -> DataFrame:
    """Landed answers of one crawl, or of all crawls."""
    landed = responses(spark, root)
    return landed if crawl_id is None else landed.where(F.col("crawl_id") == crawl_id)


def listing_documents(spark, root, start_row: int = 0, crawl_id: str | None = None) -> DataFrame:
    return L.listing_documents(_crawl(spark, root, crawl_id), start_row)


def _docs(spark, root, crawl_id: str | None) -> DataFrame:
    return L.listing_document_rows(_crawl(spark, root, crawl_id), 0)


def flatten_listing_courses(spark, root, crawl_id: str | None = None) -> DataFrame:
    return L.flatten_listing_courses(_docs(spark, root, crawl_id))


def flatten_training_areas(spark, root, crawl_id: str | None = None) -> DataFrame:
    return L.flatten_training_areas(_docs(spark, root, crawl_id))


def flatten_languages(spark, root, crawl_id: str | None = None) -> DataFrame:
    return L.flatten_languages(_docs(spark, root, crawl_id))


def flatten_featured_tags(spark, root, crawl_id: str | None = None) -> DataFrame:
    return L.flatten_featured_tags(_docs(spark, root, crawl_id))


def flatten_scheme_tags(spark, root, crawl_id: str | None = None) -> DataFrame:
    return L.flatten_scheme_tags(_docs(spark, root, crawl_id))


def valid_detail_payloads(spark, root) -> DataFrame:
    return D.valid_detail_payloads(responses(spark, root))


def _payloads(spark, root) -> DataFrame:
    return D.valid_detail_rows(responses(spark, root))


def flatten_course_details(spark, root) -> DataFrame:
    return D.flatten_course_details(_payloads(spark, root))


def flatten_training_modes(spark, root) -> DataFrame:
    return D.flatten_training_modes(_payloads(spark, root))


def flatten_course_runs(spark, root) -> DataFrame:
    return D.flatten_course_runs(_payloads(spark, root))


def flatten_trainers(spark, root) -> DataFrame:
    return D.flatten_trainers(_payloads(spark, root))


def flatten_job_roles(spark, root) -> DataFrame:
    return D.flatten_job_roles(_payloads(spark, root))


def quarantine_bad_responses(spark, root) -> DataFrame:
    return A.quarantine_bad_responses(responses(spark, root))


def response_status_summary(spark, root) -> DataFrame:
    return A.response_status_summary(responses(spark, root))


def crawl_monitor(spark, root) -> DataFrame:
    return A.crawl_summary(responses(spark, root))


# ---- detail work list -------------------------------------------------------------
def detail_worklist(spark, root, start_from: str | None = None) -> DataFrame:
    return W.detail_worklist(catalogue(spark, root).scan("courses"), start_from)


def assign_detail_batches(spark, root, start_from: str | None = None, size: int = 100) -> DataFrame:
    return W.assign_detail_batches(catalogue(spark, root).scan("courses"), start_from, size)


def detail_refetch_worklist(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return W.detail_refetch_worklist(responses(spark, root), cat.scan("courses"), cat.scan("course_details"))


def source_row_check(spark, root) -> DataFrame:
    return W.source_row_check(catalogue(spark, root).scan("courses"))


# ---- estimates ----------------------------------------------------------------------
def approx_provider_reach(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return X.approx_provider_reach(cat.scan("courses"), cat.scan("trainers"), cat.scan("course_runs"))


def fee_quantiles_by_area(spark, root) -> DataFrame:
    cat = catalogue(spark, root)
    return X.fee_quantiles_by_area(cat.scan("training_areas"), cat.scan("courses"))
