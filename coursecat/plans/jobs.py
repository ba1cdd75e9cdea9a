"""End-to-end jobs: listing ingest, detail ingest, compaction, model build, refresh.

Jobs share state only through the tables they write. Each table is appended to,
then compacted to its newest row per key through a staging copy and a swap.
After a failure on one table the others are still compacted, and the job then
raises. Reports are small DataFrames of per-table counts read back from the
written tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from coursecat.operators.defaults import stamp_snapshot
from coursecat.operators.latest import newest_per_key
from coursecat.operators.pinning import pin
from coursecat.plans import courses as C
from coursecat.plans import providers as P
from coursecat.plans import runs as U
from coursecat.plans import trainers as T
from coursecat.plans.detail import DETAIL_FLATTENERS, valid_detail_rows
from coursecat.plans.listing import LISTING_FLATTENERS, listing_document_rows, stamped_documents
from coursecat.plans.responses import quarantine_bad_responses
from coursecat.plans.worklist import require_rows, source_row_check, worklist_keys
from coursecat.schemas import CRN, DETAIL_TABLES, LISTING_TABLES, RAW_TABLES, STAMP, TableSpec
from coursecat.sources.catalogue import BUCKET, MODELS, ROWS_PER_BUCKET, Catalogue
from coursecat.sources.landing import detail_responses

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows_before", LongType()),
    StructField("rows_after", LongType()),
])
BACKFILL_SCHEMA = StructType([StructField("table_name", StringType()),
                              *[StructField(name, LongType()) for name in ("stored_rows", "new_rows", "rows_after")]])
COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
MODEL_COUNT_SCHEMA = StructType([StructField("model_name", StringType()), StructField("row_count", LongType())])


# Tables written at the same time; each is an independent Spark job.
TABLE_PARALLELISM = 5


class JobFailed(RuntimeError):
    """One or more tables failed; the others were still compacted."""


def _prepare(build: Callable[[], DataFrame]) -> tuple[DataFrame | None, Exception | None]:
    """Build the frame all tables are flattened from, keeping a failure for later."""
    try:
        return build(), None
    except Exception as exc:  # every table is still compacted before the job fails
        return None, exc


def _ready(frame: DataFrame | None, failure: Exception | None) -> DataFrame:
    if failure is not None:
        raise failure
    return frame


def compact_table(cat: Catalogue, spec: TableSpec) -> tuple[int, int]:
    """Bring a raw table to its newest row per key; return rows before and after.

    Once a table has been compacted, only the folders that got rows since are read,
    picked from and replaced. A table that has outgrown its folders is dealt out anew.
    """
    count = cat.buckets(spec.name)
    stale, before = cat.stale_buckets(spec) if count else ([], cat.count(spec.name))
    if not count or before > 4 * count * ROWS_PER_BUCKET:
        cat.replace_compacted(spec, newest_per_key(cat.scan(spec.name), spec.key), rows=before)
    elif stale:
        touched = cat.scan_buckets(spec).where(F.col(BUCKET).isin(stale)).drop(BUCKET)
        cat.replace_compacted(spec, newest_per_key(touched, spec.key))
    else:
        return before, before
    return before, cat.count(spec.name)


def _each_table(work: Callable[[TableSpec], object], specs: Iterable[TableSpec]) -> list:
    """Run independent per-table work concurrently as separate Spark jobs, in table order."""
    specs = list(specs)
    with ThreadPoolExecutor(max_workers=max(1, min(TABLE_PARALLELISM, len(specs)))) as pool:
        return list(pool.map(work, specs))


def _append_and_compact(cat: Catalogue, specs: Iterable[TableSpec],
                        new_rows: Callable[[TableSpec], DataFrame | None]) -> DataFrame:
    def one(spec: TableSpec):
        errors = []
        try:
            batch = new_rows(spec)
            if batch is not None:
                cat.append(spec.name, batch)
        except Exception as exc:  # keep going: the table is still compacted
            errors.append((spec.name, exc))
        try:
            before, after = compact_table(cat, spec)
            return (spec.name, before, after), errors
        except Exception as exc:
            return None, errors + [(spec.name, exc)]

    outcomes = _each_table(one, specs)
    rows = [row for row, _ in outcomes if row is not None]
    errors = [error for _, errs in outcomes for error in errs]
    if errors:
        names = ", ".join(name for name, _ in errors)
        raise JobFailed(f"tables failed: {names}") from errors[0][1]
    return cat.spark.createDataFrame(rows, REPORT_SCHEMA)


def ingest_listings(spark: SparkSession, root: str, responses: DataFrame, crawl_id: str,
                    accessed_at: dt.datetime, start_row: int = 0) -> DataFrame:
    """Flatten one landed crawl into the five listing tables, append stamped, compact each."""
    cat = Catalogue(spark, root)
    crawl = responses.where(F.col("crawl_id") == F.lit(crawl_id))
    # Built on the pinned usable pages, so each table's flattener only re-explodes them.
    docs, failure = _prepare(lambda: listing_document_rows(crawl, start_row))
    return _append_and_compact(
        cat, LISTING_TABLES,
        lambda spec: stamp_snapshot(LISTING_FLATTENERS[spec.name](_ready(docs, failure)), accessed_at))


def ingest_details(spark: SparkSession, root: str, responses: DataFrame,
                   accessed_at: dt.datetime, start_from: str | None = None) -> DataFrame:
    """Flatten valid payloads of listed courses into the five detail tables, append, compact.

    The work list stays a DataFrame and is semi-joined to the payloads; nothing
    is collected. An empty listing table fails the job before anything is written.
    """
    cat = Catalogue(spark, root)
    courses = cat.scan("courses")
    require_rows(source_row_check(courses))
    keys = worklist_keys(courses, start_from).where(F.col(CRN).isNotNull())
    payloads, failure = _prepare(lambda: listed_payloads(responses, keys))
    return _append_and_compact(
        cat, DETAIL_TABLES,
        lambda spec: stamp_snapshot(DETAIL_FLATTENERS[spec.name](_ready(payloads, failure)).drop("response_id"),
                                    accessed_at))


def listed_payloads(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Valid payloads of the requested ``keys``, kept once for all flatteners without the body they were parsed from."""
    wanted = detail_responses(responses).join(keys, on=CRN, how="left_semi")
    return pin(valid_detail_rows(wanted).select("response_id", "fetched_at", "d"))


def backfill_landed_responses(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """Bring all ten raw tables up to date with every landed crawl and detail answer.

    Listings go first, each crawl from its smallest landed offset and stamped with
    its first fetch; then the payloads of all courses that are now listed, stamped
    with their own. Reports per table the rows stored before, the rows that the
    answers gave and the distinct keys kept. A second run changes nothing. If a
    table fails, the others are still compacted before the job does.
    """
    cat = Catalogue(spark, root)
    stored = {name: cat.count(name) for name in RAW_TABLES}
    rows, failures = [], []

    def ingest(specs, flatteners, build) -> None:
        source, failure = _prepare(build)
        try:
            rows.extend(_append_and_compact(
                cat, specs, lambda spec: flatteners[spec.name](_ready(source, failure), keep=(STAMP,))).collect())
        except JobFailed as exc:
            failures.append(exc)

    def payloads() -> DataFrame:
        listed = worklist_keys(cat.scan("courses")).where(F.col(CRN).isNotNull())
        return listed_payloads(responses, listed).withColumnRenamed("fetched_at", STAMP)

    ingest(LISTING_TABLES, LISTING_FLATTENERS, lambda: pin(stamped_documents(responses)))
    ingest(DETAIL_TABLES, DETAIL_FLATTENERS, payloads)
    if failures:
        raise failures[0]
    return spark.createDataFrame(
        [(r.table_name, stored[r.table_name], r.rows_before - stored[r.table_name], r.rows_after) for r in rows],
        BACKFILL_SCHEMA)


def compact_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Compact all ten raw tables on their keys; report rows before and after."""
    return _append_and_compact(Catalogue(spark, root), RAW_TABLES.values(), lambda spec: None)


def model_frames(cat: Catalogue, as_of: dt.date | str) -> dict[str, DataFrame]:
    """The five models over the stored raw tables."""
    return models_of({name: cat.scan(name) for name in RAW_TABLES}, cat.addresses(), as_of)


def models_of(t: dict[str, DataFrame], addresses: DataFrame, as_of: dt.date | str) -> dict[str, DataFrame]:
    """The five models over the given raw tables; none reads another model."""
    return {
        "courses": C.model_courses(t["courses"], t["training_areas"], t["languages"],
                                   t["featured_initiatives"], t["scheme_initiatives"],
                                   t["course_details"], t["mode_of_trainings"], t["job_roles"]),
        "course_runs": U.model_course_runs(t["course_runs"], t["courses"], t["training_areas"], t["trainers"]),
        "training_providers": P.model_providers(t["courses"], t["course_details"]),
        "training_locations": U.model_locations(t["course_runs"], addresses),
        "trainers": T.model_trainers(t["trainers"], t["training_areas"], t["courses"], as_of),
    }


def build_models(spark: SparkSession, root: str, as_of: dt.date | str) -> DataFrame:
    """Rebuild the five model tables under ``models/``, each replaced whole; report row counts."""
    cat = Catalogue(spark, root)
    frames = model_frames(cat, as_of)

    def one(name: str):
        cat.replace(name, frames[name], namespace=MODELS)
        return name, cat.count(name, namespace=MODELS)

    with ThreadPoolExecutor(max_workers=TABLE_PARALLELISM) as pool:
        rows = list(pool.map(one, frames))
    return spark.createDataFrame(rows, MODEL_COUNT_SCHEMA)


def refresh_catalogue(spark: SparkSession, root: str, responses: DataFrame, crawl_id: str,
                      accessed_at: dt.datetime, as_of: dt.date | str) -> DataFrame:
    """Listing ingest, detail ingest, then model build; the first failure stops the flow."""
    ingest_listings(spark, root, responses, crawl_id, accessed_at)
    ingest_details(spark, root, responses, accessed_at)
    build_models(spark, root, as_of)
    cat = Catalogue(spark, root)
    rows = [(name, cat.count(name)) for name in RAW_TABLES]
    rows += [(f"models.{name}", cat.count(name, namespace=MODELS)) for name in
             ("courses", "course_runs", "training_providers", "training_locations", "trainers")]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def quarantine_responses(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """Write every unusable landed answer with its reason to the ``quarantine`` table."""
    cat = Catalogue(spark, root)
    cat.replace("quarantine", quarantine_bad_responses(responses))
    return cat.scan("quarantine")
