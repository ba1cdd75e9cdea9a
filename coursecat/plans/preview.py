"""What catching up on landed answers would change in the models, before anything is replaced."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from coursecat.operators.latest import newest_per_key
from coursecat.operators.pinning import pin
from coursecat.plans.detail import DETAIL_FLATTENERS
from coursecat.plans.jobs import TABLE_PARALLELISM, listed_payloads, models_of
from coursecat.plans.listing import LISTING_FLATTENERS, stamped_documents
from coursecat.plans.worklist import worklist_keys
from coursecat.schemas import CRN, RAW_TABLES, STAMP
from coursecat.sources.catalogue import Catalogue

# Sums of the same numbers in another order differ by less than this share.
SAME_NUMBER = 1e-9


def preview_backfill(cat: Catalogue, responses: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows of each model that a backfill of all landed answers would keep, add and remove.

    Both sides are built from compacted raw tables. Neither these nor the stored models
    are changed. A changed row counts once as added and once as removed.
    """
    stored = dict(_at_once(lambda name: (name, pin(newest_per_key(cat.scan(name), RAW_TABLES[name].key))), RAW_TABLES))
    addresses = cat.addresses()
    old, new = (models_of(tables, addresses, as_of) for tables in (stored, backfilled_tables(stored, responses)))
    return reduce(DataFrame.unionByName, _at_once(
        lambda name: compare_rows(old[name], new[name]).select(F.lit(name).alias("model_name"), "*"), old))


def _at_once(work: Callable[[str], object], names: Iterable[str]) -> list:
    """Results for independent tables, computed as Spark jobs side by side."""
    with ThreadPoolExecutor(max_workers=TABLE_PARALLELISM) as pool:
        return list(pool.map(work, names))


def backfilled_tables(stored: dict[str, DataFrame], responses: DataFrame) -> dict[str, DataFrame]:
    """The raw tables as a backfill of ``responses`` would leave them, given their newest rows."""
    def updated(flatteners, source: DataFrame) -> dict[str, DataFrame]:
        def one(name: str) -> tuple[str, DataFrame]:
            spec = RAW_TABLES[name]
            rows = flatteners[name](source, keep=(STAMP,))
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
            return name, pin(newest_per_key(stored[name].unionByName(rows), spec.key))

        return dict(_at_once(one, flatteners))

    tables = updated(LISTING_FLATTENERS, pin(stamped_documents(responses)))
    listed = worklist_keys(tables["courses"]).where(F.col(CRN).isNotNull())
    payloads = listed_payloads(responses, listed).withColumnRenamed("fetched_at", STAMP)
    return {**tables, **updated(DETAIL_FLATTENERS, payloads)}


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Match rows one to one; return ``rows_unchanged``, ``rows_added`` and ``rows_removed``.

    Numbers with a fraction match within ``SAME_NUMBER``, all else exactly, NULL with NULL.
    Rows are counted by a digest of their exact columns. Only those without an equal
    partner are looked at again: there, numbers that follow each other closely count as one.
    """
    numbers = [name for name, kind in old.dtypes if kind == "double"]
    exact = F.struct(*[c for c in old.columns if c not in numbers])
    digest = F.sha2(F.to_json(exact, {"ignoreNullFields": "false"}), 256).alias("_rest")

    def counted(df: DataFrame, is_new: int) -> DataFrame:
        return df.select(digest, *numbers, F.lit(1 - is_new).alias("_old"), F.lit(is_new).alias("_new"))

    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy("_rest", *numbers).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))

    # Each side is summed up by itself first, which also spares the models their final sort.
    rows = pin(summed(summed(counted(old, 0)).unionByName(summed(counted(new, 1)))))
    both = F.least("_old", "_new")
    left = rows.select("_rest", *numbers, (F.col("_old") - both).alias("_old"), (F.col("_new") - both).alias("_new"))
    left = left.where((F.col("_old") > 0) | (F.col("_new") > 0))
    for name in numbers:
        order = Window.partitionBy("_rest").orderBy(name)
        before = F.lag(name).over(order)
        far = F.abs(F.col(name) - before) > SAME_NUMBER * F.greatest(F.abs(name), F.abs(before))
        left = left.withColumn("_far", F.when(F.col(name).isNotNull(), F.coalesce(far, F.lit(True))).otherwise(False).cast("int"))
        left = left.withColumn(f"_{name}", F.sum("_far").over(order))
    close = left.select("_rest", *[F.col(f"_{name}").alias(name) for name in numbers], "_old", "_new")

    totals = rows.agg(F.sum("_old").alias("_olds"), F.sum("_new").alias("_news"), F.sum(both).alias("_same"))
    more = summed(close).agg(F.sum(both).alias("_close"))
    zero = F.lit(0).cast("bigint")
    same = F.coalesce("_same", zero) + F.coalesce(more.scalar(), zero)
    return (totals.select(same.alias("rows_unchanged"), F.coalesce("_news", zero).alias("_news"), F.coalesce("_olds", zero).alias("_olds"))
            .select("rows_unchanged", (F.col("_news") - F.col("rows_unchanged")).alias("rows_added"),
                    (F.col("_olds") - F.col("rows_unchanged")).alias("rows_removed")))
