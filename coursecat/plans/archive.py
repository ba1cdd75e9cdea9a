"""Every version of the raw tables' rows, kept before compaction discards the older ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from coursecat.operators.latest import first_per_group, tie_order
from coursecat.schemas import RAW_TABLES, STAMP, TableSpec
from coursecat.sources.catalogue import Catalogue

HISTORY = "history"


def row_versions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions of each key's row, with ``valid_from`` and ``valid_to`` (NULL for the last) instead of the stamp.

    The row that compaction would pick among those of one stamp is the key's state
    then; states that follow each other unchanged are one version. NULL keys match
    each other. A key has at most one state per stamp when its versions are ordered.
    """
    keys = list(spec.key)
    states = first_per_group(rows, [*keys, STAMP], tie_order(rows, [*keys, STAMP])[1:] or [F.col(STAMP)])
    content = F.struct(*[c for c in spec.columns if c != STAMP])
    order = Window.partitionBy(*keys).orderBy(STAMP)
    changed = states.withColumn("_before", F.lag(content).over(order)).where(~content.eqNullSafe(F.col("_before")))
    return (changed.withColumn("valid_to", F.lead(STAMP).over(order)).withColumnRenamed(STAMP, "valid_from")
            .select(*[c for c in spec.columns if c != STAMP], "valid_from", "valid_to"))


def archive_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the versions that the raw tables hold into one history table each, under ``history/``.

    What was archived earlier stays, also after compaction; a second run changes
    nothing, and the raw tables are only read. Reports per table its stored rows, the
    versions archived and those still valid.
    """
    cat = Catalogue(spark, root)
    report = []
    for name, spec in RAW_TABLES.items():
        rows = stored = cat.scan(name)
        if cat.exists(name, HISTORY):
            rows = stored.unionByName(cat.scan(name, namespace=HISTORY).withColumnRenamed("valid_from", STAMP).drop("valid_to"))
        cat.replace(name, row_versions(rows, spec), namespace=HISTORY)
        versions, current = cat.scan(name, namespace=HISTORY).agg(F.count(F.lit(1)), F.count_if(F.col("valid_to").isNull())).first()
        report.append((name, stored.count(), versions, current))
    return spark.createDataFrame(report, "table_name string, stored_rows bigint, versions bigint, current_versions bigint")
