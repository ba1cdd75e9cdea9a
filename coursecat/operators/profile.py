"""Table profiles: compaction counts, key duplicates and per-column quality.

Each profile is one aggregation per table with partial (map-side) aggregation,
unioned into one small result; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from coursecat.schemas import STAMP

_N = "_n"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def compaction_counts(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows as stored and distinct key values (NULL equal to NULL) of one table."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_N))
    return per_key.agg(
        F.coalesce(F.sum(_N), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after")


def compaction_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: rows now and rows newest-per-key compaction would keep. Writes nothing."""
    return _union([compaction_counts(name, df, keys) for name, (df, keys) in tables.items()])


def key_duplicates(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys, keys holding several rows, and exact repeated rows of one table.

    Whole rows are grouped with long texts replaced by a tagged digest, so the
    first shuffle carries short values only.
    """
    rest = [c for c in df.columns if c not in keys]
    compact = df.select(*keys, *[_as_text(df, c).alias(c) if isinstance(df.schema[c].dataType, StringType)
                                 else F.col(c) for c in rest])
    whole = compact.groupBy(*compact.columns).agg(F.count(F.lit(1)).alias(_N))
    per_key = whole.groupBy(*keys).agg(F.sum(_N).alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum((F.col("_rows") > 1).cast("bigint")), F.lit(0)).cast("bigint").alias("keys_with_versions"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("bigint").alias("repeated_rows"),
    ).select(F.lit(name).alias("table_name"), "keys", "keys_with_versions", "repeated_rows")


def raw_key_duplicates(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    return _union([key_duplicates(name, df, keys) for name, (df, keys) in tables.items()])


# Values longer than this are shuffled as a SHA-256 digest instead of whole.
LONG_VALUE = 64


def _as_text(df: DataFrame, column: str):
    """The value as text for counting; long texts become a tagged digest.

    The tag keeps digests apart from short values, so distinct values stay
    distinct (up to a SHA-256 collision) while a 20,000-character course text
    moves through the shuffle as 66 characters.
    """
    field = df.schema[column]
    c = F.col(column)
    if field.dataType.typeName() in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 and 0.0 are one value
    text = c.cast("string")
    long = F.length(text) > LONG_VALUE
    return (F.when(long, F.concat(F.lit("#"), F.sha2(text, 256)))
            .otherwise(F.concat(F.lit("="), text)))


def column_quality(tables: Mapping[str, DataFrame], skip: Sequence[str] = (STAMP,)) -> DataFrame:
    """Per table and column: rows, NULLs, blanks (text only) and exact distinct values.

    Every column is unpivoted to (table, column, value) and counted per distinct
    value first, so one shuffle serves all columns of all tables and no
    multi-distinct ``Expand`` multiplies the input.
    """
    longs = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in skip]
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"),
                     F.lit(isinstance(df.schema[c].dataType, StringType)).alias("is_text"))
            for c in cols])
        longs.append(df.select(F.lit(name).alias("table_name"), F.inline(cells)))
    cells = _union(longs)
    per_value = cells.groupBy("table_name", "column_name", "value", "is_text").agg(
        F.count(F.lit(1)).alias(_N))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum(_N).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(_N))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == "="), F.col(_N))), F.lit(0))
        .cast("bigint").alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
