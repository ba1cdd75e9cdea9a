"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("api_responses", "courses", "training_areas", "languages", "featured_initiatives",
          "scheme_initiatives", "course_details", "mode_of_trainings", "job_roles", "course_runs",
          "trainers", "addresses")


def _sort_key(v):
    return (v is not None, repr(type(v)) if v is not None else "", v if v is not None else 0)


def normalise(value):
    """Comparable form: floats rounded, arrays as tuples in stored order, structs as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(normalise(v) for v in row) for row in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(normalise(v) for v in row) for row in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    (scols, srows), (dcols, drows) = spark_result, duck_result
    problems = []
    if list(scols) != list(dcols):
        problems.append(f"columns differ: {scols} vs {dcols}")
    a, b = Counter(srows), Counter(drows)
    if a != b:
        only_s = list((a - b).elements())[:limit]
        only_d = list((b - a).elements())[:limit]
        problems.append(f"rows differ ({len(srows)} vs {len(drows)}); spark only: {only_s}; duckdb only: {only_d}")
    return "\n".join(problems)
