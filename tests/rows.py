"""Builders for small hand-written tables; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from coursecat.schemas import ALL_TABLES, RESPONSES

T0 = dt.datetime(2025, 1, 6, 2, 0)
T1 = dt.datetime(2025, 3, 3, 2, 0)


def table(spark, name, rows):
    """A DataFrame of ``name``'s declared schema; unspecified text columns are blank."""
    spec = ALL_TABLES[name]
    full = []
    for row in rows:
        values = []
        for field in spec.schema.fields:
            if field.name in row:
                values.append(row[field.name])
            elif field.name == "_accessed_at":
                values.append(T0)
            elif field.dataType.typeName() == "string":
                values.append("")
            else:
                values.append(None)
        full.append(tuple(values))
    return spark.createDataFrame(full, spec.schema)


def listing_page(response_id, crawl_id, start_row, groups, status=200, body=None, fetched_at=T0):
    if body is None and groups is not None:
        body = json.dumps({"grouped": {"GroupID": {"groups": groups}}})
    return dict(response_id=response_id, endpoint="listing", crawl_id=crawl_id, start_row=start_row,
                course_reference_number=None, status=status, body=body, fetched_at=fetched_at)


def detail_answer(response_id, crn, body, status=200, fetched_at=T0):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return dict(response_id=response_id, endpoint="detail", crawl_id=None, start_row=None,
                course_reference_number=crn, status=status, body=text, fetched_at=fetched_at)


def responses(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RESPONSES.schema.fields) for r in rows],
                                 RESPONSES.schema)


def doc(crn, **fields):
    return {"groupValue": f"g-{crn}", "doclist": {"docs": [{"Course_Ref_No": crn, **fields}]}}
