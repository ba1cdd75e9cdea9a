"""Plain-Python versions of the listing and detail flatteners, for comparison in tests."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

MISSING = object()
PAGE = 24


def get(obj, *path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return MISSING
        obj = obj[key]
    return obj


def text(v):
    """A JSON value as text: strings as sent, other values as JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def field(obj, *path):
    v = get(obj, *path)
    return "" if v is MISSING else text(v)


def integer(obj, *path):
    v = get(obj, *path)
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def number(obj, *path):
    v = get(obj, *path)
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def parse(body):
    if body is None:
        return MISSING
    try:
        return json.loads(body)
    except ValueError:
        return MISSING


def load(folder):
    return pq.read_table(f"{folder}/api_responses.parquet").to_pylist()


def usable_pages(rows, start_row=0):
    base = start_row // PAGE * PAGE
    by_crawl = defaultdict(dict)
    for r in rows:
        if r["endpoint"] != "listing" or r["start_row"] is None or r["start_row"] < base:
            continue
        if (r["start_row"] - base) % PAGE:
            continue
        current = by_crawl[r["crawl_id"]].get(r["start_row"])
        if current is None or r["response_id"] < current["response_id"]:
            by_crawl[r["crawl_id"]][r["start_row"]] = r
    out = []
    for crawl, pages in by_crawl.items():
        offset = base
        while offset in pages:
            r = pages[offset]
            v = parse(r["body"])
            groups = get(v, "grouped", "GroupID", "groups") if isinstance(v, dict) else MISSING
            if r["status"] != 200 or not isinstance(groups, list) or not groups:
                break
            out.append((r, groups))
            offset += PAGE
    return out


def documents(rows, start_row=0):
    docs = []
    for r, groups in usable_pages(rows, start_row):
        for g in groups:
            d = get(g, "doclist", "docs")
            if isinstance(d, list) and not d:
                continue
            doc = d[0] if isinstance(d, list) else {}
            docs.append((r["crawl_id"], r["start_row"], field(g, "groupValue"), doc))
    return docs


def valid_details(rows):
    out = []
    for r in rows:
        if r["endpoint"] != "detail" or r["status"] != 200:
            continue
        v = parse(r["body"])
        if isinstance(v, dict) and "data" in v:
            d = v["data"]
            out.append((r, d if isinstance(d, dict) else {}))
    return out


def strip(s):
    return None if s is None else s.strip()
