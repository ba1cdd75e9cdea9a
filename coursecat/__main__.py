"""Command line: run a job or write a query's result.

    python -m coursecat ingest-listings ROOT --crawl-id C --accessed-at 2026-10-01T01:00:00 [--start-row N]
    python -m coursecat ingest-details ROOT --accessed-at 2026-10-01T01:00:00 [--start-from CRN]
    python -m coursecat compact ROOT
    python -m coursecat build-models ROOT --as-of 2026-10-01
    python -m coursecat refresh ROOT --crawl-id C --accessed-at ... --as-of ...
    python -m coursecat query ROOT NAME --output PATH

ROOT is the warehouse folder holding <table>.parquet and api_responses.parquet.
Job reports (table names and row counts) are printed; no row of table data is.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from coursecat import entrypoints
from coursecat.plans import jobs
from coursecat.session import build_session
from coursecat.sources.landing import read_responses


def _queries() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
                  if fn.__module__ == entrypoints.__name__ and not name.startswith("_")
                  and name not in ("catalogue", "responses"))


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m coursecat", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def command(name: str):
        c = sub.add_parser(name)
        c.add_argument("root")
        return c

    c = command("ingest-listings")
    c.add_argument("--crawl-id", required=True)
    c.add_argument("--accessed-at", required=True, type=dt.datetime.fromisoformat)
    c.add_argument("--start-row", type=int, default=0)
    c = command("ingest-details")
    c.add_argument("--accessed-at", required=True, type=dt.datetime.fromisoformat)
    c.add_argument("--start-from")
    command("compact")
    c = command("build-models")
    c.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    c = command("refresh")
    c.add_argument("--crawl-id", required=True)
    c.add_argument("--accessed-at", required=True, type=dt.datetime.fromisoformat)
    c.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    c = command("query")
    c.add_argument("name", choices=_queries())
    c.add_argument("--output", required=True, help="Parquet folder to write; must not exist")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session()
    root = args.root
    if args.command == "query":
        getattr(entrypoints, args.name)(spark, root).write.mode("errorifexists").parquet(args.output)
        return
    answers = read_responses(spark, f"{root.rstrip('/')}/api_responses.parquet")
    if args.command == "ingest-listings":
        report = jobs.ingest_listings(spark, root, answers, args.crawl_id, args.accessed_at, args.start_row)
    elif args.command == "ingest-details":
        report = jobs.ingest_details(spark, root, answers, args.accessed_at, args.start_from)
    elif args.command == "compact":
        report = jobs.compact_raw_tables(spark, root)
    elif args.command == "build-models":
        report = jobs.build_models(spark, root, args.as_of)
    else:
        report = jobs.refresh_catalogue(spark, root, answers, args.crawl_id, args.accessed_at, args.as_of)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
