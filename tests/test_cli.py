"""The command line parses every command and writes a query result."""

import os

import pytest

from coursecat import __main__ as cli


def test_parser_accepts_each_command():
    p = cli.parser()
    assert p.parse_args(["compact", "/w"]).command == "compact"
    args = p.parse_args(["refresh", "/w", "--crawl-id", "c", "--accessed-at", "2026-10-01T01:00:00",
                         "--as-of", "2026-10-01"])
    assert args.as_of.isoformat() == "2026-10-01" and args.crawl_id == "c"
    with pytest.raises(SystemExit):
        p.parse_args(["query", "/w", "no_such_query", "--output", "/tmp/x"])


def test_query_command_writes_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "providers.parquet")
    cli.main(["query", os.path.join(data_dir, "sf0.001"), "model_providers", "--output", out])
    assert spark.read.parquet(out).count() > 0
