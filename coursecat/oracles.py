"""Independent DuckDB SQL for queries whose result SQL can state.

Each ``plans/sql/<query>.sql`` file is one SELECT over views named like the
tables (``courses``, ``course_runs``, ..., ``api_responses``, ``addresses``).
Tests run both engines on the same Parquet files and compare the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("coursecat.plans") / "sql"
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
