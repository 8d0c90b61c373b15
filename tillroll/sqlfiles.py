"""DuckDB statements that state what some jobs return.

Each ``<query>.sql`` file sits beside the module that computes the query and
reads the input tables as views named after them. The tests run them with
DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_by_query() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
