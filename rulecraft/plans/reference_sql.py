"""Plain-SQL statements of what some queries return, for checking the Spark jobs.

Each ``sql/<name>.sql`` file beside this module states the result of the query
``<name>`` over the input tables, registered as views under their table
names, in DuckDB's SQL dialect.  Only queries whose result plain SQL can state
exactly have a file; the test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement in the ``sql`` folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
