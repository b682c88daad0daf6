"""Reference SQL: DuckDB statements of what some jobs return, kept beside the jobs as ``sql/<job>.sql``.

They are an independent statement of each result over the same tables
(registered as views under their table names) and are used to test the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
