"""Independent SQL statements of what some jobs return, for cross-checking in DuckDB.

Each ``sql/<job>.sql`` file states one job's result over the raw tables
(registered as views under their own names). Tests run the statement in
DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement shipped with the package."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
