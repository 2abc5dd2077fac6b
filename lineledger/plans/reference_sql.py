"""Reference SQL (DuckDB dialect) stating what several queries return, used to test them.

Each ``sql/<query>.sql`` holds the final part of one query; ``sql/star_lines.sql`` is the
shared prefix that rebuilds corrections, Silver and the labelled lines from the landed
tables (registered as views under their own names).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "star_lines"


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX)


def reference_sql(name: str) -> str:
    """Complete SQL for ``name``: the shared CTE prefix followed by the query's own part."""
    prefix = (SQL_DIR / f"{PREFIX}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prefix}\n{body}"
