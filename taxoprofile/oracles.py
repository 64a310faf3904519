"""SQL restatements of queries, for DuckDB over the raw tables registered as views.

Each ``<query>.sql`` file in ``oracle_sql/`` states what one query returns; tests run it
next to the Spark job and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("oracle_sql")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
