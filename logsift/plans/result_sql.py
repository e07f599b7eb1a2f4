"""SQL stating query results, one file per query beside the plans.

Each file states a query's result in plain SQL over the tables as views
named after them; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def result_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()

