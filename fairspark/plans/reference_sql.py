"""Reference SQL (DuckDB dialect) for jobs whose result can be stated as one query over the
raw tables, registered as views under their table names. The tests run it next to the Spark
job as an independent statement of the expected rows. One file per job in `sql/`."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
