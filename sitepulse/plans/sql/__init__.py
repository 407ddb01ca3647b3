"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the input tables
as views named after the tables. Tests run the SQL in DuckDB over the same
tables and compare the rows with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
