"""Reference SQL for the jobs whose result SQL can state, kept beside each job.

Each ``<query>.sql`` file in this folder is an independent DuckDB statement
over the raw tables registered as views under their own names.  Tests run it
and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
