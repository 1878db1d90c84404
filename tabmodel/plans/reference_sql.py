"""Reference SQL for the report jobs, used to test them against DuckDB.

Each ``sql/<name>.sql`` file states in plain SQL what the job of the same
name returns, over the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL for the job ``name``."""
    return resources.files("tabmodel.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("tabmodel.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
