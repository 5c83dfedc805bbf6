"""DuckDB statements that state the expected rows of the jobs, one file per job.

Each file reads the raw tables by their names (``course_visits``, ``access_records``, ...)
and is used by the test-suite to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
