"""Reference SQL for the jobs, one file per job, in DuckDB's dialect.

Each file states what the ladle job of the same name returns, over the nine
source tables registered as views under their own names. The test suite runs
them in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
