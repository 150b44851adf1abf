"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

Beside a job module, ``<job>.sql`` files hold reference SQL (DuckDB dialect,
tables as views under their own names) stating what some jobs return; the
tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Reference SQL of a job, or None when the job has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
