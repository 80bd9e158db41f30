"""Runnable jobs.

Each job takes ``(spark, source_root, ...)``, reads the extracts it needs and
returns a DataFrame.  Jobs whose result can be stated in SQL ship that SQL as a
``<job>.sql`` file beside their module (here, or in ``storehouse.streaming``
for the streaming jobs); ``reference_sql(name)`` returns it.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("storehouse.plans", "storehouse.streaming")


def reference_sql(name: str) -> str:
    """The SQL (DuckDB dialect, over the extracts as views) that states a job's result."""
    for package in _SQL_PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL for {name}")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for package in _SQL_PACKAGES
                  for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
