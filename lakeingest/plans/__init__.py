"""Jobs and reports over the input tables.

Each public job takes ``(spark, root)``, where ``root`` is the folder holding
the input tables, and returns a DataFrame. Beside the jobs, ``<name>.sql``
files state in DuckDB SQL what a report returns, over views named like the
input tables; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that defines report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
