"""Plain-SQL definitions of the table jobs' results.

Each job in ``shoplens.plans.jobs`` has a statement in ``sql/<job>.sql`` that
states its result independently of the DataFrame plan, in DuckDB's dialect,
over the same tables registered as views under their own names.  The tests
run both and compare them as multisets; the statements are not used by the
jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def sql_definition(name: str) -> str:
    """The SQL statement defining job ``name``'s result."""
    return resources.files("shoplens.plans").joinpath("sql", f"{name}.sql").read_text()


def defined_jobs() -> list[str]:
    """Names of the jobs that have a SQL definition."""
    folder = resources.files("shoplens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
