"""Reference SQL definitions of job results.

A job whose result can be specified exactly has `sql/<job>.sql` in its package, written in DuckDB's
dialect for the default parameters. These queries favor clarity over speed: they serve as
documentation, and the tests compare each job against its query. Shared CTEs are in `terms.sql`.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's complete reference query over the input tables, or None if it has none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs so that the query can reference them."""
    ctes = (files(__package__) / "terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"
