"""Reference SQL definitions of the queries, for cross-checking results on a second engine.

Each package stores them in its ``sql`` folder, written in DuckDB's dialect against the raw tables.
They use naive approaches, such as enumerating all pairs, and share no code with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql_definition(query: Callable[..., object]) -> bool:
    """Return whether the query has reference SQL. SQL can't express estimates or learned scores."""
    return _query_sql_file(query).is_file()


def get_sql_definition(query: Callable[..., object]) -> str:
    """Load ``sql/<query name>.sql`` from the query's package and prepend the shared CTEs."""
    return with_shared_ctes(_query_sql_file(query).read_text("utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs for the validation stages (cleaned, sound, kept, accepted) and fact table.

    There are four sets of CTEs, suffixed by extract: no suffix for the initial extract, ``_next``
    for the later one, ``_delta`` for the incremental one and ``_csv`` for the CSV delivery.
    """
    template = _sql_file(__package__, "extract_tables").read_text("utf-8")
    ctes = [_sql_file(__package__, "csv_tables").read_text("utf-8")]
    ctes += [
        template.replace("$suffix", suffix)
        for suffix in ("", "_next", "_delta", "_csv")
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM (\n{statement})"


def _query_sql_file(query: Callable[..., object]) -> Traversable:
    return _sql_file(query.__module__.rpartition(".")[0], query.__name__)


def _sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"
