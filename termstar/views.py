"""Open the warehouse to SQL, as ``oltp.students``, ``dw.fact_enrolments`` and so on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from termstar.quality.acceptance import quarantine_of
from termstar.sources.store import Snapshot
from termstar.tables import NORMALISED_TABLES, STAR_TABLES, Table

DATABASES = {
    "oltp": (*NORMALISED_TABLES, *map(quarantine_of, NORMALISED_TABLES)),
    "dw": STAR_TABLES,
}


def create_views(
    snapshot: Snapshot, databases: Mapping[str, Sequence[Table]] = DATABASES
) -> None:
    """Point a view in the session's catalog at each table of one version of the warehouse.

    With a shared metastore the views outlast the session, so any SQL client can use them. They keep
    showing this version until they are created again. Enrolments, payments and the fact have one
    more column, ``partition_year``, and a filter on it reads only those years' folders.
    """
    for database, tables in databases.items():
        snapshot.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
        )
        for table in tables:
            view_name = f"{_quote_identifier(database)}.{table.name}"
            snapshot.spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS {snapshot.statement(table)}"
            )


def create_temporary_views(snapshot: Snapshot) -> None:
    """Register each table in the snapshot as a temporary view under its unqualified name."""
    for table in snapshot.tables:
        snapshot.read_with_year(table).createOrReplaceTempView(table.name)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
