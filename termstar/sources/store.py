"""Versioned Parquet tables with atomic multi-table commits.

Spark writes each change to a new folder, ``<root>/<table>/<write id>``. A small JSON manifest,
``<root>/_versions/<n>.json``, lists the folders that make up each table in version ``n``. Readers
use the latest version, so a job that fails before publishing has no visible effect. Folders are
never overwritten, which gives concurrent readers snapshot isolation.
"""

from __future__ import annotations

import copy
import json
from collections import defaultdict
from collections.abc import Collection
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termstar.session import enable_skew_join_optimisation
from termstar.sources.extracts import Records
from termstar.sources.files import HadoopFileSystem
from termstar.sources.scratch import COMPRESSION, Scratch
from termstar.tables import LOAD_TIME_COLUMN, Table, plain_fields

# The number of appends to a table, or to one year partition, that triggers compaction.
COMPACT_AFTER = 100

# The extra column on tables partitioned by year. Filtering on it enables partition pruning.
PARTITION_YEAR = "partition_year"

# Parquet stores min/max statistics per page, so small pages make lookups in sorted files cheap.
_PAGE_ROWS = {"parquet.page.row.count.limit": "2000"}

_OLDEST_VERSION = "oldest_version"
_COMPACTED = "compacted-"
_PART = "part"
_SET_ASIDE = "aside"


def sort_for_write(table: Table, df: DataFrame, *partition_cols: str) -> DataFrame:
    """Sort within partitions by ``partition_cols`` and the table's sort key, if it has one."""
    return df.sortWithinPartitions(*partition_cols, table.order) if table.order else df


class TableStore:
    """A folder of versioned tables, with one writer at a time and any number of readers."""

    def __init__(
        self, spark: SparkSession, root: str, compact_after: int = COMPACT_AFTER
    ) -> None:
        enable_skew_join_optimisation(spark)
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.compact_after = compact_after

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in scratch storage that lasts until the application ends."""
        return cls(spark, Scratch(spark).path("tables"))

    def current(self) -> Snapshot:
        """Return the latest published snapshot."""
        return self.at(self._latest_version())

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version. Version 0 is the empty store."""
        if version == 0:
            return Snapshot(self, 0, {"tables": {}, "notes": {}})
        return Snapshot(
            self, version, json.loads(self.files.read_text(self.version_file(version)))
        )

    def draft(self, run_id: str | None = None) -> Draft:
        """Start a draft of the next version. Pass an interrupted run's ``run_id`` to resume it."""
        return Draft(self.current(), run_id)

    def restore(self, version: int) -> Snapshot:
        """Republish an earlier version as the next version, without copying data."""
        draft = self.draft()
        if version < draft.oldest_version:
            raise ValueError(
                f"the versions before {draft.oldest_version} have been given up"
            )
        draft.contents = self.at(version).contents
        return draft.publish()

    def unused_folders(self, versions_kept: int) -> list[str]:
        """List folders unreferenced by the last ``versions_kept`` versions, for manual cleanup.

        This includes the folders of in-progress runs and of interrupted runs yet to be resumed.
        """
        if versions_kept < 1:
            raise ValueError("at least the current version must be kept")
        current = self.current()
        oldest_retained = max(
            current.version - versions_kept + 1, current.oldest_version
        )
        referenced_folders = {
            folder
            for version in range(oldest_retained, current.version + 1)
            for entry in self.at(version).contents["tables"].values()
            for folder in entry["folders"]
        }
        referenced_parents = {
            folder.rpartition("/")[0] for folder in referenced_folders
        }

        def list_cleanup_candidates(write_folder: str) -> list[str]:
            return (
                self.parts_of(write_folder)
                if write_folder in referenced_parents
                else [write_folder]
            )

        return [
            f"{self.root}/{folder}"
            for table_name in sorted(current.contents["tables"])
            for write_id in self.files.names(f"{self.root}/{table_name}")
            for folder in list_cleanup_candidates(f"{table_name}/{write_id}")
            if folder not in referenced_folders
        ]

    def release_unused(self) -> list[str]:
        """Delete the unused folders written by this instance and return the other unused ones."""
        return [
            folder
            for folder in self.unused_folders(1)
            if not self.files.delete_if_own(folder)
        ]

    def parts_of(self, write_folder: str) -> list[str]:
        """List the partition folders of a write, relative to the store root."""
        names = self.files.names(f"{self.root}/{write_folder}")
        return [
            f"{write_folder}/{name}" for name in names if name.startswith(f"{_PART}=")
        ]

    def version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so a few probes suffice even for a long-running stream.
        """
        latest, stride = 0, 1
        while stride:
            if self.files.exists(self.version_file(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


class Snapshot:
    """All tables of a store at one version."""

    def __init__(
        self, store: TableStore, version: int, manifest: dict[str, Any]
    ) -> None:
        self.store = store
        self.spark = store.spark
        self.version = version
        self.contents = manifest

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata published with the tables, such as a stream's offset."""
        return self.contents["notes"]

    @property
    def oldest_version(self) -> int:
        """The earliest version that can still be restored."""
        return self.notes.get(_OLDEST_VERSION, 0)

    @property
    def tables(self) -> list[Table]:
        """All tables in this version, with their stored schemas but without constraints."""
        tables = []
        for name, entry in sorted(self.contents["tables"].items()):
            schema = StructType.fromDDL(entry["schema"])
            column_types = {
                field.name: field.dataType.simpleString() for field in schema
            }
            tables.append(
                Table(name, plain_fields(**column_types), year=entry.get("year"))
            )
        return tables

    def holds(self, table: Table) -> bool:
        return table.name in self.contents["tables"]

    def folders(self, table: Table, years: Collection[int] | None = None) -> list[str]:
        """List the table's folders relative to the store root, optionally limited to ``years``."""
        folders = (
            self.contents["tables"][table.name]["folders"] if self.holds(table) else []
        )
        if years is None:
            return list(folders)
        partition_suffixes = tuple(f"/{_PART}={year}" for year in years)
        return [folder for folder in folders if folder.endswith(partition_suffixes)]

    def paths(self, table: Table) -> list[str]:
        """Return the full paths of the table's Parquet folders, for external tools to read."""
        return [f"{self.store.root}/{folder}" for folder in self.folders(table)]

    def statement(self, table: Table) -> str:
        """Build an SQL query for the table, with ``partition_year`` if partitioned by year."""
        columns = [field.name for field in table.stored_fields]
        columns += (
            [f"try_cast({_PART} AS int) AS {PARTITION_YEAR}"] if table.year else []
        )
        predicates_by_path = defaultdict(list)
        for path in self.paths(table):
            write_path, _, name = path.rpartition("/")
            if name.startswith(f"{_PART}="):
                predicates_by_path[write_path].append(
                    f"{_PART} = '{name.partition('=')[2]}'"
                )
            else:
                predicates_by_path[path].append("true")
        scans = [
            f"parquet.`{write_path.replace('`', '``')}` WHERE {' OR '.join(predicates)}"
            for write_path, predicates in predicates_by_path.items()
        ] or [f"(SELECT *, NULL AS {_PART} FROM ({table.empty_select}))"]
        return " UNION ALL ".join(
            f"SELECT {', '.join(columns)} FROM {scan}" for scan in scans
        )

    def read_with_year(self, table: Table) -> DataFrame:
        """Read the table through ``statement``, so callers can filter on ``partition_year``."""
        return self.spark.sql(self.statement(table))

    def read(self, table: Table, years: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``years``. An unwritten table is empty."""
        return self._read_folders(table, self.folders(table, years))

    def records(self) -> Records:
        """Return the normalised tables without their load time column."""
        return Records(lambda table: self.read(table).select(table.columns))

    def _read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.sql(table.empty_select)
        paths = [f"{self.store.root}/{folder}" for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)


class Draft(Snapshot):
    """A store's uncommitted next version. It reads its own writes; others see them once published.

    Different tables may be written from different threads. Pass ``arranged`` to skip the shuffle
    when the input already has suitably sized partitions and sorted runs in the table's sort order.
    """

    def __init__(self, base: Snapshot, run_id: str | None = None) -> None:
        super().__init__(base.store, base.version + 1, copy.deepcopy(base.contents))
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        self.contents.update(load_time=now.isoformat(), steps=[])
        self._run_folder = None
        if run_id is not None:
            self._run_folder = (
                f"{self.store.root}/_runs/{self.version}-{quote(run_id, safe='')}"
            )
            self._resume()

    @property
    def finished_steps(self) -> list[str]:
        return self.contents["steps"]

    def declare(self, *tables: Table) -> None:
        """Create missing tables as empty. Existing tables must have a matching schema."""
        for table in tables:
            empty_entry = {"schema": table.schema, "year": table.year, "folders": []}
            stored_schema = self.contents["tables"].setdefault(table.name, empty_entry)[
                "schema"
            ]
            if stored_schema != table.schema:
                raise ValueError(
                    f"{table.name} is stored as ({stored_schema}), not as ({table.schema})"
                )

    def clear(self, table: Table, years: Collection[int] | None = None) -> None:
        """Remove all of the table's rows, or only the given year partitions, from this version."""
        self._change(table, dropped=set(self.folders(table, years)))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        years: Collection[int] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table, or the given years, with ``df``, which may derive from the table."""
        self.clear(table, years)
        self.append(table, df, arranged)

    def append(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Append ``df`` to the table."""
        columns = self._stored_columns(df, table)
        if table.year:
            df_with_year = df.selectExpr(*columns, f"{table.year} AS {_PART}")
            folders = self._write_parts(table, df_with_year, arranged)
        else:
            folders = [self._new_folder(table)]
            typed_df = df.selectExpr(*columns)
            self._write(
                typed_df if arranged else sort_for_write(table, typed_df), folders[0]
            )
        self._add(table, folders)

    def append_split(
        self,
        table: Table,
        side_table: Table,
        df: DataFrame,
        predicate: str,
        arranged: bool = False,
    ) -> None:
        """In one pass, append rows matching ``predicate`` to ``side_table``, others to ``table``."""
        main_partition = f"string({table.year})" if table.year else "'all'"
        side_only_fields = [
            field for field in side_table.fields if field.name not in table.columns
        ]
        routed_df = df.selectExpr(
            *self._stored_columns(df, table),
            *(
                field.holding(f"if({predicate}, {field.name}, NULL)")
                for field in side_only_fields
            ),
            f"if({predicate}, '{_SET_ASIDE}', {main_partition}) AS {_PART}",
        )
        folders = self._write_parts(table, routed_df, arranged)
        side_folders = [folder for folder in folders if folder.endswith(_SET_ASIDE)]
        self._add(side_table, side_folders)
        self._add(table, [folder for folder in folders if folder not in side_folders])

    def finish_step(self, step: str) -> None:
        """Checkpoint a completed step, so that a resumed run with the same id can skip it."""
        self.finished_steps.append(step)
        if self._run_folder:
            progress_file = f"{self._run_folder}/{len(self.finished_steps):03d}.json"
            self.store.files.create_text(progress_file, json.dumps(self.contents))

    def give_up_history(self) -> None:
        """Expire earlier versions on publish, so they can't be restored or keep folders in use."""
        self.notes[_OLDEST_VERSION] = self.version

    def publish(self, **notes: Any) -> Snapshot:
        """Commit changes atomically. Raises FileExistsError if another writer committed first."""
        self.notes.update(notes)
        manifest_json = json.dumps(self.contents, indent=1)
        self.store.files.create_text(
            self.store.version_file(self.version), manifest_json
        )
        return Snapshot(self.store, self.version, json.loads(manifest_json))

    def _resume(self) -> None:
        fs = self.store.files
        progress_files = [
            name for name in fs.names(self._run_folder) if name.endswith(".json")
        ]
        if progress_files:
            self.contents = json.loads(
                fs.read_text(f"{self._run_folder}/{progress_files[-1]}")
            )

    def _stored_columns(self, df: DataFrame, table: Table) -> list[str]:
        """Build casts to the table's declared types. Missing load times default to this draft's."""
        load_time = f"TIMESTAMP_NTZ'{self.contents['load_time']}'"
        overrides = {
            LOAD_TIME_COLUMN: (
                f"coalesce({LOAD_TIME_COLUMN}, {load_time})"
                if LOAD_TIME_COLUMN in df.columns
                else load_time
            )
        }
        return [
            field.holding(overrides.get(field.name, field.name))
            for field in table.stored_fields
        ]

    def _new_folder(self, table: Table, prefix: str = "") -> str:
        path = self.store.files.new_path(f"{self.store.root}/{table.name}/{prefix}")
        return path.removeprefix(f"{self.store.root}/")

    def _write(self, df: DataFrame, folder: str, *partition_cols: str) -> None:
        writer = df.write.options(**_PAGE_ROWS, **COMPRESSION).partitionBy(
            *partition_cols
        )
        writer.parquet(f"{self.store.root}/{folder}")

    def _write_parts(self, table: Table, df: DataFrame, arranged: bool) -> list[str]:
        """Write partitions, rebalanced by size or, if ``arranged``, with one file per task each."""
        folder = self._new_folder(table)
        balanced_df = df if arranged else df.hint("rebalance", _PART)
        self._write(sort_for_write(table, balanced_df, _PART), folder, _PART)
        return self.store.parts_of(folder)

    def _add(self, table: Table, folders: list[str]) -> None:
        self._change(table, added=folders)
        for folder in folders:
            self._compact(
                table, ending=folder[folder.rindex("/") :] if table.year else ""
            )

    def _compact(self, table: Table, ending: str) -> None:
        """Compact appended folders into one at the threshold. A row is compacted at most once."""
        uncompacted_folders = [
            folder
            for folder in self.folders(table)
            if folder.endswith(ending) and f"/{_COMPACTED}" not in folder
        ]
        if len(uncompacted_folders) >= self.store.compact_after:
            folder = self._new_folder(table, _COMPACTED) + ending
            df = self._read_folders(table, uncompacted_folders).hint("rebalance")
            self._write(sort_for_write(table, df), folder)
            self._change(table, dropped=uncompacted_folders, added=[folder])

    def _change(
        self, table: Table, dropped: Collection[str] = (), added: Collection[str] = ()
    ) -> None:
        self.declare(table)
        retained_folders = [
            folder for folder in self.folders(table) if folder not in dropped
        ]
        self.contents["tables"][table.name]["folders"] = [*retained_folders, *added]
