"""Discover the files in a CSV delivery, map them to tables and identify those to skip."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from termstar.sources.files import HadoopFileSystem
from termstar.tables import NORMALISED_TABLES, Table, plain_fields

# Skip reasons. Spark ignores hidden files and folders (names starting with "_" or "."). A misplaced
# file has a CSV extension but belongs to no table. Hidden and misplaced files may contain records.
EMPTY, UNRELATED = "empty_file", "unrelated_file"
HIDDEN = "hidden_file"
MISPLACED = "misplaced_file"

SKIPPED_FILES = Table(
    "skipped_files",
    plain_fields(file_name="string", table_name="string", reason="string"),
)

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_CSV_ENDING = re.compile(r"\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?\Z", re.IGNORECASE)
_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)(\.|_(?![^/]*=))|\._COPYING_\Z")
_TABLES = {table.name: table for table in NORMALISED_TABLES}


@dataclass(frozen=True)
class DeliveredFile:
    """File metadata: ``path`` is the full path and ``name`` is relative to the delivery root."""

    path: str
    name: str
    size: int
    table: Table | None

    @property
    def skip_reason(self) -> str | None:
        if self.size == 0:
            return EMPTY
        if self.table is None:
            return MISPLACED if _CSV_ENDING.search(self.name) else UNRELATED
        return HIDDEN if _HIDDEN_PATH_PATTERN.search(self.name) else None


def find_files(spark: SparkSession, location: str) -> tuple[str, list[DeliveredFile]]:
    """Return a delivery's root folder and all of its files.

    A table's files are ``<table>.csv`` and everything under ``<table>/``. ``location`` is their
    parent folder, or a glob matching several parents or the table files and folders themselves.
    """
    fs = HadoopFileSystem(spark, location)
    location = fs.qualified(location)
    if fs.exists(location):
        root, matches = location, [location]
    else:
        root = _GLOB_CHARACTER.split(location)[0].rpartition("/")[0]
        matches = fs.matching(location)
    files = []
    for match in matches:
        matched_table = (
            None if match == root else _get_table_by_name(match.rpartition("/")[2])
        )
        for path, size in fs.walk(match):
            table = matched_table or _get_table_by_name(
                path[len(match) + 1 :].partition("/")[0]
            )
            files.append(DeliveredFile(path, path[len(root) + 1 :], size, table))
    return root, files


def find_table_files(
    spark: SparkSession, folder: str, table: Table
) -> list[DeliveredFile]:
    """Recursively list the files in one table's folder, with names relative to its parent."""
    fs = HadoopFileSystem(spark, folder)
    root = get_parent_folder(spark, folder)
    return [
        DeliveredFile(path, path[len(root) + 1 :], size, table)
        for path, size in fs.walk(folder)
    ]


def has_table_files(fs: HadoopFileSystem, folder: str) -> bool:
    return any(map(_get_table_by_name, fs.names(folder)))


def skipped_files(spark: SparkSession, files: Iterable[DeliveredFile]) -> DataFrame:
    """Return the skipped files as a DataFrame with the ``SKIPPED_FILES`` schema."""
    rows = [
        (file.name, file.table and file.table.name, file.skip_reason)
        for file in files
        if file.skip_reason
    ]
    if not rows:
        return spark.sql(SKIPPED_FILES.empty_select)
    columns = [pa.array(column, pa.string()) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, SKIPPED_FILES.columns))


def get_parent_folder(spark: SparkSession, folder: str) -> str:
    return HadoopFileSystem(spark, folder).qualified(folder).rpartition("/")[0]


def relative_file_path(root: str) -> Column:
    """Return each row's source file path relative to the fully qualified folder ``root``."""
    uri_prefix_pattern = "[^/]*(?://[^/]*)?"
    depth = re.sub(f"^{uri_prefix_pattern}", "", root).count("/")
    name = regexp_replace(
        "_metadata.file_path", f"^{uri_prefix_pattern}(?:/[^/]+){{{depth}}}/", ""
    )
    return url_decode(replace(name, lit("+"), lit("%2B")))


def without_globbing(path: str) -> str:
    """Escape glob characters so that the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _get_table_by_name(name: str) -> Table | None:
    return _TABLES.get(_CSV_ENDING.sub("", name))
