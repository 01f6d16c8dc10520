"""Read CSV deliveries whose files differ in column order, quoting and completeness.

Each table's files are read as lines: ``file_name`` (the path relative to the delivery root),
``line_no`` (monotonically increasing within a file) and ``line_text``. Only headers are aggregated
per file. Data lines are parsed in their input partitions, so a large file spans many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from termstar.functions.csv_fields import field_text, split_fields
from termstar.operators.frames import select_with_pushdown_barrier
from termstar.operators.joins import lookup_join
from termstar.session import enable_skew_join_optimisation, set_defaults
from termstar.sources import csv_layout
from termstar.sources.csv_layout import DeliveredFile
from termstar.sources.csv_multiline import merge_multiline_records
from termstar.sources.extracts import Records
from termstar.sources.files import HadoopFileSystem
from termstar.sources.scratch import Scratch
from termstar.tables import NORMALISED_TABLES, Table

LINE_ARCHIVE = "csv_lines.parquet"

_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
_LEADING_BYTE_ORDER_MARK = "\\A\ufeff"


class Delivery(Records):
    """The raw lines of each table, plus the ``skipped`` files, which contribute no lines."""

    def __init__(
        self,
        table_loader: Callable[[Table], DataFrame],
        files: Sequence[DeliveredFile] = (),
    ) -> None:
        super().__init__(table_loader)
        self.skipped = [file for file in files if file.skip_reason]


def read_delivery(
    spark: SparkSession, location: str, multiline: bool = False
) -> Delivery:
    """Read a delivery from a folder or glob. Every file is either read or reported as skipped.

    Each of the four tables needs a ``<table>.csv`` file or files anywhere under ``<table>/``. A
    folder may instead contain the lines of all files, archived as one Parquet table. With
    ``multiline``, quoted values may contain line breaks, and each "line" is a complete record.
    """
    fs = HadoopFileSystem(spark, location)
    if fs.exists(f"{location}/{LINE_ARCHIVE}"):
        if csv_layout.has_table_files(fs, location):
            raise ValueError(
                f"{location} has both {LINE_ARCHIVE} and CSV files; keep them apart"
            )
        if multiline:
            raise ValueError(
                f"{LINE_ARCHIVE} has lost its line ends, so no field can span lines"
            )
        return read_line_archive(spark, location)

    root, files = csv_layout.find_files(spark, location)
    for table in NORMALISED_TABLES:
        if not any(file.table == table for file in files):
            raise FileNotFoundError(
                f"{location} has no {table.name}.csv or file in {table.name}/"
            )
    enable_skew_join_optimisation(spark)
    # Headers and data lines are read in separate scans, which must assign the same line numbers.
    # Pin the minimum partition count so that input splits don't change when the cluster resizes.
    parallelism = spark.sparkContext.defaultParallelism
    set_defaults(spark, {"spark.sql.files.minPartitionNum": str(parallelism)})

    def read_table_lines(table: Table) -> DataFrame:
        paths = [
            file.path for file in files if file.table == table and not file.skip_reason
        ]
        escaped_paths = list(map(csv_layout.without_globbing, paths))
        text_df = spark.read.text(escaped_paths, lineSep="\n" if multiline else None)
        lines = add_line_numbers(add_line_locations(text_df, root))
        return merge_multiline_records(lines, Scratch(spark)) if multiline else lines

    return Delivery(read_table_lines, files)


def read_line_archive(spark: SparkSession, folder: str) -> Delivery:
    """Read each table's lines from a delivery archived as a single Parquet table."""
    enable_skew_join_optimisation(spark)
    archive = spark.read.schema(_LINE_SCHEMA).parquet(f"{folder}/{LINE_ARCHIVE}")
    return Delivery(
        lambda table: archive.filter(col("file_name").startswith(f"{table.name}/"))
    )


def add_line_locations(text_df: DataFrame, root: str) -> DataFrame:
    """Add the file name and input split offset (``block``) to lines from Spark's text source."""
    return text_df.select(
        csv_layout.relative_file_path(root).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``add_line_locations``, which must be in read order."""
    line_no = struct("block", monotonically_increasing_id().alias("position"))
    return lines.select("file_name", line_no.alias("line_no"), "line_text")


def parse_lines(lines: DataFrame, table: Table, scratch: Scratch) -> DataFrame:
    """Parse each non-blank, non-header line of the table's files into a row.

    Returns ``file_name``, ``line_text``, the table's columns as strings (null if missing from the
    file or line), the file's ``header`` fields and ``malformed``. A line is malformed if it or
    its header has invalid quoting, or if it has more fields than the header.
    """
    non_blank_lines = lines.filter("trim(line_text) != ''")
    # Materialise the headers so Spark knows their size. If small, the join shuffles no lines.
    headers = scratch.keep(_parse_headers(non_blank_lines, table))
    data_lines = lookup_join(non_blank_lines, headers, ["file_name"]).filter(
        "line_no IS DISTINCT FROM header_no"
    )
    fields = split_fields(col("line_text")).alias("fields")
    split_df = select_with_pushdown_barrier(
        data_lines, "file_name", "line_text", "header", "index_of", fields
    )
    return split_df.select(
        "file_name",
        "line_text",
        *(_named_field(name) for name in table.columns),
        "header",
        expr("coalesce(array_size(fields) > array_size(header), true) AS malformed"),
    )


def _parse_headers(non_blank_lines: DataFrame, table: Table) -> DataFrame:
    """Return each file's header fields, header line number and the index of each table column."""
    first_lines = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("line_text"),
    )
    header = split_fields(regexp_replace("line_text", _LEADING_BYTE_ORDER_MARK, ""))
    index_exprs = [
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in table.columns
    ]
    return first_lines.select(
        "file_name", "header_no", header.alias("header")
    ).withColumn("index_of", expr(f"struct({', '.join(index_exprs)})"))


def _named_field(name: str) -> Column:
    return field_text(col("fields"), col(f"index_of.{name}")).alias(name)


def _find_table_paths(fs: HadoopFileSystem, folder: str, table: Table) -> list[str]:
    candidates = (f"{folder}/{table.name}.csv", f"{folder}/{table.name}")
    paths = [path for path in candidates if fs.exists(path)]
    if not paths:
        raise FileNotFoundError(
            f"the delivery has neither {candidates[0]} nor {candidates[1]}/"
        )
    return paths
