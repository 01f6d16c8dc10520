"""Streaming file sources for landing folders.

Each micro-batch reads all pending files, or at most ``batch_files`` files if that limit is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    expr,
    lit,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader

from termstar.sources.csv_delivery import add_line_locations
from termstar.sources.csv_layout import get_parent_folder
from termstar.tables import Table

GENERATION = "generation"


def watch_table(
    spark: SparkSession, table: Table, folder: str, batch_files: int | None = None
) -> DataFrame:
    """Stream raw rows from the Parquet files in ``folder`` and its subfolders."""
    reader = _reader(spark, batch_files).schema(table.raw_schema)
    return reader.parquet(folder, recursiveFileLookup=True)


def watch_extracts(
    spark: SparkSession, table: Table, folder: str, batch_files: int | None = None
) -> DataFrame:
    """Stream rows like ``watch_table``, adding a ``generation`` column (higher is newer).

    The extract's generation is parsed from a subfolder such as ``generation=2`` and defaults to 0.
    """
    path_suffix = substring_index("_metadata.file_path", f"/{GENERATION}=", -1)
    generation = coalesce(substring_index(path_suffix, "/", 1).try_cast("int"), lit(0))
    return watch_table(spark, table, folder, batch_files).withColumn(
        GENERATION, generation
    )


def watch_csv_files(
    spark: SparkSession, table: Table, folder: str, batch_files: int | None = None
) -> DataFrame:
    """Stream CSV lines, with their source locations, from ``folder`` and its subfolders.

    Each file must be complete when it arrives.
    """
    lines = (
        _reader(spark, batch_files)
        .schema("value string")
        .text(folder, recursiveFileLookup=True)
    )
    return add_line_locations(lines, get_parent_folder(spark, folder))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences are in the same batch.
    """
    return (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(stream.columns)
        .agg(expr("min(_seen) = max(_seen) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _reader(spark: SparkSession, batch_files: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", batch_files) if batch_files else reader
