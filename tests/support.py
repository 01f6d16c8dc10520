"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from termstar.definitions import get_sql_definition, with_shared_ctes
from termstar.queries import Query
from termstar.sources.extracts import CHANGES_SUFFIX, LATER_SUFFIX, Records
from termstar.tables import NORMALISED_TABLES

Tables = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

RAW_SCHEMAS = {
    table.name
    + suffix: pa.schema(
        [(field.name, _ARROW_TYPES[field.raw_type]) for field in table.fields]
    )
    for table in NORMALISED_TABLES
    for suffix in ("", LATER_SUFFIX, CHANGES_SUFFIX)
}
RAW_SCHEMAS["csv_lines"] = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line_text", pa.string())]
)

# Surrogate keys may be assigned in any order, so the SQL definitions omit them.
SURROGATE_KEY_COLUMNS = {"student_key", "course_key", "first_key", "fact_enrolment_id"}


def raw_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = RAW_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def raw_extract(spark: SparkSession, tables: Tables) -> Records:
    """Build an extract from the given rows. Omitted tables are empty."""
    return Records(
        lambda table: spark.createDataFrame(
            raw_table(table.name, tables.get(table.name, []))
        )
    )


def write_rows(path: Path, name: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(raw_table(name, rows), path)


def write_extracts(folder: Path, tables: Tables) -> str:
    """Write all extracts and the CSV line archive as Parquet. Omitted tables are empty."""
    for name in RAW_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_csv_delivery(folder: Path, tables: Tables) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([RAW_SCHEMAS[name].names, *rows])
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def create_df(spark: SparkSession, columns: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame using the space-separated column names in ``columns``."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples without sorting, optionally selecting the given SQL expressions."""
    return [tuple(row) for row in df.selectExpr(*columns or ["*"]).collect()]


def to_multiset(data: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset. Floats are rounded, as their last digits depend on row order."""
    rows = collect_rows(data, *columns) if isinstance(data, DataFrame) else data
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def values(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in collect_rows(df, column))


def run_sql(folder: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB on a folder's raw tables and return its column names and rows."""
    # Multithreaded DuckDB has returned incorrect counts for these statements on a busy machine.
    with duckdb.connect(config={"threads": 1}) as conn:
        for name in RAW_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def query_reference_rows(folder: str | Path, statement: str) -> list[tuple]:
    """Query the shared CTEs, such as ``accepted_enrolments``, and return the rows."""
    return run_sql(folder, with_shared_ctes(statement))[1]


def assert_matches_reference(query: Query, folder: str, result: pa.Table) -> None:
    columns, expected = run_sql(folder, get_sql_definition(query))
    assert [
        name for name in result.column_names if name not in SURROGATE_KEY_COLUMNS
    ] == columns
    assert to_multiset(
        tuple(row.values()) for row in result.select(columns).to_pylist()
    ) == to_multiset(expected)


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in chosen}
    try:
        for key, value in chosen.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = Counter(
        row[-1] for row in collect_rows(df.withColumn("_task", spark_partition_id()))
    )
    return max(counts.values()) / counts.total()


def rows_scanned(spark: SparkSession, folder: Path, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows it reads from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in task_metrics(spark, folder, job)
    )


def rows_shuffled(spark: SparkSession, folder: Path, job: Callable[[], object]) -> int:
    """Run a job and return the total number of shuffle records it writes."""
    tasks = task_metrics(spark, folder, job)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def task_metrics(
    spark: SparkSession, folder: Path, job: Callable[[], object]
) -> list[dict]:
    """Run a job and return its task metrics, read from an event log written to a new folder."""
    folder.mkdir()
    jvm = spark.sparkContext._jvm
    sc = spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as events:
        tasks = [json.loads(event).get("Task Metrics") for event in events]
    return [task for task in tasks if task]
