"""Parse a CSV delivery into tables, routing malformed lines to separate tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, lit

from termstar.operators.frames import union_labelled
from termstar.plans.normalised import (
    LoadOptions,
    RejectedRowsError,
    enforce_reject_threshold,
)
from termstar.quality.acceptance import clean_rows
from termstar.session import run_concurrently
from termstar.sources.csv_delivery import Delivery, parse_lines, read_delivery
from termstar.sources.csv_layout import HIDDEN, MISPLACED, SKIPPED_FILES, skipped_files
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.sources.store import Draft, Snapshot, TableStore
from termstar.tables import (
    AMOUNT_TYPE,
    NORMALISED_TABLES,
    STUDENTS,
    TOTAL_TYPE,
    Field,
    Table,
    plain_fields,
)

logger = logging.getLogger(__name__)

_FILE_NAME = Field("file_name", "string")


def ingested(table: Table) -> Table:
    """Define the ingested table for ``table``: records cleaned and typed, but not validated."""
    return Table(f"{table.name}_ingested", (_FILE_NAME, *table.fields))


def staging_table(table: Table) -> Table:
    """Define the staging table for ``table``, with every column as a raw string."""
    string_fields = (Field(name, "string") for name in table.columns)
    return Table(f"{table.name}_delivered", (_FILE_NAME, *string_fields))


def malformed_of(table: Table) -> Table:
    """Define the table that holds the CSV lines for ``table`` that could not be parsed."""
    return Table(
        f"{table.name}_malformed", plain_fields(file_name="string", line_text="string")
    )


def ingest_delivery(store: TableStore, delivery: Delivery) -> Snapshot:
    """Append a delivery's records to the four typed tables, and publish them atomically."""
    draft = store.draft()

    def ingest_table(table: Table) -> None:
        append_records(draft, table, delivery[table])

    _report_skipped_files(draft, delivery, strict=False)
    run_concurrently(draft.spark, ingest_table, NORMALISED_TABLES)
    return draft.publish()


def append_records(draft: Draft, table: Table, lines: DataFrame) -> None:
    """Parse CSV lines and append them to the typed or malformed table. No record is dropped."""
    with Scratch(draft.spark) as scratch:
        parsed = parse_lines(lines, table, scratch)
        typed = clean_rows(parsed, table, "file_name", "line_text", "malformed")
        draft.append_split(ingested(table), malformed_of(table), typed, "malformed")


def stage_delivery(draft: Draft, location: str, options: LoadOptions) -> None:
    """Stage a delivery's records, and overwrite the malformed-line and skipped-file tables.

    Values remain strings so that the quarantine can show the raw input. A strict load also fails
    if a skipped file may contain records.
    """
    delivery = read_delivery(draft.spark, location, options.multiline)
    _report_skipped_files(draft, delivery, options.strict)

    def stage_table(table: Table) -> None:
        target_table = staging_table(table)
        malformed_table = malformed_of(table)
        draft.clear(target_table)
        draft.clear(malformed_table)
        with Scratch(draft.spark) as scratch:
            parsed = parse_lines(delivery[table], table, scratch)
            draft.append_split(
                target_table, malformed_table, parsed, "malformed", arranged=True
            )

    def read_staged_and_malformed(table: Table) -> tuple[DataFrame, DataFrame]:
        malformed_lines = draft.read(malformed_of(table)).withColumn(
            "reason", lit("malformed")
        )
        return draft.read(staging_table(table)), malformed_lines

    run_concurrently(draft.spark, stage_table, NORMALISED_TABLES)
    enforce_reject_threshold(
        draft, options, NORMALISED_TABLES, read_staged_and_malformed
    )


def read_staged_delivery(snapshot: Snapshot) -> Records:
    """Read the staged delivery as a raw extract."""
    return Records(
        lambda table: snapshot.read(staging_table(table)).select(table.columns)
    )


def clear_staged_delivery(draft: Draft) -> None:
    """Clear the draft's staging tables once their rows have been loaded or quarantined."""
    for table in NORMALISED_TABLES:
        draft.clear(staging_table(table))


def summarise_file_ingestion(snapshot: Snapshot, delivery: Delivery) -> DataFrame:
    """Return ingestion metrics for each file in a delivery, including files with no records."""

    def summarise_files(table: Table) -> DataFrame:
        date_cols = table.columns_of_type("date")
        amount_cols = table.columns_of_type(AMOUNT_TYPE)
        has_null_date = " OR ".join(f"{name} IS NULL" for name in date_cols) or "false"
        rows_by_kind = {
            "record": snapshot.read(ingested(table)),
            "malformed": snapshot.read(malformed_of(table)),
            "delivered": delivery[table].select("file_name"),
            "skipped": snapshot.read(SKIPPED_FILES).filter(
                col("table_name") == table.name
            ),
        }
        return (
            union_labelled("kind", rows_by_kind)
            .groupBy("file_name")
            .agg(
                expr("count_if(kind = 'record') AS records"),
                expr("count_if(kind = 'malformed') AS malformed_lines"),
                expr(f"count_if(kind = 'record' AND {table.key} IS NULL) AS null_ids"),
                expr(f"count_if(kind = 'record' AND ({has_null_date})) AS null_dates"),
                (F.sum(*amount_cols) if amount_cols else lit(None))
                .cast(TOTAL_TYPE)
                .alias("total_amount"),
            )
        )

    metrics_by_table = {
        table.name: summarise_files(table) for table in NORMALISED_TABLES
    }
    file_metrics = union_labelled("table_name", metrics_by_table)
    return file_metrics.select("file_name", *file_metrics.drop("file_name").columns)


def parse_student_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse typed student records, flagging those whose file has the optional birth date column.

    Warehouse column limits are not applied yet, so strings keep even their excess trailing spaces.
    """
    column_types = {field.name: field.sql_type for field in STUDENTS.fields}
    unconstrained_table = Table(STUDENTS.name, plain_fields(**column_types))
    records = parse_lines(lines, STUDENTS, scratch).filter("NOT malformed")
    has_birth_column = array_contains("header", "date_of_birth").alias(
        "has_birth_column"
    )
    return clean_rows(
        records, unconstrained_table, "file_name", has_birth_column
    ).select("file_name", *STUDENTS.columns, "has_birth_column")


def _report_skipped_files(draft: Draft, delivery: Delivery, strict: bool) -> None:
    draft.clear(SKIPPED_FILES)
    if delivery.skipped:
        draft.append(SKIPPED_FILES, skipped_files(draft.spark, delivery.skipped))
    unread_files = [
        file for file in delivery.skipped if file.skip_reason in (HIDDEN, MISPLACED)
    ]
    for file in unread_files:
        logger.warning("%s is not read: %s", file.path, file.skip_reason)
    if strict and unread_files:
        raise RejectedRowsError(
            {(file.name, file.skip_reason): 1 for file in unread_files}, draft
        )
