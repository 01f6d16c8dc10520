"""Profile how cleaning affects an extract's missing-value markers, dates and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when

from termstar.functions import cleaning
from termstar.operators.frames import select_with_pushdown_barrier, union_labelled
from termstar.session import run_concurrently
from termstar.sources.extracts import Records
from termstar.sources.store import Snapshot, TableStore
from termstar.tables import NORMALISED_TABLES, Field, Table

TRUE_NULL = "(null)"


def normalise_nulls(table: Table) -> Table:
    """Define the table that stores raw rows with missing-value markers replaced by null."""
    fields = tuple(Field(field.name, field.raw_type) for field in table.fields)
    return Table(f"{table.name}_unmarked", fields)


def replace_missing_markers(raw: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string column, preserving other values."""
    return raw.withColumns(
        {name: cleaning.nullify_missing(name) for name in _text_columns(raw)}
    )


def write_null_normalised(store: TableStore, extract: Records) -> Snapshot:
    """Write the extract's four tables with missing-value markers replaced by null."""
    draft = store.draft()

    def write_table(table: Table) -> None:
        draft.replace(normalise_nulls(table), replace_missing_markers(extract[table]))

    run_concurrently(store.spark, write_table, NORMALISED_TABLES)
    return draft.publish()


def count_missing_markers(extract: Records) -> DataFrame:
    """Count the nulls and the occurrences of each missing-value marker per string column."""

    def find_markers(raw: DataFrame) -> DataFrame:
        unpivoted_df = raw.unpivot([], _text_columns(raw), "column_name", "marker")
        return unpivoted_df.filter(cleaning.is_missing("marker")).fillna(
            {"marker": TRUE_NULL}
        )

    markers_by_table = {
        table.name: find_markers(extract[table]) for table in NORMALISED_TABLES
    }
    return (
        union_labelled("table_name", markers_by_table)
        .groupBy("table_name", "column_name", "marker")
        .agg(count("*").alias("row_count"))
    )


def profile_date_strings(extract: Records) -> DataFrame:
    """Report each distinct date string's parse outcome. Aggregates first to parse each once."""
    date_strings_by_table = {
        table.name: extract[table].selectExpr(f"{name} AS raw_text")
        for table in NORMALISED_TABLES
        for name in table.columns_of_type("date")
    }
    parsed_df = (
        union_labelled("table_name", date_strings_by_table)
        .filter("raw_text IS NOT NULL")
        .groupBy("table_name", "raw_text")
        .agg(count("*").alias("row_count"))
        .withColumn("parsed_date", cleaning.to_date("raw_text"))
    )
    outcome = (
        when(cleaning.is_missing("raw_text"), "missing")
        .when(isnull("parsed_date"), "unreadable")
        .otherwise("date")
    )
    return parsed_df.select(
        "table_name", "raw_text", outcome.alias("outcome"), "parsed_date", "row_count"
    )


def profile_amounts(raw_payments: DataFrame) -> DataFrame:
    """Parse each amount to the cent and label it exact, rounded, missing, unreadable or overflow."""
    amounts_df = select_with_pushdown_barrier(
        raw_payments,
        "payment_id",
        col("amount").alias("raw_amount"),
        cleaning.to_amount("amount").alias("amount"),
    )
    failure_reason = (
        when(cleaning.is_missing("raw_amount"), "missing")
        .when(cleaning.is_number("raw_amount"), "overflow")
        .otherwise("unreadable")
    )
    outcome = (
        when(isnull("amount"), failure_reason)
        .when(expr("raw_amount = string(amount)"), "exact")
        .when(cleaning.has_sub_cent_precision("raw_amount"), "rounded")
        .otherwise("exact")
    )
    return amounts_df.withColumn("outcome", outcome)


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type == "string"]
