"""Find what in a raw extract would break the warehouse's constraints, one kind at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from termstar.functions import cleaning
from termstar.operators.frames import union_all, union_labelled
from termstar.quality.acceptance import get_deduplicated_ids
from termstar.sources.extracts import Records
from termstar.tables import (
    AMOUNT_TYPE,
    COURSES,
    NORMALISED_TABLES,
    STUDENTS,
    Field,
    Table,
)

_PARSERS = {"date": cleaning.to_date, AMOUNT_TYPE: cleaning.to_amount}


def key_problems(raw: DataFrame, table: Table) -> DataFrame:
    """Find null and duplicate primary keys, with counts of rows and distinct row ``versions``."""
    versions_df = raw.groupBy(table.columns).agg(count("*").alias("copies"))
    return (
        versions_df.groupBy(col(table.key).alias("row_id"))
        .agg(F.sum("copies").alias("row_count"), count("*").alias("versions"))
        .filter("row_id IS NULL OR row_count > 1")
        .withColumn("problem", expr("if(row_id IS NULL, 'null_id', 'repeated')"))
        .select("row_id", "problem", "row_count", "versions")
    )


def find_unique_violations(raw: DataFrame, table: Table) -> DataFrame:
    """Find duplicate values in the table's unique column, with a summary of the affected ids."""
    return (
        raw.filter(~cleaning.is_missing(table.unique))
        .groupBy(table.unique)
        .agg(
            count("*").alias("row_count"),
            count_distinct(table.key).alias("distinct_ids"),
            F.min(table.key).alias("lowest_id"),
            F.max(table.key).alias("highest_id"),
        )
        .filter("row_count > 1")
    )


def required_value_counts(raw: DataFrame, table: Table) -> DataFrame:
    """Count the missing and unparseable values in each required column in a single pass."""

    def build_counts_struct(field: Field) -> Column:
        is_string = field.raw_type == "string"
        is_missing = (
            cleaning.is_missing(field.name) if is_string else isnull(field.name)
        )
        parse = _PARSERS.get(field.sql_type)
        is_unparseable = (
            ~is_missing & isnull(parse(field.name)) if parse else lit(False)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("rows_checked"),
            count_if(is_missing).alias("missing_rows"),
            count_if(is_unparseable).alias("unreadable_rows"),
        )

    column_counts = array(
        *(build_counts_struct(field) for field in table.fields if field.required)
    )
    return raw.agg(column_counts.alias("columns")).select(inline("columns"))


def long_texts(raw: DataFrame, table: Table) -> DataFrame:
    """Find values that exceed their column's maximum length, ignoring trailing spaces."""
    bounded_fields = [field for field in table.fields if field.max_length]
    length_structs = [
        struct(
            lit(field.name).alias("column_name"),
            col(table.key).alias("row_id"),
            cleaning.unpadded_length(field.name).alias("text_length"),
            lit(field.max_length).alias("max_length"),
        )
        for field in bounded_fields
    ]
    prefilter = " OR ".join(
        f"octet_length({field.name}) > {field.max_length}" for field in bounded_fields
    )
    return (
        raw.filter(prefilter)
        .select(inline(array(*length_structs)))
        .filter("text_length > max_length")
    )


def find_amount_overflows(raw_payments: DataFrame) -> DataFrame:
    """Find payments whose amount is numeric but overflows ``AMOUNT_TYPE``."""
    has_overflow = isnull(cleaning.to_amount("amount")) & cleaning.is_number("amount")
    return raw_payments.filter(has_overflow).selectExpr(
        "payment_id", "student_id", "course_id", "amount AS raw_amount"
    )


def find_foreign_key_violations(extract: Records) -> DataFrame:
    """The students and courses that raw rows refer to but the warehouse would not hold.

    ``cause`` is ``absent`` if the extract has no row with that id, and ``rejected`` if it has.
    """
    violations_df = union_all(
        _find_orphan_references(extract, parent) for parent in (STUDENTS, COURSES)
    )
    return violations_df.select(
        "table_name", "column_name", "referenced_id", "cause", "row_count"
    )


def _find_orphan_references(extract: Records, parent: Table) -> DataFrame:
    key = parent.key
    children = [table for table in NORMALISED_TABLES if parent in table.parents]
    reference_counts_df = (
        union_labelled(
            "table_name", {child.name: extract[child].select(key) for child in children}
        )
        .filter(f"{key} IS NOT NULL")
        .groupBy("table_name", key)
        .agg(count("*").alias("row_count"))
    )
    raw_ids_df = (
        extract[parent].select(key).distinct().withColumn("cause", lit("rejected"))
    )
    accepted_ids_df = get_deduplicated_ids(extract[parent], parent).withColumn(
        "accepted", lit(True)
    )
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every child row.
    return (
        reference_counts_df.join(raw_ids_df, key, "left")
        .join(accepted_ids_df, key, "left")
        .filter("accepted IS NULL")
        .fillna({"cause": "absent"})
        .withColumns({"column_name": lit(key), "referenced_id": col(key)})
    )
