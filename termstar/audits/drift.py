"""Detect source changes between two validated extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from termstar.operators.changes import differing_columns, join_old_and_new
from termstar.operators.frames import union_labelled
from termstar.operators.joins import semi_join
from termstar.plans.dimensions import course_members, student_members
from termstar.sources.extracts import Records
from termstar.tables import ENROLMENTS


def dimension_drift(old: Records, new: Records) -> DataFrame:
    """Return dimension values loaded from the old extract that are stale against the new one."""
    drift_by_dimension = {
        "student": find_stale_values(
            student_members(old), student_members(new), "student_id"
        ),
        "course": find_stale_values(
            course_members(old), course_members(new), "course_id"
        ),
    }
    return union_labelled("dimension", drift_by_dimension)


def find_stale_values(
    stored_df: DataFrame, source_df: DataFrame, join_key: str
) -> DataFrame:
    """Return one row per stored value that differs from the source, with both cast to string.

    A dimension member missing from the source produces a single row with the attribute ``gone``.
    """
    structs = ", ".join(
        f"struct('{column}' AS attribute, string(old.{column}) AS stored_value, "
        f"string(new.{column}) AS source_value)"
        for column in source_df.columns
        if column != join_key
    )
    gone = "struct('gone' AS attribute, string(NULL) AS stored_value, string(NULL) AS source_value)"
    return (
        join_old_and_new(stored_df, source_df, join_key, "left")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            f"{join_key} AS natural_id",
            f"inline(if(new IS NULL, array({gone}), array({structs})))",
        )
        .filter("attribute = 'gone' OR stored_value IS DISTINCT FROM source_value")
    )


def diff_enrolments(old: Records, new: Records) -> DataFrame:
    """Return the enrolments added, changed or removed between two extracts.

    The new extract covers only recent semesters, so an enrolment counts as removed only if its
    semester is still present in that extract.
    """
    diff_df = (
        join_old_and_new(old.enrolments, new.enrolments, ENROLMENTS.key)
        .filter("old IS DISTINCT FROM new")
        .withColumn("semester", coalesce("new.semester", "old.semester"))
    )
    change = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changed_columns = when(
        expr("change = 'changed'"), differing_columns(ENROLMENTS.attributes)
    )
    return (
        semi_join(diff_df, new.enrolments, ["semester"])
        .withColumn("change", expr(change))
        .select(
            ENROLMENTS.key,
            "change",
            changed_columns.alias("changed_columns"),
            col("old.status").alias("old_status"),
            col("new.status").alias("new_status"),
        )
    )
