"""Load the three dimensions. They are insert-only: existing rows and their keys never change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from termstar.functions.calendar import date_attributes
from termstar.operators.changes import find_new_rows
from termstar.operators.joins import filter_by_key_ranges
from termstar.operators.numbering import add_row_numbers_with_max
from termstar.session import run_concurrently
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.sources.store import Draft, Snapshot, TableStore
from termstar.tables import DIM_COURSE, DIM_DATE, DIM_STUDENT, Table


def student_members(records: Records) -> DataFrame:
    """Return the student dimension's attributes for each student."""
    return with_full_name(records.students).select(DIM_STUDENT.attributes)


def course_members(records: Records) -> DataFrame:
    """Return the course dimension's attributes for each course."""
    return records.courses.select(DIM_COURSE.attributes)


def date_members(records: Records) -> DataFrame:
    """Return one row per distinct enrolment or payment date. Gaps between dates are not filled."""
    enrolment_dates = records.enrolments.selectExpr("enrolment_date AS observed")
    payment_dates = records.payments.selectExpr("payment_date AS observed")
    return (
        enrolment_dates.union(payment_dates)
        .distinct()
        .select(date_attributes("observed"))
    )


MEMBER_BUILDERS = {
    DIM_DATE: date_members,
    DIM_STUDENT: student_members,
    DIM_COURSE: course_members,
}


def with_full_name(students: DataFrame) -> DataFrame:
    return students.withColumn("full_name", expr("concat(first_name, ' ', last_name)"))


def get_natural_key(dimension: Table) -> str:
    """Return the natural key column. For the date dimension, this is also its primary key."""
    return dimension.unique or dimension.key


def get_max_surrogate_key(snapshot: Snapshot, table: Table) -> int:
    """Return the highest surrogate key assigned. Scans the table only if the metadata lacks it."""
    max_key = snapshot.notes.get(_max_key_property(table))
    if max_key is None and snapshot.folders(table):
        max_key = snapshot.read(table).agg(F.max(table.key)).first()[0]
    return max_key or 0


def assign_surrogate_keys(
    draft: Draft, table: Table, df: DataFrame, scratch: Scratch, restart: bool = False
) -> DataFrame:
    """Assign the table's next surrogate keys, and record the highest in the draft's metadata."""
    offset = 0 if restart else get_max_surrogate_key(draft, table)
    keyed_df, draft.notes[_max_key_property(table)] = add_row_numbers_with_max(
        df, table.key, scratch, (), offset
    )
    return keyed_df


def insert_new_members(draft: Draft, dimension: Table, members: DataFrame) -> None:
    """Append members not yet in the dimension, continuing from the highest surrogate key."""
    natural_key = get_natural_key(dimension)
    with Scratch(draft.spark) as scratch:
        if draft.folders(dimension):
            incoming = scratch.keep(members)
            existing = filter_by_key_ranges(
                draft.read(dimension), incoming, natural_key
            )
            members = find_new_rows(incoming, existing, natural_key)
        if natural_key != dimension.key:
            members = assign_surrogate_keys(draft, dimension, members, scratch)
        draft.append(dimension, members)


def extend_dimensions(draft: Draft, records: Records) -> None:
    """Insert new dates, students and courses from validated records into their dimensions."""

    def extend_dimension(dimension: Table) -> None:
        insert_new_members(draft, dimension, MEMBER_BUILDERS[dimension](records))

    run_concurrently(draft.spark, extend_dimension, MEMBER_BUILDERS)


def load_dimension(store: TableStore, dimension: Table, records: Records) -> Snapshot:
    """Insert new members from validated records into one dimension, and publish it."""
    draft = store.draft()
    insert_new_members(draft, dimension, MEMBER_BUILDERS[dimension](records))
    return draft.publish()


def compare_dimension_loads(
    before: Snapshot, after: Snapshot, dimension: Table
) -> DataFrame:
    """Return the dimension after a second load, with each row's first-load key as ``first_key``.

    ``added_in_run`` is 1 for rows from the first load and 2 for rows inserted by the second.
    """
    natural_key = get_natural_key(dimension)
    first_keys = before.read(dimension).selectExpr(
        natural_key, f"{dimension.key} AS first_key"
    )
    return (
        after.read(dimension)
        .join(first_keys, natural_key, "left")
        .selectExpr(
            *dimension.columns,
            "if(first_key IS NULL, 2, 1) AS added_in_run",
            "first_key",
        )
    )


def _max_key_property(table: Table) -> str:
    return f"{table.name}_highest_key"
