"""Jobs that load a folder of extracts into a new store in the shared working directory.

Each job reads back and returns what it wrote. The folder contains an initial extract and, for jobs
that load twice, either a later extract or a changes-only extract.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from termstar.functions.money import total
from termstar.operators.frames import union_labelled
from termstar.plans import dimensions, ingest, normalised, refresh
from termstar.quality.acceptance import read_accepted, read_later_accepted
from termstar.sources.csv_delivery import read_delivery
from termstar.sources.extracts import (
    CHANGES_SUFFIX,
    Records,
    read_extract,
    read_later_extract,
)
from termstar.sources.scratch import Scratch
from termstar.sources.store import TableStore
from termstar.tables import (
    COURSES,
    DIM_COURSE,
    DIM_DATE,
    DIM_STUDENT,
    ENROLMENTS,
    FACT_ENROLMENTS,
    PAYMENTS,
    STUDENTS,
    TOTAL_TYPE,
    Table,
)

FIRST_EXTRACT_DATE = date(2023, 12, 31)
LATER_EXTRACT_DATE = date(2024, 6, 30)

# Additional date formats used by the campuses.
OTHER_DATE_FORMATS = ("DD/MM/YYYY", "YYYYMMDD", "YYYY-MM-DD hh:mm:ss")


def warehouse_strict_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run strict loads on the first extract's accepted rows, then on the raw later extract."""
    accepted = read_accepted(spark, folder)
    with Scratch(spark) as scratch:
        valid_records = Records(lambda table: scratch.keep(accepted[table]))
        extracts = [valid_records, read_later_extract(spark, folder)]
        return normalised.run_strict_loads(TableStore.temporary(spark), extracts)


def merged_course_code_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the courses with duplicate codes after merging the course changes."""
    store = TableStore.temporary(spark)
    normalised.load_normalised(store, read_extract(spark, folder), [COURSES])
    changes = read_extract(spark, folder, CHANGES_SUFFIX)
    course_changes = Records(lambda table: changes[table].filter(lit(table == COURSES)))
    return refresh.find_duplicate_course_codes(
        refresh.merge_extract(store, course_changes)
    )


def csv_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a CSV delivery into typed tables, and return metrics for every file."""
    delivery = read_delivery(spark, folder)
    snapshot = ingest.ingest_delivery(TableStore.temporary(spark), delivery)
    return ingest.summarise_file_ingestion(snapshot, delivery)


def csv_students_optional_column(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the student records of a CSV delivery, regardless of each file's column layout."""
    return ingest.parse_student_records(
        read_delivery(spark, folder).students, Scratch(spark)
    )


def normalised_full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the rows added, removed and changed by a full reload from the later extract."""
    store = TableStore.temporary(spark)
    before = normalised.load_normalised(store, read_extract(spark, folder))
    after = normalised.load_normalised(store, read_later_extract(spark, folder))
    return normalised.summarise_reload(before, after)


def load_students(spark: SparkSession, folder: str) -> DataFrame:
    """Load the normalised students table: cleaned, validated and deduplicated by id."""
    return _load_table(spark, folder, STUDENTS)


def load_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the normalised courses table: cleaned, validated and deduplicated by id and by code."""
    return _load_table(spark, folder, COURSES)


def load_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the normalised enrolments of accepted students and courses, deduplicated by id."""
    return _load_table(spark, folder, ENROLMENTS)


def load_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the normalised payments of accepted students and courses, deduplicated by id."""
    return _load_table(spark, folder, PAYMENTS)


def load_named_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Load with the additional date formats, and return each stored row's parsed date."""
    date_cols = {
        table: table.columns_of_type("date")[0]
        for table in (STUDENTS, ENROLMENTS, PAYMENTS)
    }
    snapshot = normalised.load_normalised(
        TableStore.temporary(spark),
        read_extract(spark, folder),
        date_formats=dict.fromkeys(date_cols.values(), OTHER_DATE_FORMATS),
    )

    def read_dates(table: Table) -> DataFrame:
        columns = (
            f"{table.key} AS row_id",
            "student_id",
            f"{date_cols[table]} AS stored_date",
        )
        return snapshot.read(table).selectExpr(*columns)

    return union_labelled(
        "table_name", {table.name: read_dates(table) for table in date_cols}
    )


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first extract, and return every rejected row with its reason."""
    snapshot = normalised.load_normalised(
        TableStore.temporary(spark), read_extract(spark, folder)
    )
    return normalised.read_rejected_rows(snapshot)


def load_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first extract, and summarise accepted rows and reject reasons per table."""
    snapshot = normalised.load_normalised(
        TableStore.temporary(spark), read_extract(spark, folder)
    )
    return normalised.summarise_load_outcomes(snapshot)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Report which quarantined rows are released by the later extract's students and courses."""
    store = TableStore.temporary(spark)
    before = normalised.load_normalised(store, read_extract(spark, folder))
    after = refresh.replay_quarantine(store, read_later_accepted(spark, folder))
    return refresh.get_replay_outcomes(before, after)


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, with one row per distinct enrolment or payment date."""
    return _build_dimension(spark, folder, DIM_DATE)


def dim_student_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the student dimension, with full names and surrogate keys starting at 1."""
    return _build_dimension(spark, folder, DIM_STUDENT)


def dim_course_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the course dimension, with surrogate keys starting at 1."""
    return _build_dimension(spark, folder, DIM_COURSE)


def dim_date_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension from both extracts, and report which run inserted each date."""
    return _load_dimension_incrementally(spark, folder, DIM_DATE).drop("first_key")


def dim_student_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load the student dimension from both extracts. Existing rows keep their values and keys."""
    return _load_dimension_incrementally(spark, folder, DIM_STUDENT)


def dim_course_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load the course dimension from both extracts. Existing rows keep their values and keys."""
    return _load_dimension_incrementally(spark, folder, DIM_COURSE)


def _load_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    store = TableStore.temporary(spark)
    return normalised.load_normalised(
        store, read_extract(spark, folder), [table]
    ).records()[table]


def _build_dimension(spark: SparkSession, folder: str, dimension: Table) -> DataFrame:
    store = TableStore.temporary(spark)
    return dimensions.load_dimension(
        store, dimension, read_accepted(spark, folder)
    ).read(dimension)


def _load_dimension_incrementally(
    spark: SparkSession, folder: str, dimension: Table
) -> DataFrame:
    store = TableStore.temporary(spark)
    before = dimensions.load_dimension(store, dimension, read_accepted(spark, folder))
    after = dimensions.load_dimension(
        store, dimension, read_later_accepted(spark, folder)
    )
    return dimensions.compare_dimension_loads(before, after, dimension)


def _compare_totals(
    before: DataFrame, after: DataFrame, amount: str, *group_exprs: str
) -> DataFrame:
    """Return ``rows_<state>`` and ``amount_<state>`` per group for the before and after states."""
    states = {"before": before, "after": after}
    agg_exprs = []
    for state in states:
        agg_exprs.append(expr(f"count_if(state = '{state}') AS rows_{state}"))
        state_amount = expr(f"if(state = '{state}', {amount}, NULL)")
        agg_exprs.append(total(state_amount).alias(f"amount_{state}"))
    return (
        union_labelled("state", states).groupBy(*map(expr, group_exprs)).agg(*agg_exprs)
    )
