"""Row validation and rejection reporting during loads. The invalid rows are synthetic."""

from __future__ import annotations

import pytest

from termstar.plans.normalised import (
    RejectedRowsError,
    load_normalised,
    read_rejected_rows,
    run_strict_loads,
)
from termstar.quality.acceptance import AcceptedRecords, clean_rows, quarantine_of
from termstar.sources.store import TableStore
from termstar.tables import COURSES, NORMALISED_TABLES, PAYMENTS, STUDENTS
from termstar.views import create_views
from tests import campus
from tests.support import to_multiset, collect_rows, raw_extract, values

DIRTY_BATCH = campus.first_extract_with(
    students=[
        (None, "No", "Id", None, None, None),
        (10, "N/A", "Nameless", None, None, None),
        (11, "Long", "Gender", None, "x" * 21, None),
        (7, "Zita", "Rival", None, None, None),
        campus.STUDENTS[1],
    ],
    courses=[
        (54, "GLZ1", "Glazes again", None, 5, None),
        (55, "glz1", "Glazes", None, 5, None),
    ],
    enrolments=[
        (6, 10, 54, "2022-03-01", "2022S1", "ACTIVE"),
        (7, 7, 54, "2022-03-01", "2022S1", "ACTIVE"),
        (8, 7, 50, "2022-02-30", "2022S1", "ACTIVE"),
        # Deduplication keeps the lowest-sorting row per id before foreign key checks, so both are rejected.
        (9, 1, 50, "2022-03-01", "2022S1", "ACTIVE"),
        (9, 7, 50, "2022-03-01", "2022S1", "ACTIVE"),
    ],
    payments=[
        (27, 7, 50, "never", "99999999999.99", None),
        (28, 7, 50, "2022-3-1", "a lot", "n/a"),
        (29, 7, 99, "2022-03-01", "5.00", "CARD"),
    ],
)


@pytest.fixture(scope="module")
def loaded(spark):
    return load_normalised(TableStore.temporary(spark), raw_extract(spark, DIRTY_BATCH))


def test_rejected_rows_report_first_failed_rule(loaded):
    assert to_multiset(read_rejected_rows(loaded)) == to_multiset(
        [
            ("students", None, "required"),
            ("students", 10, "required"),
            ("students", 11, "too_long"),
            ("students", 7, "repeated_id"),
            ("students", 8, "repeated_id"),
            ("courses", 54, "repeated_code"),
            ("enrolments", 6, "unknown_student"),
            ("enrolments", 7, "unknown_course"),
            ("enrolments", 8, "required"),
            ("enrolments", 9, "unknown_student"),
            ("enrolments", 9, "repeated_id"),
            ("payments", 27, "amount_overflow"),
            ("payments", 28, "required"),
            ("payments", 29, "unknown_course"),
        ]
    )


def test_quarantine_preserves_raw_values(loaded):
    expected_rows = [
        tuple(value and str(value) for value in row)
        for row in DIRTY_BATCH["payments"][-3:]
    ]
    assert to_multiset(loaded.read(quarantine_of(PAYMENTS)), "raw.*") == to_multiset(
        expected_rows
    )


@pytest.mark.parametrize("table", NORMALISED_TABLES, ids=lambda table: table.name)
def test_lazy_validation_matches_loaded_records(spark, loaded, table):
    assert to_multiset(
        AcceptedRecords(raw_extract(spark, DIRTY_BATCH))[table]
    ) == to_multiset(loaded.records()[table])


def test_sql_views_separate_accepted_and_rejected_rows(spark, loaded):
    create_views(loaded)
    assert values(spark.table("oltp.payments"), "payment_id") == [
        21,
        22,
        23,
        24,
        25,
        26,
    ]
    assert values(spark.table("oltp.payments_quarantine"), "payment_id") == [27, 28, 29]


def test_students_and_courses_share_load_timestamp(loaded):
    student_times, course_times = (
        values(loaded.read(table), "created_at") for table in (STUDENTS, COURSES)
    )
    assert student_times + course_times == [student_times[0]] * 8


def test_missing_optional_column_defaults_to_null(spark):
    raw_df = raw_extract(spark, campus.FIRST_EXTRACT).students.drop("date_of_birth")
    assert collect_rows(clean_rows(raw_df, STUDENTS), "date_of_birth") == [(None,)] * 3


def test_strict_load_reports_violations_and_leaves_store_unchanged(spark, store):
    baseline = load_normalised(
        store, raw_extract(spark, campus.LATER_EXTRACT), strict=True
    )
    tables_with_duplicate = campus.first_extract_with(payments=campus.PAYMENTS[:1])
    with pytest.raises(
        RejectedRowsError, match=r"payments: repeated_id \(1\)"
    ) as exc_info:
        load_normalised(store, raw_extract(spark, tables_with_duplicate), strict=True)
    assert exc_info.value.counts == {("payments", "repeated_id"): 1}
    assert store.current().contents == baseline.contents


def test_load_exceeds_reject_threshold_unless_date_format_is_configured(spark, store):
    below_threshold_extract = raw_extract(
        spark, campus.first_extract_with(payments=campus.PAYMENTS[:1])
    )
    baseline = load_normalised(store, below_threshold_extract, max_rejected_share=0.2)
    day_first_payments = [
        (*payment[:3], "02/10/2022", *payment[4:]) for payment in campus.PAYMENTS
    ]
    extract = raw_extract(
        spark, {**campus.FIRST_EXTRACT, "payments": day_first_payments}
    )
    with pytest.raises(RejectedRowsError, match=r"payments: required \(6\)"):
        load_normalised(store, extract, max_rejected_share=0.2)
    assert store.current().contents == baseline.contents
    formats = {"payment_date": ["DD/MM/YYYY"]}
    snapshot = load_normalised(store, extract, strict=True, date_formats=formats)
    assert (
        collect_rows(snapshot.read(PAYMENTS), "string(payment_date)")
        == [("2022-10-02",)] * 6
    )


def test_strict_loads_log_row_counts_and_outcomes(spark, store):
    extracts = [
        raw_extract(spark, tables) for tables in (campus.LATER_EXTRACT, DIRTY_BATCH)
    ]
    log_df = run_strict_loads(store, extracts).filter("table_name = 'payments'")
    assert to_multiset(log_df) == to_multiset(
        [(1, "payments", 2, 0, True, 2), (2, "payments", 9, 3, False, 2)]
    )
