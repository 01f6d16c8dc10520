"""Streaming jobs across micro-batches: late-arriving rows, duplicates, and failure recovery."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from termstar.plans.ingest import ingested, malformed_of
from termstar.plans.normalised import load_normalised
from termstar.quality.acceptance import AcceptedRecords, quarantine_of
from termstar.sources.csv_layout import SKIPPED_FILES
from termstar.sources.store import Draft, TableStore
from termstar.streaming import enrolments, payments, star
from termstar.streaming.jobs import JOBS, Feed
from termstar.tables import ENROLMENTS
from tests import campus
from tests.support import (
    to_multiset,
    collect_rows,
    raw_extract,
    rows_scanned,
    values,
    write_files,
    write_rows,
)


@pytest.fixture
def landing(tmp_path):
    for table_name in campus.FIRST_EXTRACT:
        (tmp_path / "landing" / table_name).mkdir(parents=True)
    return tmp_path / "landing"


@pytest.fixture
def send(spark, store, landing):
    """Provide a helper that lands rows by table name, runs a job and returns the latest snapshot."""
    feed = Feed(
        str(landing), store, AcceptedRecords(raw_extract(spark, campus.FIRST_EXTRACT))
    )
    file_numbers = count()

    def run_job(job, generation=0, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            path = (
                landing
                / table_name
                / f"generation={generation}"
                / f"{next(file_numbers)}.parquet"
            )
            write_rows(path, table_name, rows)
        JOBS[job](feed).awaitTermination()
        return store.current()

    return run_job


def test_ledger_deduplicates_payments_and_quarantines_invalid_rows(send):
    send("ledger", payments=[campus.PAYMENTS[0]] * 3)
    reformatted_duplicate = (21, 7, 50, "2022-3-1", "2.5e2", "CARD")
    distinct_row = (21, 7, 50, "2022-03-01", "250.00", "card")
    invalid_rows = [
        (30, 7, 50, "soon", "1", None),
        (31, 404, 50, "2022-03-01", "1", None),
    ]
    snapshot = send(
        "ledger", payments=[reformatted_duplicate, distinct_row, *invalid_rows]
    )
    assert values(snapshot.read(payments.LEDGER), "payment_method") == ["CARD", "card"]
    quarantine_df = snapshot.read(quarantine_of(payments.LEDGER))
    assert to_multiset(quarantine_df, "raw.payment_date", "reason") == to_multiset(
        [("soon", "required"), ("2022-03-01", "unknown_student")]
    )


def test_ledger_accepts_pending_payment_once_student_is_loaded(spark, store, landing):
    warehouse = TableStore.temporary(spark)
    load_normalised(warehouse, raw_extract(spark, campus.FIRST_EXTRACT))
    write_rows(
        landing / "payments" / "early.parquet",
        "payments",
        campus.LATER_EXTRACT["payments"][1:],
    )
    query = JOBS["ledger"](
        Feed(str(landing), store, warehouse, every="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert store.current().read(payments.LEDGER).isEmpty()
        load_normalised(warehouse, raw_extract(spark, campus.LATER_EXTRACT))
        write_rows(
            landing / "unfinished", "payments", campus.LATER_EXTRACT["payments"][1:]
        )
        (landing / "unfinished").rename(landing / "payments" / "again.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.current().read(payments.LEDGER), "payment_id") == [27]
    assert store.current().read(quarantine_of(payments.LEDGER)).isEmpty()


def test_ledger_restart_revalidates_pending_payments_without_new_files(
    spark, send, store, landing
):
    send("ledger", payments=campus.LATER_EXTRACT["payments"])
    feed = Feed(
        str(landing), store, AcceptedRecords(raw_extract(spark, campus.LATER_EXTRACT))
    )
    for _ in range(2):
        JOBS["ledger"](feed).awaitTermination()
        assert values(store.current().read(payments.LEDGER), "payment_id") == [25, 27]


@pytest.mark.parametrize(
    ("job", "history", "arrival"),
    [
        ("fact", "enrolments", "payments"),
        ("headcount", "enrolments", "enrolments"),
        ("students", "students", "students"),
        ("top-courses", "enrolments", "payments"),
    ],
)
def test_single_row_batch_avoids_full_history_scan(
    spark, store, landing, job, history, arrival
):
    def make_row(table_name, row_id):
        ids = (row_id,) if table_name == "students" else (row_id, row_id)
        return (*ids, *campus.FIRST_EXTRACT[table_name][0][len(ids) :])

    def run_job():
        JOBS[job](Feed(str(landing), store, warehouse)).awaitTermination()

    history_size = 60_000
    warehouse = TableStore.temporary(spark)
    shuffled_rows = (
        make_row(history, i * 7_919 % history_size) for i in range(history_size)
    )
    write_rows(landing / history / "history.parquet", history, shuffled_rows)
    if job == "top-courses":
        draft = warehouse.draft()
        draft.append(ENROLMENTS, spark.read.parquet(str(landing / history)))
        draft.publish()
    run_job()
    write_rows(landing / arrival / "one.parquet", arrival, [make_row(arrival, 31_000)])
    assert 0 < rows_scanned(spark, landing.parent / "log", run_job) < history_size / 10


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_applied_exactly_once(send, monkeypatch, published):
    original_publish = Draft.publish

    def failing_publish(draft, **metadata):
        if published:
            original_publish(draft, **metadata)
        raise OSError("a failure made up for the test")

    charge = campus.PAYMENTS[0]
    refund = (30, 7, 50, "2022-03-01", "-50", "CARD")
    send("daily-receipts", payments=[charge])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        send("daily-receipts", payments=[charge, refund])
    snapshot = send("daily-receipts", payments=[refund])
    expected_row = (date(2022, 3, 1), "CARD", 2, 250, -50, 200)
    assert collect_rows(snapshot.read(payments.DAILY_RECEIPTS)) == [expected_row]


def test_job_with_trigger_interval_keeps_processing_new_files(store, landing):
    query = JOBS["daily-receipts"](Feed(str(landing), store, every="200 milliseconds"))
    try:
        for file_number, payment in enumerate(campus.PAYMENTS[:2], start=1):
            write_rows(landing / "unfinished", "payments", [payment])
            (landing / "unfinished").rename(
                landing / "payments" / f"{file_number}.parquet"
            )
            # The first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert store.current().read(payments.DAILY_RECEIPTS).count() == file_number
    finally:
        query.stop()


def test_refund_moves_unpaid_course_up_in_ranking(send):
    def get_top_courses(snapshot):
        ranking_df = snapshot.read(payments.TOP_COURSES_PER_SEMESTER).filter(
            "semester = '2022S1'"
        )
        return to_multiset(ranking_df.drop("semester"))

    after_payment = send("top-courses", payments=campus.PAYMENTS[:1])
    assert get_top_courses(after_payment) == to_multiset(
        [("GLZ1", 250, 1), ("LOOM1", 0, 2)]
    )
    after_refund = send(
        "top-courses", payments=[(30, 7, 50, "2022-05-01", "-300", None)]
    )
    assert get_top_courses(after_refund) == to_multiset(
        [("LOOM1", 0, 1), ("GLZ1", -50, 2)]
    )


def test_headcount_applies_corrections_and_ignores_stale_updates(send):
    def update_headcount(generation, status):
        snapshot = send(
            "headcount", generation, enrolments=[(*campus.ENROLMENTS[0][:-1], status)]
        )
        return collect_rows(snapshot.read(enrolments.HEADCOUNT))

    assert update_headcount(2, "ACTIVE") == [("2022S1", "ACTIVE", 1)]
    assert update_headcount(10, "FAILED") == [("2022S1", "FAILED", 1)]
    assert update_headcount(9, "ABSENT") == [("2022S1", "FAILED", 1)]


def test_streamed_student_dimension_preserves_existing_keys_and_values(send):
    initial_df = send("students", students=campus.STUDENTS).read(
        star.STREAMED_DIM_STUDENT
    )
    updated_df = send("students", 1, students=campus.LATER_EXTRACT["students"]).read(
        star.STREAMED_DIM_STUDENT
    )
    assert to_multiset(updated_df) == to_multiset(initial_df) + to_multiset(
        [(4, 6, "Maja Quist", "F", "Denmark", 1)]
    )


@pytest.mark.parametrize("compact_after", [2, 100])
def test_unpaid_fact_row_is_replaced_when_payment_arrives(send, store, compact_after):
    store.compact_after = compact_after

    def run_fact_job(**rows_by_table):
        return to_multiset(
            star.read_streamed_fact(send("fact", **rows_by_table)),
            "enrolment_id",
            "payment_id",
        )

    assert run_fact_job(payments=campus.PAYMENTS[:1]) == to_multiset([])
    assert run_fact_job(enrolments=campus.ENROLMENTS[:2]) == to_multiset(
        [(1, 21), (2, None)]
    )
    assert run_fact_job(
        enrolments=campus.ENROLMENTS[:2], payments=campus.PAYMENTS
    ) == to_multiset([(1, 21), (1, 22), (2, 24)])


def test_csv_stream_ingests_each_file_once(send, landing):
    # The malformed line is synthetic test data.
    (landing / "enrolments" / "a.csv").write_text(
        'enrolment_id,status\n1,ACTIVE\n2,"broken\n'
    )
    send("csv-enrolments")
    (landing / "enrolments" / "b.csv").write_text(
        "status,enrolment_id\nNULL,3\nNULL,3\n"
    )
    snapshot = send("csv-enrolments")
    assert to_multiset(
        snapshot.read(ingested(ENROLMENTS)), "file_name", "enrolment_id", "status"
    ) == to_multiset(
        [("enrolments/a.csv", 1, "ACTIVE"), *[("enrolments/b.csv", 3, None)] * 2]
    )
    assert collect_rows(snapshot.read(malformed_of(ENROLMENTS))) == [
        ("enrolments/a.csv", '2,"broken')
    ]
    assert send("csv-enrolments").version == snapshot.version


def test_csv_stream_reads_subdirectories_and_reports_skipped_files(send, landing):
    file_contents = {
        "enrolments/2024-06/a.csv": "enrolment_id,student_id\n1,10\n",
        "enrolments/campus=south/a.csv": "student_id,enrolment_id\n20,2\n",
        "enrolments/_late.csv": "enrolment_id\n3\n",
        "enrolments/nothing.csv": "",
    }
    write_files(landing, file_contents)
    snapshot = send("csv-enrolments")
    file_names = list(file_contents)
    records = to_multiset(
        snapshot.read(ingested(ENROLMENTS)), "file_name", "enrolment_id", "student_id"
    )
    assert records == to_multiset([(file_names[0], 1, 10), (file_names[1], 2, 20)])
    skip_reasons = dict(
        collect_rows(snapshot.read(SKIPPED_FILES), "file_name", "reason")
    )
    assert skip_reasons == {file_names[2]: "hidden_file", file_names[3]: "empty_file"}
