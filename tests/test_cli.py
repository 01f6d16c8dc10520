"""End-to-end CLI tests covering operator workflows across several semesters."""

from __future__ import annotations

import shutil

import pytest

from termstar.cli import main
from termstar.sources.store import TableStore
from termstar.tables import FACT_ENROLMENTS
from tests import campus
from tests.support import values, write_csv_delivery, write_extracts, write_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("cli")
    delivery = write_csv_delivery(folder / "delivery", campus.FIRST_EXTRACT)
    assert main(["load", delivery, str(folder / "warehouse")]) == 0
    return folder / "warehouse"


@pytest.fixture
def warehouse(loaded, tmp_path):
    return str(shutil.copytree(loaded, tmp_path / "the warehouse"))


@pytest.fixture
def run(capsys):
    """Provide a CLI runner that returns stdout with spaces removed, or stderr on failure."""

    def run_command(*args, status=0):
        capsys.readouterr()
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out.replace(" ", "")

    return run_command


def test_status_and_sql(run, warehouse):
    assert "|1|fact_enrolments|6|890.50|" in run("status", warehouse)
    assert "|890.50|" in run(
        "sql", warehouse, "SELECT sum(payment_amount) FROM dw.fact_enrolments"
    )


def test_reports(run, warehouse, tmp_path):
    assert "|GLZ1|Glazes|400.00|1|" in run("reports", warehouse, tmp_path / "reports")


def test_restore_rolls_back_merge(spark, run, warehouse, tmp_path):
    # Existing students and courses need not be resent. The row with too many fields is synthetic.
    changes = {
        **campus.LATER_EXTRACT,
        "students": campus.LATER_EXTRACT["students"][:1],
        "courses": [range(7)],
    }
    merge_output = run(
        "merge", write_csv_delivery(tmp_path / "later", changes), warehouse
    )
    assert (
        "|2|courses_malformed|1|" in merge_output
        and "|2|fact_enrolments|8|1500.50|" in merge_output
    )
    assert "|3|fact_enrolments|6|890.50|" in run("restore", warehouse, 1)
    active_path = (
        TableStore(spark, warehouse)
        .current()
        .folders(FACT_ENROLMENTS)[0]
        .rpartition("/")[0]
    )
    unused_output = run("unused", warehouse, "--keep", 1)
    assert "fact_enrolments/" in unused_output and active_path not in unused_output


def test_rejected_load_reports_reason(run, warehouse, tmp_path):
    extracts = write_extracts(tmp_path / "in", {"students_next": campus.STUDENTS * 2})
    options = ("--format", "parquet", "--suffix", "_next", "--strict")
    assert "students: repeated_id (3)" in run(
        "load", extracts, warehouse, *options, status=1
    )


def test_multiline_merge_with_custom_date_format_then_erase(run, warehouse, tmp_path):
    changes = dict.fromkeys(campus.FIRST_EXTRACT, [])
    changes["payments"] = [(30, 8, 52, "01.09.2022", "5", "two\nlines")]
    options = ("--strict", "--multiline", "--date-format", "payment_date=DD.MM.YYYY")
    merge_output = run(
        "merge", write_csv_delivery(tmp_path / "later", changes), warehouse, *options
    )
    assert "|2|fact_enrolments|8|900.50|" in merge_output
    write_rows(tmp_path / "leavers.parquet", "students", campus.STUDENTS[1:2])
    erase_output = run("erase", tmp_path / "leavers.parquet", warehouse)
    assert (
        "|fact_enrolments|8|4|1|900.50|490.50|" in erase_output
        and "/fact_enrolments/" in erase_output
    )


def test_status_fails_for_nonexistent_warehouse(run, tmp_path):
    assert "nothing has been published" in run("status", tmp_path / "nowhere", status=1)


def test_query_writes_output_without_overwriting(spark, run, tmp_path):
    command = (
        "query",
        "unmatched_payments",
        write_extracts(tmp_path, campus.FIRST_EXTRACT),
        "--output",
    )
    run(*command, tmp_path / "result")
    assert values(spark.read.parquet(str(tmp_path / "result")), "payment_id") == [
        25,
        26,
    ]
    assert "already exists" in run(*command, tmp_path / "result", status=1)


def test_stream_processes_backlog_in_micro_batches(run, warehouse, tmp_path):
    for name, rows in {
        "monday": campus.PAYMENTS[:4],
        "tuesday": campus.PAYMENTS[3:],
    }.items():
        write_rows(
            tmp_path / "landing" / "payments" / f"{name}.parquet", "payments", rows
        )
    command = (
        "stream",
        "ledger",
        tmp_path / "landing",
        tmp_path / "ledger",
        "--batch-files",
        1,
    )
    assert "needs a warehouse" in run(*command, status=1)
    assert "|2|payment_ledger|6|1125.50|" in run(*command, "--warehouse", warehouse)
    assert "|35.00|" in run(
        "sql", tmp_path / "ledger", "SELECT min(amount) FROM payment_ledger"
    )
