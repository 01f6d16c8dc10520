"""Load, inspect and report on a student-records warehouse."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from termstar.plans import erasure, normalised, refresh, warehouse
from termstar.queries import QUERIES
from termstar.reports import standard
from termstar.session import build_session
from termstar.sources.csv_layout import SKIPPED_FILES
from termstar.sources.extracts import Records, read_extract
from termstar.sources.store import Snapshot, TableStore
from termstar.streaming.jobs import JOBS, Feed
from termstar.tables import FACT_ENROLMENTS, STUDENTS
from termstar.views import create_temporary_views, create_views

# Errors that the user can fix, so they are reported without a traceback.
_EXPECTED_FAILURES = (AnalysisException, OSError, ValueError, warehouse.RunStopped)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.run(build_session(), arguments)
    except _EXPECTED_FAILURES as error:
        print(f"termstar {arguments.command}: {error}", file=sys.stderr)
        return 1
    return 0


def load(spark: SparkSession, arguments: Namespace) -> None:
    """Validate an extract, overwrite the normalised tables and refresh the star schema."""
    options = _load_options(arguments)
    if arguments.format == "csv":
        folders = (arguments.input, arguments.warehouse)
        _print_status(warehouse.load_warehouse_from_csv(spark, *folders, **options))
    else:
        store = TableStore(spark, arguments.warehouse)
        _print_status(
            warehouse.load_warehouse(
                store, _read_input_extract(spark, arguments), **options
            )
        )


def merge(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert a later extract by id, keeping older history, and rebuild the affected fact rows."""
    store = _open_loaded_store(spark, arguments.warehouse)
    extract = _read_input_extract(spark, arguments)
    options = _load_options(arguments)
    _print_status(refresh.merge_extract(store, extract, **options))


def replay(spark: SparkSession, arguments: Namespace) -> None:
    """Reprocess quarantined rows whose missing student or course arrives in a later extract."""
    store = _open_loaded_store(spark, arguments.warehouse)
    extract = _read_input_extract(spark, arguments)
    options = _load_options(arguments)
    _print_status(refresh.replay_extract(store, extract, **options))


def erase(spark: SparkSession, arguments: Namespace) -> None:
    """Erase students from every table, expire earlier versions, and list the folders to delete."""
    store = _open_loaded_store(spark, arguments.warehouse)
    result = erasure.erase_students(store, spark.read.parquet(arguments.students))
    result.summary.orderBy("table_name").show(100, truncate=False)
    print("To complete the erasure, delete these folders:", *result.leftovers, sep="\n")


def restore(spark: SparkSession, arguments: Namespace) -> None:
    """Publish an earlier version of the warehouse again."""
    _print_status(
        _open_loaded_store(spark, arguments.warehouse).restore(arguments.version)
    )


def status(spark: SparkSession, arguments: Namespace) -> None:
    """Show table sizes and a quarantine summary for the current version."""
    _print_status(_open_loaded_store(spark, arguments.warehouse).current())


def unused(spark: SparkSession, arguments: Namespace) -> None:
    """List the folders that the latest versions don't reference. Nothing is deleted."""
    for folder in _open_loaded_store(spark, arguments.warehouse).unused_folders(
        arguments.keep
    ):
        print(folder)


def reports(spark: SparkSession, arguments: Namespace) -> None:
    """Write the six standard reports from the stored star schema, and show them."""
    store = _open_loaded_store(spark, arguments.warehouse)
    snapshot = standard.refresh_reports(store, TableStore(spark, arguments.reports))
    for report in standard.REPORT_SUITE:
        print(f"{report.name}: {', '.join(snapshot.paths(report))}")
        snapshot.read(report).show(arguments.rows, truncate=False)


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run Spark SQL on the stored tables, by unqualified name or as oltp.<table> and dw.<table>."""
    snapshot = _open_loaded_store(spark, arguments.warehouse).current()
    create_temporary_views(snapshot)
    if snapshot.holds(FACT_ENROLMENTS):
        create_views(snapshot)
    _output_result(spark.sql(arguments.statement), arguments)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a built-in check, report, audit or model directly on a folder of Parquet extracts."""
    _output_result(QUERIES[arguments.name](spark, arguments.input), arguments)


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Update tables incrementally from the files that arrive in a landing folder."""
    lookup_store = (
        _open_loaded_store(spark, arguments.warehouse) if arguments.warehouse else None
    )
    store = TableStore(spark, arguments.store)
    feed = Feed(
        arguments.landing, store, lookup_store, arguments.every, arguments.batch_files
    )
    JOBS[arguments.job](feed).awaitTermination()
    _print_status(store.current())


def _open_loaded_store(spark: SparkSession, folder: str) -> TableStore:
    store = TableStore(spark, folder)
    if store.current().version == 0:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return store


def _read_input_extract(spark: SparkSession, arguments: Namespace) -> Records | str:
    if arguments.format == "csv":
        return arguments.input
    return read_extract(spark, arguments.input, arguments.suffix)


def _load_options(arguments: Namespace) -> dict[str, Any]:
    date_formats = defaultdict(list)
    for format_spec in arguments.date_format:
        column, _, name = format_spec.partition("=")
        date_formats[column].append(name)
    passthrough_keys = (
        "strict",
        "max_rejected_share",
        "multiline",
        "run_id",
        "stop_after",
    )
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in passthrough_keys
    }
    return {**options, "date_formats": date_formats}


def _print_status(snapshot: Snapshot) -> None:
    print(snapshot.store.root)
    if tables := snapshot.tables:
        totals_df = warehouse.table_totals(
            "version", {snapshot.version: snapshot}, tables
        )
        totals_df.orderBy("table_name").show(len(tables), truncate=False)
    if snapshot.holds(STUDENTS):
        outcomes_df = normalised.summarise_load_outcomes(snapshot).orderBy(
            "table_name", "outcome"
        )
        outcomes_df.show(100, truncate=False)
    for issues_df in (
        snapshot.read(SKIPPED_FILES),
        refresh.find_duplicate_course_codes(snapshot),
    ):
        if not issues_df.isEmpty():
            issues_df.orderBy(issues_df.columns).show(100, truncate=False)


def _output_result(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=False)


_ARGUMENTS = {
    "input": {
        "help": "the folder that holds the extract, or a glob of CSV deliveries or files"
    },
    "students": {"help": "a Parquet table with the column student_id"},
    "warehouse": {"help": "the warehouse's folder"},
    "reports": {"help": "the folder to keep the reports in"},
    "version": {"type": int, "help": "the number of the version to go back to"},
    "statement": {"help": "for example: SELECT count(*) FROM dw.fact_enrolments"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "job": {"choices": JOBS},
    "landing": {"help": "the folder with a subfolder of arriving files for each table"},
    "store": {"help": "the folder for this job's tables and checkpoint"},
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "default: %(default)s",
    },
    "--suffix": {
        "default": "",
        "help": "what follows each table's name in a Parquet extract",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on any bad row instead of quarantining it",
    },
    "--max-rejected-share": {
        "type": float,
        "default": 1.0,
        "help": "fail if more than this share of a table is bad, for example 0.05",
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "metavar": "COLUMN=FORMAT",
        "help": "also read dates like payment_date=DD/MM/YYYY; may be repeated",
    },
    "--multiline": {
        "action": "store_true",
        "help": "let quoted CSV fields hold line breaks",
    },
    "--run-id": {
        "help": "a restart under the same id goes on after the last finished step"
    },
    "--stop-after": {
        "metavar": "STEP",
        "help": "parse, normalised, dimensions, fact or check",
    },
    "--keep": {
        "type": int,
        "default": 2,
        "help": "versions still needed (default: %(default)s)",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to print (default: %(default)s)",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing"
    },
    "--warehouse": {
        "help": "the warehouse in which ledger and top-courses look rows up"
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute', instead of once"
    },
    "--batch-files": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
}

_LOAD_OPTIONS = ("--strict", "--max-rejected-share", "--date-format", "--multiline")
_EXTRACT_ARGUMENTS = ("input", "warehouse", "--format", "--suffix", *_LOAD_OPTIONS)

_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    load: (*_EXTRACT_ARGUMENTS, "--run-id", "--stop-after"),
    merge: _EXTRACT_ARGUMENTS,
    replay: _EXTRACT_ARGUMENTS,
    erase: ("students", "warehouse"),
    restore: ("warehouse", "version"),
    status: ("warehouse",),
    unused: ("warehouse", "--keep"),
    reports: ("warehouse", "reports", "--rows"),
    sql: ("warehouse", "statement", "--rows", "--output"),
    query: ("name", "input", "--rows", "--output"),
    stream: ("job", "landing", "store", "--warehouse", "--every", "--batch-files"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for run, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser
