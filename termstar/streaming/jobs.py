"""Registry of streaming jobs, each reading from a landing folder with one subfolder per table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termstar.sources.extracts import Records
from termstar.sources.store import TableStore
from termstar.streaming import enrolments, payments, star
from termstar.streaming.arrivals import watch_csv_files, watch_extracts, watch_table
from termstar.tables import ENROLMENTS, PAYMENTS, STUDENTS, Table


@dataclass(frozen=True)
class Feed:
    """Configuration for a streaming job: landing folder, output store and trigger interval.

    The job must be the only writer to ``store``. ``warehouse`` supplies lookup data to the jobs
    that need it, as either a stored warehouse or static validated records.
    """

    landing: str
    store: TableStore
    warehouse: TableStore | Records | None = None
    every: str | None = None
    batch_files: int | None = None

    @property
    def known(self) -> TableStore | Records:
        if self.warehouse is None:
            raise ValueError("this job needs a warehouse to look rows up in")
        return self.warehouse

    def rows(
        self, table: Table, read_stream: Callable[..., DataFrame] = watch_table
    ) -> DataFrame:
        return read_stream(
            self.store.spark, table, self.folder(table), self.batch_files
        )

    def folder(self, table: Table) -> str:
        return f"{self.landing}/{table.name}"


def _start_csv_enrolments(feed: Feed) -> StreamingQuery:
    lines = feed.rows(ENROLMENTS, watch_csv_files)
    folder = feed.folder(ENROLMENTS)
    return enrolments.start_csv_ingest(
        lines, ENROLMENTS, feed.store, feed.every, folder
    )


def _start_headcount(feed: Feed) -> StreamingQuery:
    return enrolments.start_headcount(
        feed.rows(ENROLMENTS, watch_extracts), feed.store, feed.every
    )


def _start_ledger(feed: Feed) -> StreamingQuery:
    return payments.start_ledger(
        feed.rows(PAYMENTS), feed.known, feed.store, feed.every
    )


def _start_daily_receipts(feed: Feed) -> StreamingQuery:
    return payments.start_daily_receipts(feed.rows(PAYMENTS), feed.store, feed.every)


def _start_top_courses(feed: Feed) -> StreamingQuery:
    return payments.start_top_courses(
        feed.rows(PAYMENTS), feed.known, feed.store, feed.every
    )


def _start_student_dimension(feed: Feed) -> StreamingQuery:
    return star.start_student_dimension(
        feed.rows(STUDENTS, watch_extracts), feed.store, feed.every
    )


def _start_fact(feed: Feed) -> StreamingQuery:
    return star.start_fact(
        feed.rows(ENROLMENTS), feed.rows(PAYMENTS), feed.store, feed.every
    )


JOBS: dict[str, Callable[[Feed], StreamingQuery]] = {
    "csv-enrolments": _start_csv_enrolments,
    "headcount": _start_headcount,
    "ledger": _start_ledger,
    "daily-receipts": _start_daily_receipts,
    "top-courses": _start_top_courses,
    "students": _start_student_dimension,
    "fact": _start_fact,
}
