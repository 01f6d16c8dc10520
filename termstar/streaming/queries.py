"""Queries that replay a folder's tables through a streaming job and return its final output table.

The input is split into several deliveries, and the job is stopped and resumed between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termstar.plans.ingest import ingested
from termstar.quality.acceptance import read_accepted
from termstar.session import run_concurrently
from termstar.sources.csv_delivery import read_line_archive
from termstar.sources.extracts import (
    LATER_SUFFIX,
    Records,
    read_extract,
    read_later_extract,
)
from termstar.sources.scratch import Scratch
from termstar.sources.store import TableStore
from termstar.streaming import enrolments, payments, star
from termstar.streaming.arrivals import watch_extracts, watch_table
from termstar.streaming.replay import (
    LandingZone,
    replay,
    stage_csv_files,
    stage_rows,
    watch_staged_csv_files,
)
from termstar.tables import (
    CHILD_TABLES,
    DIM_STUDENT,
    ENROLMENTS,
    PAYMENTS,
    STUDENTS,
    Table,
)


def stream_csv_enrolments_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each archived enrolment CSV file exactly once and return the typed records."""
    store = TableStore.temporary(spark)
    with Scratch(spark) as scratch:
        landing_zone = LandingZone(scratch, ENROLMENTS)
        stage_csv_files(landing_zone, read_line_archive(spark, folder).enrolments)
        lines = watch_staged_csv_files(spark, landing_zone)
        replay(
            lambda: enrolments.start_csv_ingest(lines, ENROLMENTS, store),
            [landing_zone],
        )
    return store.current().read(ingested(ENROLMENTS))


def stream_payments_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger of valid, deduplicated payments."""
    store = TableStore.temporary(spark)
    with Scratch(spark) as scratch:
        lookups = _static_records(scratch, folder)
        landing_zone, stream = _stream_table(scratch, folder, PAYMENTS)
        replay(lambda: payments.start_ledger(stream, lookups, store), [landing_zone])
    return store.current().read(payments.LEDGER)


def stream_daily_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily payment and refund totals per payment method, including late-arriving rows."""
    store = TableStore.temporary(spark)
    with Scratch(spark) as scratch:
        landing_zone, stream = _stream_table(scratch, folder, PAYMENTS)
        replay(lambda: payments.start_daily_receipts(stream, store), [landing_zone])
    return store.current().read(payments.DAILY_RECEIPTS)


def stream_top_courses_per_semester(spark: SparkSession, folder: str) -> DataFrame:
    """Return each semester's top five courses by revenue after processing all payments."""
    store = TableStore.temporary(spark)
    with Scratch(spark) as scratch:
        lookups = _static_records(scratch, folder)
        landing_zone, stream = _stream_table(scratch, folder, PAYMENTS)
        replay(
            lambda: payments.start_top_courses(stream, lookups, store), [landing_zone]
        )
    return store.current().read(payments.TOP_COURSES_PER_SEMESTER)


def stream_dim_student_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the student dimension after streaming the initial extract and then the later one."""
    store = TableStore.temporary(spark)
    with Scratch(spark) as scratch:
        landing_zones, stream = _stream_both_extracts(
            scratch, folder, STUDENTS, together=STUDENTS.key
        )
        for landing_zone in landing_zones:
            replay(lambda: star.start_student_dimension(stream, store), [landing_zone])
    source_table_expr = (
        f"'{STUDENTS.name}' || if(generation = 0, '', '{LATER_SUFFIX}') AS source_table"
    )
    dimension = store.current().read(star.STREAMED_DIM_STUDENT)
    return dimension.selectExpr(*DIM_STUDENT.columns, source_table_expr)


def stream_semester_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Return enrolment counts per semester and status, with the two extracts interleaved."""
    store = TableStore.temporary(spark)
    with Scratch(spark) as scratch:
        landing_zones, stream = _stream_both_extracts(scratch, folder, ENROLMENTS)
        replay(lambda: enrolments.start_headcount(stream, store), landing_zones)
    return store.current().read(enrolments.HEADCOUNT)


def stream_fact_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows built from independent enrolment and payment streams."""
    store = TableStore.temporary(spark)
    with Scratch(spark) as scratch:
        staged = run_concurrently(
            spark, lambda table: _stream_table(scratch, folder, table), CHILD_TABLES
        )
        landing_zones, streams = zip(*staged.values())
        replay(lambda: star.start_fact(*streams, store), landing_zones)
    return star.read_streamed_fact(store.current())


def _stream_table(
    scratch: Scratch, folder: str, table: Table
) -> tuple[LandingZone, DataFrame]:
    landing_zone = LandingZone(scratch, table)
    stage_rows(landing_zone, read_extract(scratch.spark, folder)[table])
    return landing_zone, watch_table(scratch.spark, table, landing_zone.folder)


def _stream_both_extracts(
    scratch: Scratch, folder: str, table: Table, together: str | None = None
) -> tuple[list[LandingZone], DataFrame]:
    extracts = [
        read_extract(scratch.spark, folder),
        read_later_extract(scratch.spark, folder),
    ]
    df_by_zone = {
        LandingZone(scratch, table, generation): extract[table]
        for generation, extract in enumerate(extracts)
    }
    landing_zones = list(df_by_zone)
    run_concurrently(
        scratch.spark,
        lambda zone: stage_rows(zone, df_by_zone[zone], together),
        landing_zones,
    )
    return landing_zones, watch_extracts(scratch.spark, table, landing_zones[0].folder)


def _static_records(scratch: Scratch, folder: str) -> Records:
    """Return the accepted tables, materialised to avoid revalidating them in every micro-batch."""
    records = read_accepted(scratch.spark, folder)
    return Records(
        lambda table: scratch.keep(
            records[table].sortWithinPartitions(table.order or table.key)
        )
    )
