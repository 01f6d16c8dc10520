"""Streaming jobs that incrementally update the student dimension and the fact rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from termstar import matching
from termstar.operators.dedupe import keep_first_per_key
from termstar.operators.frames import union_labelled
from termstar.operators.joins import lookup_join, filter_by_key_ranges, semi_join
from termstar.plans.dimensions import insert_new_members, with_full_name
from termstar.quality.acceptance import get_valid_rows
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.sources.store import Draft, Snapshot, TableStore
from termstar.streaming.sink import start_idempotent_sink
from termstar.tables import (
    ACCOUNT_KEY,
    AMOUNT_TYPE,
    DIM_STUDENT,
    ENROLMENTS,
    PAYMENTS,
    STUDENTS,
    Table,
    plain_fields,
)

STREAMED_DIM_STUDENT = replace(
    DIM_STUDENT,
    name="streamed_dim_student",
    fields=DIM_STUDENT.fields + plain_fields(generation="int"),
)

_PAIR_FIELDS = plain_fields(
    enrolment_id="bigint",
    payment_id="bigint",
    student_id="bigint",
    course_id="bigint",
    enrolment_date="date",
    semester="string",
    enrolment_status="string",
    payment_amount=AMOUNT_TYPE,
)

# Enrolment-payment pairs never change, so paid rows are append-only. Unpaid rows are stored as a
# changelog: ``change`` is 1 when a row is inserted and -1 when a matching payment retracts it.
PAID_ROWS = Table("paid_fact_rows", _PAIR_FIELDS)
UNPAID_CHANGES = Table("unpaid_fact_changes", _PAIR_FIELDS + plain_fields(change="int"))

# All distinct enrolments and payments seen so far. Columns of the other event type are null.
ACCOUNT_EVENTS = Table(
    "account_events",
    tuple(dict.fromkeys(ENROLMENTS.fields + PAYMENTS.fields)),
    order=STUDENTS.key,
)


def start_student_dimension(
    students: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Insert new students with increasing surrogate keys. Existing rows are never updated.

    ``students`` contains raw rows with a ``generation`` column. If a micro-batch has the same
    student from several extracts, the oldest is used, as if it had arrived in its own batch.
    """

    def insert_new_students(
        draft: Draft, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        order_by = ["generation", *STUDENTS.attributes]
        members = with_full_name(
            keep_first_per_key(scratch.keep(batch_df), [STUDENTS.key], order_by)
        )
        insert_new_members(
            draft, STREAMED_DIM_STUDENT, members.select(STREAMED_DIM_STUDENT.attributes)
        )

    valid_df = get_valid_rows(students, STUDENTS, "generation")
    return start_idempotent_sink(valid_df, store, insert_new_students, trigger_interval)


def start_fact(
    enrolments: DataFrame,
    payments: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Build fact rows from raw enrolment and payment streams, regardless of arrival order.

    A stream-stream join can't emit unpaid rows without a watermark, nor retract them later.
    Instead, each micro-batch reprocesses the stored events of only the affected accounts. Valid
    rows are deduplicated, and foreign keys are not checked.
    """

    def update_fact(draft: Draft, batch_df: DataFrame, scratch: Scratch) -> None:
        incoming_df = scratch.keep(batch_df)
        stored_df = filter_by_key_ranges(
            draft.read(ACCOUNT_EVENTS), incoming_df, STUDENTS.key
        )
        events = scratch.keep(_account_histories(incoming_df, stored_df))
        draft.append(ACCOUNT_EVENTS, events.filter("is_new"))
        if len(draft.folders(UNPAID_CHANGES)) + 1 >= store.compact_after:
            draft.replace(UNPAID_CHANGES, _read_unpaid_rows(draft))
        changes = union_labelled(
            "change",
            {1: _build_new_fact_rows(events), -1: _find_retracted_unpaid_rows(events)},
        )
        draft.append_split(
            PAID_ROWS, UNPAID_CHANGES, changes, "payment_id IS NULL", arranged=True
        )

    valid_df = get_valid_rows(enrolments, ENROLMENTS).unionByName(
        get_valid_rows(payments, PAYMENTS), allowMissingColumns=True
    )
    return start_idempotent_sink(valid_df, store, update_fact, trigger_interval)


def read_streamed_fact(snapshot: Snapshot) -> DataFrame:
    """Return all fact rows as of the last committed micro-batch."""
    return snapshot.read(PAID_ROWS).union(_read_unpaid_rows(snapshot).drop("change"))


def _read_unpaid_rows(snapshot: Snapshot) -> DataFrame:
    changes = snapshot.read(UNPAID_CHANGES).groupBy(PAID_ROWS.columns)
    return changes.agg(F.sum("change").alias("change")).filter("change > 0")


def _account_histories(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct events of the batch's accounts, flagging unseen ones with ``is_new``."""
    events_by_origin = {
        "stored": semi_join(stored_df, incoming_df, ACCOUNT_KEY),
        "arrived": incoming_df,
    }
    return (
        union_labelled("origin", events_by_origin)
        .groupBy(ACCOUNT_EVENTS.columns)
        .agg(expr("every(origin = 'arrived') AS is_new"))
    )


def _build_new_fact_rows(events: DataFrame) -> DataFrame:
    """Build fact rows for pairs with a new enrolment or payment, and for new unpaid enrolments.

    New enrolments join to all payments, while existing enrolments join only to new payments, so no
    pair is emitted twice.
    """
    enrolments = events.filter("enrolment_id IS NOT NULL").select(
        *ENROLMENTS.columns, "is_new"
    )
    payments = events.filter("payment_id IS NOT NULL").withColumn(
        "is_new", expr("explode(if(is_new, array(true, false), array(true)))")
    )
    records = Records.of(enrolments=enrolments, payments=payments)
    fact_df = matching.fact_rows(records, keys=[*ACCOUNT_KEY, "is_new"])
    return fact_df.filter("is_new OR payment_id IS NOT NULL").select(PAID_ROWS.columns)


def _find_retracted_unpaid_rows(events: DataFrame) -> DataFrame:
    """Return the unpaid rows of existing enrolments whose first matching payment is new."""
    latest_payment_dates = (
        events.filter("payment_id IS NOT NULL")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            expr("max(payment_date) FILTER (WHERE NOT is_new) AS paid_before"),
            expr("max(payment_date) FILTER (WHERE is_new) AS paid_now"),
        )
        .filter("paid_now IS NOT NULL")
    )
    return (
        lookup_join(
            events.filter("NOT is_new"), latest_payment_dates, ACCOUNT_KEY, "inner"
        )
        .filter(
            "enrolment_date <= paid_now AND (enrolment_date <= paid_before) IS NOT TRUE"
        )
        .selectExpr("*", "status AS enrolment_status", "0 AS payment_amount")
        .select(PAID_ROWS.columns)
    )
