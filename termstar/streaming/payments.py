"""Streaming jobs over raw payments: the ledger, daily receipts and top courses.

Payments are deduplicated on all cleaned columns, with no time limit. Rows that share an id but
differ elsewhere are all counted, because the stream can't retract a payment it has already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, rank, when
from pyspark.sql.streaming import StreamingQuery

from termstar import matching
from termstar.operators.joins import filter_by_key_ranges, semi_join
from termstar.plans.merging import add_to_totals
from termstar.plans.normalised import append_screened
from termstar.quality.acceptance import (
    quarantine_of,
    revalidate_quarantined,
    validate_foreign_keys,
    validate_values,
    get_valid_rows,
)
from termstar.reports.standard import TOP_COURSES
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.sources.store import Draft, TableStore
from termstar.streaming.arrivals import deduplicate_stream
from termstar.streaming.sink import start_idempotent_sink
from termstar.tables import (
    ACCOUNT_KEY,
    PAYMENTS,
    STUDENTS,
    TOTAL_TYPE,
    Table,
    plain_fields,
)

# Metadata key for the warehouse version that quarantined payments were last validated against.
CHECKED_VERSION = "warehouse_version"

LEDGER = Table("payment_ledger", PAYMENTS.fields, parents=PAYMENTS.parents)

DAILY_RECEIPTS = Table(
    "daily_receipts",
    plain_fields(
        payment_date="date",
        payment_method="string",
        payment_count="bigint",
        received=TOTAL_TYPE,
        refunded=TOTAL_TYPE,
        net_amount=TOTAL_TYPE,
    ),
)

COURSE_REVENUE = Table(
    "course_revenue",
    plain_fields(semester="string", course_id="bigint", total_revenue=TOTAL_TYPE),
)

TOP_COURSES_PER_SEMESTER = Table(
    "top_courses_per_semester",
    plain_fields(
        semester="string",
        course_code="string",
        total_revenue=TOTAL_TYPE,
        revenue_rank="int",
    ),
)


def start_ledger(
    payments: DataFrame,
    warehouse: TableStore | Records,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate payments, append the valid ones to the ledger and quarantine the rest.

    A payment must reference a student and a course that exist in ``warehouse`` when its micro-batch
    runs. Payments that arrive before either one are quarantined, then revalidated at startup and in
    the first batch after each new warehouse version.
    """

    def append_to_ledger(draft: Draft, batch_df: DataFrame, scratch: Scratch) -> None:
        version, lookups = _read_current_warehouse(warehouse)
        if version != draft.notes.get(CHECKED_VERSION):
            _release_quarantined_payments(draft, lookups)
            draft.notes[CHECKED_VERSION] = version
        append_screened(
            draft,
            LEDGER,
            validate_foreign_keys(scratch.keep(batch_df), LEDGER, lookups),
        )

    if _release_quarantined_payments(
        initial_draft := store.draft(), _read_current_warehouse(warehouse)[1]
    ):
        initial_draft.publish()

    # Keep raw text only for invalid rows, so valid payments deduplicate regardless of formatting.
    raw_if_invalid = when(isnotnull("reason"), col("raw"))
    validated_df = validate_values(payments, PAYMENTS).withColumn("raw", raw_if_invalid)
    return start_idempotent_sink(
        deduplicate_stream(validated_df), store, append_to_ledger, trigger_interval
    )


def start_daily_receipts(
    payments: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain received and refunded totals per day and payment method."""

    def update_receipts(draft: Draft, batch_df: DataFrame, scratch: Scratch) -> None:
        receipts = batch_df.groupBy("payment_date", "payment_method").agg(
            expr("count(*) AS payment_count"),
            expr("sum(greatest(amount, 0)) AS received"),
            expr("sum(least(amount, 0)) AS refunded"),
            expr("sum(amount) AS net_amount"),
        )
        add_to_totals(
            draft, DAILY_RECEIPTS, ["payment_date", "payment_method"], receipts
        )

    return start_idempotent_sink(
        deduplicate_stream(get_valid_rows(payments, PAYMENTS)),
        store,
        update_receipts,
        trigger_interval,
    )


def start_top_courses(
    payments: DataFrame,
    warehouse: TableStore | Records,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top courses by revenue for each semester.

    Enrolments and courses are read from ``warehouse`` as of startup. Totals are stored for all
    courses, since a refund can move any other course into the top ranks.
    """
    group_keys, (_, lookups) = ["semester", "course_id"], _read_current_warehouse(
        warehouse
    )

    def merge_revenue(draft: Draft, revenue: DataFrame) -> None:
        add_to_totals(draft, COURSE_REVENUE, group_keys, revenue)
        draft.replace(
            TOP_COURSES_PER_SEMESTER,
            _rank_top_courses(draft.read(COURSE_REVENUE), lookups.courses),
        )

    def update_top_courses(draft: Draft, batch_df: DataFrame, scratch: Scratch) -> None:
        new_payments = scratch.keep(
            batch_df.select(*ACCOUNT_KEY, "payment_date", "amount")
        )
        candidate_enrolments = filter_by_key_ranges(
            lookups.enrolments, new_payments, STUDENTS.key
        )
        candidate_records = Records.of(
            enrolments=candidate_enrolments, payments=new_payments
        )
        matched_enrolments = semi_join(candidate_enrolments, new_payments, ACCOUNT_KEY)
        totals = matching.enrolment_totals(
            Records.of(
                candidate_records, enrolments=matched_enrolments, payments=new_payments
            )
        )
        merge_revenue(
            draft, totals.selectExpr(*group_keys, "payment_amount AS total_revenue")
        )

    initial_draft = store.draft()
    if not initial_draft.holds(COURSE_REVENUE):
        merge_revenue(
            initial_draft,
            lookups.enrolments.selectExpr(*group_keys, "0 AS total_revenue"),
        )
        initial_draft.publish()
    return start_idempotent_sink(
        deduplicate_stream(get_valid_rows(payments, PAYMENTS)),
        store,
        update_top_courses,
        trigger_interval,
    )


def _read_current_warehouse(
    warehouse: TableStore | Records,
) -> tuple[int | None, Records]:
    """Return the current warehouse version and records. Static records have version ``None``."""
    if isinstance(warehouse, Records):
        return None, warehouse
    snapshot = warehouse.current()
    return snapshot.version, snapshot.records()


def _release_quarantined_payments(draft: Draft, lookups: Records) -> bool:
    """Move quarantined payments whose student and course now exist to the ledger.

    Return whether any payments were moved.
    """
    quarantine = quarantine_of(LEDGER)
    if not draft.folders(quarantine):
        return False
    revalidated_df = revalidate_quarantined(draft.read(quarantine), LEDGER, lookups)
    if revalidated_df.filter("reason IS NULL").isEmpty():
        return False
    draft.clear(quarantine)
    append_screened(draft, LEDGER, revalidated_df)
    return True


def _rank_top_courses(revenue: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each semester's top courses with their revenue rank.

    Ranking after the filter is safe, because any course that outranks a retained one is retained.
    """
    semester_window = Window.partitionBy("semester")
    row_number = F.row_number().over(
        semester_window.orderBy(desc("total_revenue"), "course_code")
    )
    return (
        revenue.join(courses, "course_id")
        .withColumn("place", row_number)
        .filter(f"place <= {TOP_COURSES}")
        .withColumn(
            "revenue_rank", rank().over(semester_window.orderBy(desc("total_revenue")))
        )
    )
