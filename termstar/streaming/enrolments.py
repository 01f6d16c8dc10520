"""Streaming enrolment jobs: CSV ingestion and live headcounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termstar.operators.changes import join_old_and_new, find_existing_rows
from termstar.operators.dedupe import keep_first_per_key
from termstar.operators.joins import filter_by_key_ranges
from termstar.plans.ingest import append_records
from termstar.plans.merging import add_to_totals
from termstar.quality.acceptance import get_valid_rows
from termstar.sources.csv_delivery import add_line_numbers
from termstar.sources.csv_layout import SKIPPED_FILES, find_table_files, skipped_files
from termstar.sources.scratch import Scratch
from termstar.sources.store import Draft, TableStore
from termstar.streaming.sink import start_idempotent_sink
from termstar.tables import ENROLMENTS, Field, Table, plain_fields

HEADCOUNT = Table(
    "semester_headcount",
    plain_fields(semester="string", status="string", enrolments="bigint"),
)

# History of every version that has been current. For each id, the current version is the one that
# sorts first in this column order.
ENROLMENT_VERSIONS = Table(
    "enrolment_versions",
    (ENROLMENTS.fields[0], Field("precedence", "int"), *ENROLMENTS.fields[1:]),
    order=ENROLMENTS.key,
)


def start_csv_ingest(
    lines: DataFrame,
    table: Table,
    store: TableStore,
    trigger_interval: str | None = None,
    landing_folder: str | None = None,
) -> StreamingQuery:
    """Append records from incoming CSV files to a typed table and quarantine malformed lines.

    ``lines`` is a stream of lines with their source locations. Files are never split across
    micro-batches, so a batch always includes its files' headers. Files in ``landing_folder`` that
    yield no lines are recorded in the ``skipped_files`` table at startup and on every batch.
    """

    def refresh_skipped_files(draft: Draft) -> bool:
        if landing_folder is None:
            return False
        skipped_df = skipped_files(
            store.spark, find_table_files(store.spark, landing_folder, table)
        )
        stored_df = draft.read(SKIPPED_FILES)
        has_changed = (
            not skipped_df.subtract(stored_df)
            .union(stored_df.subtract(skipped_df))
            .isEmpty()
        )
        if has_changed:
            draft.replace(SKIPPED_FILES, skipped_df)
        return has_changed

    def ingest_batch(draft: Draft, batch_df: DataFrame, scratch: Scratch) -> None:
        append_records(draft, table, scratch.keep(add_line_numbers(batch_df)))
        refresh_skipped_files(draft)

    if refresh_skipped_files(initial_draft := store.draft()):
        initial_draft.publish()
    return start_idempotent_sink(lines, store, ingest_batch, trigger_interval)


def start_headcount(
    enrolments: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain enrolment counts per semester and status, using each enrolment's current version.

    The current version is the valid row with the highest ``generation``, with ties going to the row
    that sorts first. Each micro-batch adjusts counts only for ids whose current version changes.
    """

    def update_headcount(draft: Draft, batch_df: DataFrame, scratch: Scratch) -> None:
        changes = scratch.keep(
            _find_superseding_rows(
                scratch.keep(batch_df), draft.read(ENROLMENT_VERSIONS)
            )
        )
        draft.append(ENROLMENT_VERSIONS, changes.select("new.*"))
        increments = changes.selectExpr("new.semester", "new.status", "1 AS enrolments")
        decrements = changes.filter("old IS NOT NULL").selectExpr(
            "old.semester", "old.status", "-1"
        )
        add_to_totals(
            draft,
            HEADCOUNT,
            ["semester", "status"],
            increments.union(decrements),
            "enrolments > 0",
        )

    versions = get_valid_rows(enrolments, ENROLMENTS, "generation").selectExpr(
        ENROLMENTS.key, "-generation AS precedence", *ENROLMENTS.attributes
    )
    return start_idempotent_sink(versions, store, update_headcount, trigger_interval)


def _find_superseding_rows(batch_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ``new`` and ``old`` (if any) version of each id whose current version changes."""
    key = ENROLMENT_VERSIONS.key
    order_by = ENROLMENT_VERSIONS.attributes
    existing_df = find_existing_rows(
        batch_df.select(key).distinct(),
        filter_by_key_ranges(versions, batch_df, key),
        key,
    )
    current_df, candidate_df = (
        keep_first_per_key(df, [key], order_by) for df in (existing_df, batch_df)
    )
    return join_old_and_new(current_df, candidate_df, key, "right").filter(
        "old IS NULL OR new < old"
    )
