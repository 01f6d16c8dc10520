"""Incrementally refresh a loaded warehouse from a later extract, preserving its history.

Cost scales with the size of the change: reads are pruned to the changed key ranges, new rows are
appended, and a year partition is rewritten only if a row is removed from it. If nothing changes,
no version is published.

Unlike a full load, these jobs never delete records. A retired course therefore remains even when a
new course reuses its code. ``find_duplicate_course_codes`` reports these cases.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when

from termstar.operators.changes import find_new_rows
from termstar.operators.frames import union_all, union_labelled
from termstar.operators.joins import build_key_range_predicate, lookup_join, semi_join
from termstar.operators.key_filter import key_filter, split_by_filter
from termstar.plans.dimensions import extend_dimensions, assign_surrogate_keys
from termstar.plans.facts import keyed_fact_rows
from termstar.plans.ingest import malformed_of, stage_delivery, read_staged_delivery
from termstar.plans.merging import exchange_rows, upsert
from termstar.plans.normalised import LoadOptions, enforce_reject_threshold
from termstar.quality.acceptance import (
    quarantine_of,
    revalidate_quarantined,
    validate_foreign_keys,
    missing_parent_predicate,
    with_raw_text,
)
from termstar.quality.integrity import require_sound_rows
from termstar.session import run_concurrently
from termstar.sources.csv_layout import SKIPPED_FILES
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.sources.store import Draft, Snapshot, TableStore
from termstar.tables import (
    ACCOUNT_KEY,
    CHILD_TABLES,
    COURSES,
    FACT_ENROLMENTS,
    NORMALISED_TABLES,
    PARENT_TABLES,
    STUDENTS,
    Table,
)

logger = logging.getLogger(__name__)

# Reject reason for an orphan row (missing its student or course) replaced by a newer one by id.
SUPERSEDED = "superseded"


def merge_extract(
    store: TableStore, extract: Records | str, **options: Any
) -> Snapshot:
    """Validate and upsert new and changed rows from a raw extract or a CSV delivery path.

    Foreign keys may reference students and courses in either the store or the extract. Rejected
    rows are quarantined in the same version, so they can be replayed later. ``options`` are the
    fields of ``LoadOptions``.
    """
    draft = store.draft()
    with Scratch(store.spark) as scratch:
        accepted = _validate_and_quarantine(
            draft, extract, LoadOptions(**options), NORMALISED_TABLES, scratch
        )
        return _merge(draft, accepted, scratch)


def refresh_warehouse(store: TableStore, incoming: Records) -> Snapshot:
    """Upsert already validated records by id, and refresh the star schema.

    The resulting fact table matches a full rebuild from the merged tables, except for gaps in its
    ids. Unchanged rows keep their ids.
    """
    with Scratch(store.spark) as scratch:
        return _merge(store.draft(), incoming, scratch)


def replay_extract(
    store: TableStore, extract: Records | str, **options: Any
) -> Snapshot:
    """Like ``replay_quarantine``, with the students and courses of a raw extract or delivery."""
    draft = store.draft()
    with Scratch(store.spark) as scratch:
        accepted = _validate_and_quarantine(
            draft, extract, LoadOptions(**options), PARENT_TABLES, scratch
        )
        return _merge(draft, _release_quarantined(draft, accepted, scratch), scratch)


def replay_quarantine(store: TableStore, incoming: Records) -> Snapshot:
    """Insert new students and courses, and release the quarantined orphan rows they resolve.

    Rows rejected for other reasons stay quarantined. An orphan row is the latest received for its
    id, so it replaces any existing row. The star schema is also refreshed if the store has one.
    """
    draft = store.draft()
    with Scratch(store.spark) as scratch:
        return _merge(draft, _release_quarantined(draft, incoming, scratch), scratch)


def find_duplicate_course_codes(snapshot: Snapshot) -> DataFrame:
    """Return the stored courses whose course code is not unique."""
    courses = snapshot.read(COURSES).select("course_code", "course_id", "course_name")
    duplicate_codes = (
        courses.groupBy("course_code")
        .agg(count("*").alias("courses"))
        .filter("courses > 1")
    )
    return lookup_join(courses, duplicate_codes, ["course_code"], "inner")


def get_replay_outcomes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each orphan row's replay outcome: ``released``, or why it is still quarantined."""

    def get_outcomes(table: Table) -> DataFrame:
        orphans_before = before.read(quarantine_of(table)).filter(
            missing_parent_predicate(table)
        )
        orphans_after = after.read(quarantine_of(table)).filter(
            missing_parent_predicate(table)
        )
        current_rows = semi_join(
            union_all([after.read(table), orphans_after]), orphans_before, [table.key]
        )
        return current_rows.selectExpr(
            f"{table.key} AS row_id",
            *ACCOUNT_KEY,
            "coalesce(reason, 'released') AS outcome",
        )

    return union_labelled(
        "table_name", {table.name: get_outcomes(table) for table in CHILD_TABLES}
    )


def _validate_and_quarantine(
    draft: Draft,
    extract: Records | str,
    options: LoadOptions,
    tables: Sequence[Table],
    scratch: Scratch,
) -> Records:
    """Return the extract's accepted rows, and append the rest to the draft's quarantine tables."""
    if isinstance(extract, str):
        staging = TableStore(draft.spark, scratch.path("delivery")).draft()
        stage_delivery(staging, extract, options)
        for report_table in (SKIPPED_FILES, *map(malformed_of, tables)):
            _append_new_rows(draft, report_table, staging.read(report_table))
        extract = read_staged_delivery(staging)

    validated = run_concurrently(
        draft.spark, lambda t: scratch.keep(options.screen(extract, t)), tables
    )
    accepted = Records(
        lambda table: validated[table].filter("reason IS NULL").select(table.columns)
    )

    def check_foreign_keys(table: Table) -> DataFrame:
        def get_parent_ids(parent: Table) -> DataFrame:
            existing = draft.read(parent).filter(
                build_key_range_predicate(validated[table], parent.key)
            )
            return (
                existing.select(parent.key)
                .union(accepted[parent].select(parent.key))
                .distinct()
            )

        df = validate_foreign_keys(validated[table], table, Records(get_parent_ids))
        return scratch.keep(df)

    def get_rejected(table: Table) -> DataFrame:
        return with_raw_text(validated[table].filter("reason IS NOT NULL"), table)

    def quarantine_rejected(table: Table) -> None:
        if table.parents:
            _mark_superseded(
                draft,
                table,
                get_rejected(table).filter(missing_parent_predicate(table)),
            )
        _append_new_rows(draft, quarantine_of(table), get_rejected(table))

    validated |= run_concurrently(
        draft.spark, check_foreign_keys, [t for t in tables if t.parents]
    )
    run_concurrently(draft.spark, quarantine_rejected, tables)
    enforce_reject_threshold(
        draft, options, tables, lambda table: (accepted[table], get_rejected(table))
    )
    return accepted


def _append_new_rows(draft: Draft, table: Table, df: DataFrame) -> None:
    """Append only the rows not already in the table, so that reruns are idempotent."""
    if not df.isEmpty():
        keys = df.select(table.key).distinct()
        existing = lookup_join(
            draft.read(table), keys, [table.key], "left_semi", nulls_match=True
        )
        new_rows = df.select(table.columns).exceptAll(existing)
        if not new_rows.isEmpty():
            draft.append(table, new_rows)


def _mark_superseded(draft: Draft, table: Table, incoming: DataFrame) -> None:
    """Mark quarantined orphans as superseded if ``incoming`` has a different row for their id."""
    quarantine = quarantine_of(table)
    if not draft.folders(quarantine):
        return
    quarantined_rows = draft.read(quarantine)
    row_struct = f"struct({', '.join(quarantine.columns)})"
    successors = union_all([quarantined_rows.limit(0), incoming]).selectExpr(
        table.key, f"{row_struct} AS successor"
    )
    is_stale = expr(f"{missing_parent_predicate(table)} AND successor != {row_struct}")
    joined = lookup_join(quarantined_rows, successors, [table.key])
    if not joined.filter(is_stale).isEmpty():
        reason = when(is_stale, SUPERSEDED).otherwise(col("reason"))
        draft.replace(quarantine, joined.withColumn("reason", reason))


def _release_quarantined(draft: Draft, incoming: Records, scratch: Scratch) -> Records:
    """Remove resolved orphans from quarantine and return them with the new students and courses."""

    def find_new_parents(table: Table) -> DataFrame:
        return scratch.keep(
            find_new_rows(incoming[table], draft.read(table), table.key)
        )

    def release_rows(table: Table) -> DataFrame:
        quarantined_rows = draft.read(quarantine_of(table)).withColumn(
            "old_reason", col("reason")
        )
        revalidated = scratch.keep(
            revalidate_quarantined(quarantined_rows, table, all_parents)
        )
        if not revalidated.filter("reason IS DISTINCT FROM old_reason").isEmpty():
            draft.replace(
                quarantine_of(table), revalidated.filter("reason IS NOT NULL")
            )
        return revalidated.filter("reason IS NULL").select(table.columns)

    new_parents = run_concurrently(draft.spark, find_new_parents, PARENT_TABLES)
    all_parents = Records(
        lambda table: union_all([draft.read(table), new_parents[table]])
    )
    rows_by_table = new_parents | run_concurrently(
        draft.spark, release_rows, CHILD_TABLES
    )
    return Records(rows_by_table.__getitem__)


def _merge(draft: Draft, accepted: Records, scratch: Scratch) -> Snapshot:
    def upsert_table(table: Table) -> DataFrame:
        actions = upsert(draft, table, accepted[table], scratch)
        if table.parents:
            _mark_superseded(draft, table, actions.select("new.*"))
        return actions.filter("action != 'unchanged'")

    before = draft.store.at(draft.version - 1)
    changes = run_concurrently(draft.spark, upsert_table, NORMALISED_TABLES)
    if draft.contents["tables"] == before.contents["tables"]:
        return before
    if draft.holds(FACT_ENROLMENTS):
        extend_dimensions(draft, Records(lambda table: changes[table].select("new.*")))
        _rebuild_account_facts(draft, changes, scratch)
    if draft.folders(COURSES) != before.folders(COURSES):
        if duplicate_count := find_duplicate_course_codes(draft).count():
            logger.warning(
                "%d stored courses share their code with another one", duplicate_count
            )
    return draft.publish()


def _rebuild_account_facts(
    draft: Draft, changes: Mapping[Table, DataFrame], scratch: Scratch
) -> None:
    """Rebuild the fact rows for the changed accounts, and write only the differences.

    An update may move a row between accounts, so both its old and new accounts are rebuilt.
    """
    fact = FACT_ENROLMENTS
    changed_rows = (
        changes[table].selectExpr("inline(array(old, new))") for table in CHILD_TABLES
    )
    accounts = scratch.keep(
        union_all(changed_rows).select(*ACCOUNT_KEY).dropna().distinct()
    )
    student_predicate = build_key_range_predicate(accounts, STUDENTS.key)
    account_filter = scratch.keep(key_filter(accounts, ACCOUNT_KEY))

    def read_affected_rows(table: Table) -> DataFrame:
        candidates, _ = split_by_filter(
            draft.read(table).filter(student_predicate), account_filter, ACCOUNT_KEY
        )
        return scratch.keep(semi_join(candidates, accounts, ACCOUNT_KEY))

    affected = run_concurrently(draft.spark, read_affected_rows, [*CHILD_TABLES, fact])
    rebuilt_facts = keyed_fact_rows(
        draft, Records(affected.__getitem__), student_predicate
    )
    differences = scratch.keep(
        union_all([affected[fact], rebuilt_facts])
        .groupBy(fact.attributes)
        .agg(F.max(fact.key).alias(fact.key), count("*").alias("sides"))
        .filter("sides = 1")
    )
    new_rows = assign_surrogate_keys(
        draft, fact, differences.filter(isnull(fact.key)), scratch
    )
    require_sound_rows(new_rows, fact)
    exchange_rows(draft, fact, differences.filter(isnotnull(fact.key)), new_rows)
