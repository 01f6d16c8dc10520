"""Validate an extract and load it into the normalised tables, quarantining rejected rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termstar.operators.changes import join_old_and_new
from termstar.operators.frames import union_labelled
from termstar.quality.acceptance import (
    get_deduplicated_ids,
    quarantine_of,
    validate_foreign_keys,
    validate_values_and_keys,
    with_raw_text,
)
from termstar.session import run_concurrently
from termstar.sources.extracts import Records
from termstar.sources.store import Draft, Snapshot, TableStore, sort_for_write
from termstar.tables import NORMALISED_TABLES, Table


@dataclass(frozen=True)
class LoadOptions:
    """Parsing options and reject thresholds, accepted as keywords by every load and merge.

    A ``strict`` load fails on any rejected row. With ``max_rejected_share``, a load fails if the
    fraction of malformed lines or of rejected rows in any one table exceeds that threshold.
    ``date_formats`` lists additional formats for each date column, such as ``DD/MM/YYYY``, and
    ``multiline`` allows line breaks in quoted CSV fields.
    """

    strict: bool = False
    max_rejected_share: float = 1.0
    date_formats: Mapping[str, Sequence[str]] = field(default_factory=dict)
    multiline: bool = False

    def __post_init__(self) -> None:
        date_cols = [
            name
            for table in NORMALISED_TABLES
            for name in table.columns_of_type("date")
        ]
        if not set(self.date_formats) <= set(date_cols):
            raise ValueError(f"only {', '.join(date_cols)} can have date formats")
        if not 0 <= self.max_rejected_share <= 1:
            raise ValueError("the share of rejected rows must lie from 0 to 1")

    @property
    def tolerated_share(self) -> float:
        return 0 if self.strict else self.max_rejected_share

    def screen(self, extract: Records, table: Table) -> DataFrame:
        """Return all of a table's raw rows, with a ``reason`` where value or key checks fail."""
        return validate_values_and_keys(
            extract[table], table.with_date_formats(self.date_formats)
        )


class RejectedRowsError(ValueError):
    """A load was offered more rows that break the warehouse's rules than it tolerates.

    ``counts`` has their number for each table and reason. ``attempt`` is the unpublished load,
    whose quarantine holds the rows themselves.
    """

    def __init__(
        self, counts: Mapping[tuple[str, str], int], attempt: Snapshot
    ) -> None:
        violations = (
            f"{table}: {reason} ({count})"
            for (table, reason), count in sorted(counts.items())
        )
        super().__init__(f"rows break the warehouse's rules: {'; '.join(violations)}")
        self.counts = dict(counts)
        self.attempt = attempt


def load_normalised(
    store: TableStore,
    extract: Records,
    tables: Sequence[Table] = NORMALISED_TABLES,
    **options: Any,
) -> Snapshot:
    """Overwrite normalised tables with an extract's accepted rows, and publish them atomically."""
    draft = store.draft()
    replace_normalised(draft, extract, LoadOptions(**options), tables)
    return draft.publish()


def replace_normalised(
    draft: Draft,
    extract: Records,
    options: LoadOptions,
    tables: Sequence[Table] = NORMALISED_TABLES,
) -> None:
    """Overwrite the tables with the extract's accepted rows and their quarantines with the rest.

    Each table is read, validated and written in one pass, parent tables first. Foreign keys may
    reference the extract's accepted students and courses, even if those tables are not loaded.
    """

    def get_parent_ids(table: Table) -> DataFrame:
        df = (
            draft.read(table)
            if table in tables
            else get_deduplicated_ids(extract[table], table)
        )
        return df.select(table.key)

    validated = run_concurrently(
        draft.spark, lambda table: options.screen(extract, table), tables
    )
    parent_ids = Records(get_parent_ids)

    def overwrite_table(table: Table) -> None:
        draft.clear(table)
        draft.clear(quarantine_of(table))
        sorted_df = sort_for_write(
            table, validate_foreign_keys(validated[table], table, parent_ids)
        )
        append_screened(draft, table, sorted_df, arranged=True)

    run_concurrently(
        draft.spark, overwrite_table, [table for table in tables if not table.parents]
    )
    run_concurrently(
        draft.spark, overwrite_table, [table for table in tables if table.parents]
    )
    enforce_reject_threshold(
        draft,
        options,
        tables,
        lambda table: (draft.read(table), draft.read(quarantine_of(table))),
    )


def append_screened(
    draft: Draft, table: Table, validated: DataFrame, arranged: bool = False
) -> None:
    """Append rows without a reject ``reason`` to the table and the rest to its quarantine."""
    df = with_raw_text(validated, table)
    draft.append_split(table, quarantine_of(table), df, "reason IS NOT NULL", arranged)


def read_rejected_rows(
    snapshot: Snapshot, tables: Sequence[Table] = NORMALISED_TABLES
) -> DataFrame:
    """Return the ``table_name``, ``row_id`` and ``reason`` of every quarantined row."""

    def read_quarantine(table: Table) -> DataFrame:
        return snapshot.read(quarantine_of(table)).selectExpr(
            f"{table.key} AS row_id", "reason"
        )

    return union_labelled(
        "table_name", {table.name: read_quarantine(table) for table in tables}
    )


def summarise_load_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the row count and ``share`` per table and outcome (accepted or a reject reason)."""

    def get_outcomes(table: Table) -> DataFrame:
        accepted = snapshot.read(table).selectExpr("'accepted' AS outcome")
        return accepted.union(snapshot.read(quarantine_of(table)).select("reason"))

    total_rows = F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        union_labelled(
            "table_name",
            {table.name: get_outcomes(table) for table in NORMALISED_TABLES},
        )
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", col("row_count") / total_rows)
    )


def enforce_reject_threshold(
    attempt: Snapshot,
    options: LoadOptions,
    tables: Sequence[Table],
    split_rows: Callable[[Table], tuple[DataFrame, DataFrame]],
) -> None:
    """Raise ``RejectedRowsError`` if any table's reject rate exceeds the threshold.

    ``split_rows`` returns a table's accepted rows, and its rejected rows with their ``reason``.
    """

    def get_reasons(table: Table) -> DataFrame:
        accepted, rejected = split_rows(table)
        return accepted.selectExpr("string(NULL) AS reason").union(
            rejected.select("reason")
        )

    if options.tolerated_share == 1:
        return
    outcomes = union_labelled(
        "table_name", {table.name: get_reasons(table) for table in tables}
    )
    reason_counts = {}
    total_counts = Counter()
    reject_counts = Counter()
    for name, reason, count in (
        outcomes.groupBy("table_name", "reason").count().collect()
    ):
        total_counts[name] += count
        if reason:
            reason_counts[name, reason] = count
            reject_counts[name] += count
    if any(
        count / total_counts[name] > options.tolerated_share
        for name, count in reject_counts.items()
    ):
        raise RejectedRowsError(reason_counts, attempt)


def summarise_reload(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count each normalised table's rows in both versions and its added, removed or changed ids."""

    def summarise_table(table: Table) -> DataFrame:
        return join_old_and_new(
            before.records()[table], after.records()[table], table.key
        ).selectExpr(
            "count(old) AS rows_before",
            "count(new) AS rows_after",
            "count_if(old IS NULL) AS ids_added",
            "count_if(new IS NULL) AS ids_removed",
            "count_if(old != new) AS ids_changed",
        )

    return union_labelled(
        "table_name",
        {table.name: summarise_table(table) for table in NORMALISED_TABLES},
    )


def run_strict_loads(store: TableStore, extracts: Sequence[Records]) -> DataFrame:
    """Run a strict load for each extract in order, continuing after validation failures.

    Returns, for each ``run`` and table, the input and rejected row counts, whether the run
    ``passed`` and the number of rows visible to readers afterwards.
    """
    counts_by_run = {}
    for run, extract in enumerate(extracts, start=1):
        try:
            attempt, passed = load_normalised(store, extract, strict=True), True
        except RejectedRowsError as error:
            attempt, passed = error.attempt, False
        counts_by_run[run] = _strict_load_counts(attempt, passed, store.current())
    return union_labelled("run", counts_by_run)


def _strict_load_counts(
    attempt: Snapshot, passed: bool, published: Snapshot
) -> DataFrame:
    def count_rows(table: Table) -> DataFrame:
        rows_by_status = {
            "accepted": attempt.read(table).select(),
            "rejected": attempt.read(quarantine_of(table)).select(),
            "visible": published.read(table).select(),
        }
        return union_labelled("place", rows_by_status).selectExpr(
            "count_if(place != 'visible') AS offered_rows",
            "count_if(place = 'rejected') AS violating_rows",
            f"{passed} AS passed",
            "count_if(place = 'visible') AS stored_rows",
        )

    return union_labelled(
        "table_name", {table.name: count_rows(table) for table in NORMALISED_TABLES}
    )
