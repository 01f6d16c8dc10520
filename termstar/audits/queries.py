"""Audit queries over the accepted rows of the extracts in a folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termstar.audits import drift, labels, payments
from termstar.quality.acceptance import read_accepted, read_later_accepted

REPORTING_DAY = date(2023, 8, 31)


def payment_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return enrolments with multiple fact rows, which inflate the enrolment and load reports."""
    return payments.fanned_out_enrolments(read_accepted(spark, folder))


def double_counted_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments counted more than once in the fact table because of repeat enrolments."""
    return payments.double_counted_payments(read_accepted(spark, folder))


def unmatched_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments missing from the fact table, with the reason for each."""
    return payments.unmatched_payments(read_accepted(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile payments received with fact table revenue for each course."""
    return payments.revenue_reconciliation(read_accepted(spark, folder))


def repeated_charge_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely duplicate charges: same amount, different ids, within days of each other."""
    return payments.repeated_charge_runs(read_accepted(spark, folder))


def unpaid_enrolment_ageing(
    spark: SparkSession, folder: str, reporting_day: date = REPORTING_DAY
) -> DataFrame:
    """Return the ageing report for enrolments unpaid as of ``reporting_day``."""
    return payments.unpaid_ageing(read_accepted(spark, folder), reporting_day)


def stray_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return inconsistently spelled labels, such as semesters, that split report groups."""
    return labels.find_inconsistent_labels(read_accepted(spark, folder))


def dimension_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return values in the insert-only dimensions that are stale against the later extract."""
    return drift.dimension_drift(
        read_accepted(spark, folder), read_later_accepted(spark, folder)
    )


def enrolment_extract_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enrolments that the later extract adds, changes or removes."""
    return drift.diff_enrolments(
        read_accepted(spark, folder), read_later_accepted(spark, folder)
    )
