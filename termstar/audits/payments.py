"""Audit payments that the fact table double-counts or omits, and unpaid enrolments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    least,
)

from termstar import matching
from termstar.functions.money import multiply_amount, total
from termstar.operators.frames import union_all
from termstar.operators.joins import lookup_join
from termstar.operators.sizing import salted_partial_aggregate, estimate_num_tasks
from termstar.sources.extracts import Records
from termstar.tables import ACCOUNT_KEY, ENROLMENTS, PAYMENTS

# Charges of the same amount at most this many days apart are likely duplicates.
REPEAT_GAP_DAYS = 3

# Inclusive upper bound in days of each age bucket, except the open-ended last one.
AGE_BUCKET_UPPER_BOUNDS = (30, 90, 180, 365)


def fanned_out_enrolments(records: Records) -> DataFrame:
    """Return enrolments that match multiple payments and so fan out into multiple fact rows."""
    fanout_df = matching.enrolment_totals(records).filter("fact_rows > 1")
    return fanout_df.selectExpr(
        "enrolment_id",
        *ACCOUNT_KEY,
        "semester",
        "fact_rows",
        "payment_amount AS total_amount",
        "first_payment_date",
        "last_payment_date",
    )


def double_counted_payments(records: Records) -> DataFrame:
    """Return payments that match multiple enrolments, with the resulting overstated revenue."""
    multi_match_df = matching.payment_matches(records).filter("enrolments_matched > 1")
    return multi_match_df.select(
        "payment_id",
        *ACCOUNT_KEY,
        "amount",
        "enrolments_matched",
        multiply_amount("amount", expr("enrolments_matched - 1")).alias(
            "excess_amount"
        ),
    )


def unmatched_payments(records: Records) -> DataFrame:
    """Return payments missing from the fact table: those with no enrolment or before the first."""
    enrolments = records.unchecked(ENROLMENTS)
    accounts_df = enrolments.groupBy(*ACCOUNT_KEY).agg(
        F.min("enrolment_date").alias("opened_on")
    )
    return (
        lookup_join(records.payments, accounts_df, ACCOUNT_KEY)
        .filter("opened_on IS NULL OR payment_date < opened_on")
        .selectExpr(
            "payment_id",
            *ACCOUNT_KEY,
            "payment_date",
            "amount",
            "if(opened_on IS NULL, 'no_enrolment', 'before_enrolment') AS reason",
            "datediff(opened_on, payment_date) AS days_early",
        )
    )


def revenue_reconciliation(records: Records) -> DataFrame:
    """Reconcile per course: ``fact_revenue = received - unmatched + double_counted``."""
    payments = matching.payment_matches(records).select(
        "course_id", "amount", "enrolments_matched"
    )
    activity_df = union_all([payments, records.enrolments.select("course_id")])
    totals_df = activity_df.groupBy("course_id").agg(
        total("amount").alias("received"),
        total(expr("if(enrolments_matched IS NULL, amount, NULL)")).alias("unmatched"),
        total(multiply_amount("amount", expr("enrolments_matched - 1"))).alias(
            "double_counted"
        ),
        total(multiply_amount("amount", "enrolments_matched")).alias("fact_revenue"),
    )
    return records.courses.select("course_id", "course_code").join(
        totals_df, "course_id"
    )


def repeated_charge_runs(
    records: Records, gap_days: int = REPEAT_GAP_DAYS
) -> DataFrame:
    """Return runs of same-amount charges per account, each within ``gap_days`` of the previous one.

    Charges are pre-aggregated by day to keep window partitions small for high-volume accounts.
    Isolated charges, the vast majority, are filtered out before the runs are aggregated.
    """
    charge_key = [*ACCOUNT_KEY, "amount"]
    num_partitions = estimate_num_tasks(records.source.payments)
    daily_df = salted_partial_aggregate(
        records.payments.filter("amount > 0"),
        [*charge_key, "payment_date"],
        PAYMENTS.key,
        num_partitions,
        count("*").alias("payments"),
        F.min("payment_id").alias("lowest_id"),
    )
    window = Window.partitionBy(*charge_key).orderBy("payment_date")
    prev_gap = datediff("payment_date", lag("payment_date").over(window))
    next_gap = datediff(lead("payment_date").over(window), "payment_date")
    in_run = (col("payments") > 1) | (least(prev_gap, next_gap) <= gap_days)
    runs_df = (
        daily_df.repartition(num_partitions, *charge_key)
        .withColumns({"starts_run": prev_gap > gap_days, "in_run": in_run})
        .filter("in_run")
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*charge_key, "run")
        .agg(
            F.min("lowest_id").alias("first_payment_id"),
            F.min("payment_date").alias("first_date"),
            F.max("payment_date").alias("last_date"),
            F.sum("payments").alias("payment_count"),
        )
    )
    return runs_df.filter("payment_count > 1").select(
        "first_payment_id",
        *charge_key,
        "first_date",
        "last_date",
        "payment_count",
        multiply_amount("amount", expr("payment_count - 1")).alias("excess_amount"),
    )


def unpaid_ageing(records: Records, reporting_day: date) -> DataFrame:
    """Summarise enrolments unpaid as of ``reporting_day`` by department, status and age bucket."""
    as_of_date = f"DATE'{reporting_day}'"
    unpaid_df = matching.with_unpaid_flag(
        records.enrolments.filter(f"enrolment_date <= {as_of_date}"),
        records.unchecked(PAYMENTS).filter(f"payment_date <= {as_of_date}"),
    ).filter("unpaid")
    lower_bounds = (0, *(upper + 1 for upper in AGE_BUCKET_UPPER_BOUNDS))
    when_sql = " ".join(
        f"WHEN datediff({as_of_date}, enrolment_date) <= {upper} THEN '{lower}-{upper}'"
        for lower, upper in zip(lower_bounds, AGE_BUCKET_UPPER_BOUNDS)
    )
    age_band = expr(
        f"CASE {when_sql} ELSE 'over {AGE_BUCKET_UPPER_BOUNDS[-1]}' END AS age_band"
    )
    return (
        lookup_join(
            unpaid_df, records.courses.select("course_id", "department"), ["course_id"]
        )
        .groupBy("department", "status", age_band)
        .agg(
            count("*").alias("enrolments"),
            count_distinct("student_id").alias("students"),
            F.min("enrolment_date").alias("oldest_date"),
        )
    )
