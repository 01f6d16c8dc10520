"""Revenue and payment reports for finance. Each takes validated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    get,
    lag,
    lead,
    lit,
    months_between,
    quarter,
    row_number,
    trunc,
    try_divide,
    when,
    year,
)

from termstar import matching
from termstar.functions.money import total
from termstar.operators.frames import union_all
from termstar.operators.joins import lookup_join
from termstar.operators.numbering import rank_descending
from termstar.operators.sizing import salted_partial_aggregate, estimate_num_tasks
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.tables import TOTAL_TYPE


def booked_versus_received(records: Records) -> DataFrame:
    """Compare revenue booked at enrolment with payments received per month, zero-filling gaps.

    The unpartitioned windows see one row per month, and parseable dates span about 7,000 months.
    """
    enrolments_df = matching.enrolment_totals(records)
    booked_df = enrolments_df.selectExpr(
        "enrolment_date AS day", "payment_amount AS booked"
    )
    received_df = records.payments.selectExpr(
        "payment_date AS day", "amount AS received"
    )
    active_months_df = (
        union_all([booked_df, received_df])
        .groupBy(trunc("day", "month").alias("active_month"))
        .agg(total("booked").alias("booked"), total("received").alias("received"))
    )
    next_active_month = lead("active_month").over(Window.orderBy("active_month"))
    gap = coalesce(
        months_between(next_active_month, "active_month").cast("int"), lit(1)
    )
    all_months_df = (
        active_months_df.withColumn("gap", gap)
        .withColumn("months_on", expr("explode(sequence(0, gap - 1))"))
        .selectExpr(
            "add_months(active_month, months_on) AS month_start",
            "if(months_on = 0, booked, 0) AS booked",
            "if(months_on = 0, received, 0) AS received",
        )
    )
    month_window = Window.orderBy("month_start")
    return all_months_df.withColumns(
        {
            "running_difference": expr("sum(booked - received)")
            .over(month_window)
            .cast(TOTAL_TYPE),
            "booked_year_before": lag("booked", 12).over(month_window),
        }
    )


def department_rollup(records: Records) -> DataFrame:
    """Roll up enrolments, students and revenue by department, level and semester.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null
    department.

    Each student's rows are sorted by the three columns, and only the first row in each group counts
    the student. Distinct counts thus become sums, so no task holds all of a group's student ids.
    """
    group_cols = ["department", "level", "semester"]
    num_tasks = estimate_num_tasks(records.source.enrolments)
    courses_df = records.courses.select("course_id", "department", "level")
    partial_agg_df = salted_partial_aggregate(
        lookup_join(matching.enrolment_totals(records), courses_df, ["course_id"]),
        ["student_id", *group_cols],
        "enrolment_id",
        num_tasks,
        count("*").alias("enrolments"),
        F.sum("payment_amount").alias("revenue"),
    )
    student_window = Window.partitionBy("student_id").orderBy(*group_cols)
    new_group_depth = when(row_number().over(student_window) == 1, 0)
    for depth, name in enumerate(group_cols, start=1):
        new_group_depth = new_group_depth.when(
            ~lag(name).over(student_window).eqNullSafe(col(name)), depth
        )
    student_counts = [
        expr(f"sum(if(first_from <= {n}, visits, 0))")
        for n in range(len(group_cols) + 1)
    ]
    rollup_depth = expr(f"{len(group_cols)} - bit_count(grouping_id())")
    return (
        partial_agg_df.repartition(num_tasks, "student_id")
        .withColumn("first_from", new_group_depth)
        .groupBy(*group_cols, "first_from")
        .agg(
            count("*").alias("visits"),
            F.sum("enrolments").alias("enrolments"),
            F.sum("revenue").alias("revenue"),
        )
        .rollup(*group_cols)
        .agg(
            rollup_depth.alias("depth"),
            F.sum("enrolments").alias("enrolments"),
            get(array(student_counts), rollup_depth).alias("students"),
            total("revenue").alias("total_revenue"),
        )
        .select(
            "depth",
            "department",
            "level",
            "semester",
            "enrolments",
            "students",
            "total_revenue",
        )
    )


def by_country_and_gender(records: Records) -> DataFrame:
    """Return student counts, revenue and revenue share by country and gender for each quarter."""
    student_revenue_df = (
        matching.enrolment_totals(records)
        .groupBy(
            year("enrolment_date").alias("year"),
            quarter("enrolment_date").alias("quarter"),
            "student_id",
        )
        .agg(F.sum("payment_amount").alias("revenue"))
    )
    group_totals_df = (
        student_revenue_df.join(records.students, "student_id")
        .groupBy("year", "quarter", "country", "gender")
        .agg(count("*").alias("students"), total("revenue").alias("total_revenue"))
    )
    quarter_total = F.sum("total_revenue").over(Window.partitionBy("year", "quarter"))
    share = try_divide(
        col("total_revenue").cast("double"), quarter_total.cast("double")
    )
    return group_totals_df.withColumn("revenue_share", share)


def rank_students_by_revenue(records: Records, scratch: Scratch) -> DataFrame:
    """Return each enrolled student's revenue, overall rank, country rank and decile."""
    revenue_df = (
        matching.enrolment_totals(records)
        .groupBy("student_id")
        .agg(total("payment_amount").alias("total_revenue"))
    )
    countries_df = records.students.select("student_id", "country")
    students_df = scratch.keep(countries_df.join(revenue_df, "student_id"))
    ranked_df = rank_descending(students_df, "total_revenue", "overall_rank", scratch)
    ranked_df = rank_descending(
        ranked_df, "total_revenue", "country_rank", scratch, within=["country"]
    )
    decile_sql = f"int(1 + 10 * (overall_rank - 1) div {max(students_df.count(), 1)})"
    return ranked_df.withColumn("decile", expr(decile_sql))


def days_to_first_payment(records: Records) -> DataFrame:
    """Summarise days to first payment for paid enrolments, by semester and payment method.

    The percentiles are exact. They are computed from a histogram with one-day bins.
    """
    histogram_df = (
        matching.first_payments(records)
        .filter("first_payment IS NOT NULL")
        .groupBy(
            "semester",
            col("first_payment.payment_method").alias("payment_method"),
            datediff("first_payment.payment_date", "enrolment_date").alias("wait"),
        )
        .agg(count("*").alias("waiting"))
    )
    group_window = Window.partitionBy("semester", "payment_method")
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("waiting").over(group_window.orderBy("wait")),
            "size": F.sum("waiting").over(group_window),
        }
    )
    return cumulative_df.groupBy("semester", "payment_method").agg(
        expr("sum(waiting) AS enrolments"),
        expr("sum(wait * waiting) / sum(waiting) AS mean_days"),
        expr("min(wait) FILTER (WHERE 2 * reached >= size) AS median_days"),
        expr("min(wait) FILTER (WHERE 10 * reached >= 9 * size) AS p90_days"),
    )
