"""Enrolment reports by course and semester. Each takes validated records and counts any status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, desc, expr, rank

from termstar.functions.calendar import semester_index
from termstar.operators.cooccurrence import count_cooccurrences
from termstar.operators.joins import lookup_join
from termstar.operators.numbering import add_row_number_and_lag
from termstar.operators.sizing import salted_partial_aggregate, estimate_num_tasks
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.tables import ACCOUNT_KEY


def timetables(enrolments: DataFrame) -> DataFrame:
    """Collect distinct ``courses`` per student and semester, bounded by the catalogue size."""
    courses = collect_set("course_id").alias("courses")
    return enrolments.groupBy("student_id", "semester").agg(courses)


def course_popularity(records: Records) -> DataFrame:
    """Rank all courses by distinct student count, overall and within each department.

    The ranking windows process one row per course, regardless of the number of enrolments.
    """
    course_counts = records.enrolments.groupBy("course_id").agg(
        count("*").alias("enrolments"), count_distinct("student_id").alias("students")
    )
    rank_window = Window.orderBy(desc("students"))
    return (
        records.courses.select("course_id", "course_code", "department")
        .join(course_counts, "course_id", "left")
        .fillna(0, ["enrolments", "students"])
        .withColumn("overall_rank", rank().over(rank_window))
        .withColumn(
            "department_rank", rank().over(rank_window.partitionBy("department"))
        )
    )


def credit_load(records: Records) -> DataFrame:
    """Total the distinct courses and credit points per student and semester, with a running sum."""
    num_tasks = estimate_num_tasks(records.source.enrolments)
    course_credits = records.courses.select("course_id", "credit_points")
    enriched_df = lookup_join(records.enrolments, course_credits, ["course_id"])
    semester_totals = (
        salted_partial_aggregate(
            enriched_df,
            [*ACCOUNT_KEY, "semester", "credit_points"],
            "enrolment_id",
            num_tasks,
        )
        .repartition(num_tasks, "student_id")
        .distinct()
        .groupBy("student_id", "semester")
        .agg(
            expr("count(*) AS courses"),
            expr("coalesce(sum(credit_points), 0) AS credit_points"),
            expr("count_if(credit_points IS NULL) AS courses_without_points"),
        )
    )
    cumulative_window = Window.partitionBy("student_id").orderBy("semester")
    return semester_totals.withColumn(
        "cumulative_points", F.sum("credit_points").over(cumulative_window)
    )


def cohort_retention(records: Records) -> DataFrame:
    """Compute the fraction of each cohort that enrols in each later semester.

    Only semester labels formatted like ``2021S2`` can be ordered, so malformed ones are excluded.
    """
    student_semesters = (
        records.enrolments.select("student_id", "semester")
        .distinct()
        .filter(semester_index("semester").isNotNull())
        .withColumn("cohort", F.min("semester").over(Window.partitionBy("student_id")))
    )
    cohort_counts = student_semesters.groupBy("cohort", "semester").agg(
        count("*").alias("students")
    )
    cohort_size = F.max("students").over(Window.partitionBy("cohort"))
    return cohort_counts.select(
        "cohort",
        "semester",
        (semester_index("semester") - semester_index("cohort")).alias(
            "semesters_since"
        ),
        "students",
        cohort_size.alias("cohort_size"),
    ).withColumn("retention", expr("students / cohort_size"))


def retakes(records: Records, scratch: Scratch) -> DataFrame:
    """Return each repeat enrolment of a student in a course, along with the previous attempt."""
    retake_keys = (
        records.enrolments.groupBy(*ACCOUNT_KEY)
        .count()
        .filter("count > 1")
        .select(*ACCOUNT_KEY)
    )
    attempts = lookup_join(records.enrolments, retake_keys, ACCOUNT_KEY, "left_semi")
    return (
        add_row_number_and_lag(
            attempts,
            ACCOUNT_KEY,
            ["enrolment_date", "enrolment_id"],
            "attempt",
            scratch,
        )
        .filter("attempt > 1")
        .selectExpr(
            "enrolment_id",
            *ACCOUNT_KEY,
            "semester",
            "status",
            "int(attempt) AS attempt",
            "previous.enrolment_id AS previous_enrolment_id",
            "previous.status AS previous_status",
            "datediff(enrolment_date, previous.enrolment_date) AS days_since_previous",
        )
    )


def course_pairs(records: Records) -> DataFrame:
    """Compute the shared student count and Jaccard similarity of each course pair per semester."""
    return count_cooccurrences(
        timetables(records.enrolments), "courses", ["semester"]
    ).selectExpr(
        "semester",
        "item_a AS course_a",
        "item_b AS course_b",
        "together AS shared_students",
        "together / (with_a + with_b - together) AS overlap",
    )
