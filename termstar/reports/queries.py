"""Report queries that run on the accepted rows of the extract in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from termstar.quality.acceptance import read_accepted, read_later_accepted
from termstar.reports import revenue, sketches, standard, study
from termstar.sources.extracts import read_extract
from termstar.sources.scratch import Scratch
from termstar.sources.store import TableStore


def enrolments_per_semester(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact rows in each semester."""
    return standard.enrolments_per_semester(_read_facts(spark, folder))


def revenue_per_course(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per course in descending order."""
    return standard.revenue_per_course(_read_facts(spark, folder))


def average_student_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean number of fact rows per student in each semester."""
    return standard.average_student_load(_read_facts(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by enrolment month."""
    return standard.monthly_revenue(_read_facts(spark, folder))


def top_five_courses_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five courses by revenue, with their rank."""
    return standard.top_courses_by_revenue(_read_facts(spark, folder))


def course_rank_in_semester(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all courses by revenue within each semester."""
    return standard.course_rank_in_semester(_read_facts(spark, folder))


def monthly_booked_versus_received(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly booked and received revenue, with a running balance and prior-year bookings."""
    return revenue.booked_versus_received(read_accepted(spark, folder))


def department_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up enrolments, students and revenue by department, level and semester."""
    return revenue.department_rollup(read_accepted(spark, folder))


def revenue_by_country_and_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly student counts and revenue by country and gender."""
    return revenue.by_country_and_gender(read_accepted(spark, folder))


def student_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank students by revenue, overall and within their country."""
    return revenue.rank_students_by_revenue(
        read_accepted(spark, folder), Scratch(spark)
    )


def days_to_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise days from enrolment to first payment, by semester and payment method."""
    return revenue.days_to_first_payment(read_accepted(spark, folder))


def most_popular_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all courses by distinct student count."""
    return study.course_popularity(read_accepted(spark, folder))


def student_credit_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's courses and credit points per semester, with a running total."""
    return study.credit_load(read_accepted(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each cohort that is still enrolling in later semesters."""
    return study.cohort_retention(read_accepted(spark, folder))


def course_retakes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every course retake with the outcome of the previous attempt."""
    return study.retakes(read_accepted(spark, folder), Scratch(spark))


def course_pairs_in_semester(spark: SparkSession, folder: str) -> DataFrame:
    """Return student overlap per course pair and semester, for timetable and exam planning."""
    return study.course_pairs(read_accepted(spark, folder))


def approx_distinct_students(spark: SparkSession, folder: str) -> DataFrame:
    """Write HLL sketches per department and semester, and estimate distinct students from them."""
    draft = TableStore.temporary(spark).draft()
    sketches_df = sketches.build_student_sketches(read_accepted(spark, folder))
    draft.replace(sketches.STUDENT_SKETCHES, sketches_df)
    return sketches.estimate_distinct_students(
        draft.publish().read(sketches.STUDENT_SKETCHES)
    )


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly percentiles of the raw payment amounts."""
    return sketches.estimate_payment_quantiles(read_extract(spark, folder).payments)


def approx_heavy_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent courses (heavy hitters) in the raw payments."""
    return sketches.find_heavy_hitter_courses(read_extract(spark, folder).payments)


def _read_facts(spark: SparkSession, folder: str) -> standard.Facts:
    return standard.Facts.of(read_accepted(spark, folder))
