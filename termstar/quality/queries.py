"""Data profiling and constraint checks for the raw extracts in a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termstar.operators.frames import union_labelled
from termstar.quality import constraints, profiles
from termstar.sources.extracts import LATER_SUFFIX, read_extract
from termstar.sources.store import TableStore
from termstar.tables import COURSES, NORMALISED_TABLES, Table


def clean_missing_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four tables with missing-value markers set to null, and return marker counts."""
    extract = read_extract(spark, folder)
    profiles.write_null_normalised(TableStore.temporary(spark), extract)
    return profiles.count_missing_markers(extract)


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each distinct string in the three date columns as date, missing or unreadable."""
    return profiles.profile_date_strings(read_extract(spark, folder))


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw payment amount as a decimal and report the outcome."""
    return profiles.profile_amounts(read_extract(spark, folder).payments)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys in the four tables."""
    return _check_each_table(spark, folder, constraints.key_problems)


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing and unparseable values in each required column."""
    return _check_each_table(spark, folder, constraints.required_value_counts)


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that exceed their column's maximum length."""
    return _check_each_table(spark, folder, constraints.long_texts)


def check_unique_course_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate course codes, checking the first and later extracts separately."""
    duplicates_by_table = {
        COURSES.name
        + suffix: constraints.find_unique_violations(
            read_extract(spark, folder, suffix).courses, COURSES
        )
        for suffix in ("", LATER_SUFFIX)
    }
    return union_labelled("table_name", duplicates_by_table)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find absent or rejected students and courses referenced by enrolments and payments."""
    return constraints.find_foreign_key_violations(read_extract(spark, folder))


def check_amount_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments whose amount overflows its decimal type, with their student and course ids."""
    return constraints.find_amount_overflows(read_extract(spark, folder).payments)


def _check_each_table(
    spark: SparkSession, folder: str, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    extract = read_extract(spark, folder)
    results_by_table = {
        table.name: check(extract[table], table) for table in NORMALISED_TABLES
    }
    return union_labelled("table_name", results_by_table)
