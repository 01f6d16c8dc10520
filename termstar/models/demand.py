"""Forecast the number of students in each course from intake cohort sizes.

Students take a course at a typical *stage*, the number of semesters since their first enrolment.
The model estimates the share of a cohort that takes each course at each stage, then applies those
rates to the cohorts that will be at each stage in the target semester.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, map_from_arrays, when

from termstar.functions.calendar import index_of_semester, semester_index
from termstar.reports.study import timetables
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch

# Per-semester exponential decay on historical data, so the forecast adapts to catalogue changes.
DECAY = 0.9


def forecast_demand(records: Records, semester: str, scratch: Scratch) -> DataFrame:
    """Compute ``forecast_students`` for a semester using only data from earlier semesters.

    Returns one row per course with an earlier enrolment. ``actual_students`` and
    ``year_before_students`` are included for evaluating the forecast.
    """
    target_index = index_of_semester(semester)
    stage_counts = scratch.keep(_count_students_by_stage(records.enrolments))
    intakes = stage_counts.filter(
        f"course_id IS NULL AND stage = 0 AND index < {target_index}"
    )
    # Safe to collect: one row per semester, and four-digit years allow at most 20,000 semesters.
    scales = _stage_scales(
        dict(intakes.select("index", "students").collect()), target_index
    )
    scale_map = map_from_arrays(lit(list(scales)), lit(list(scales.values())))
    expected = (
        expr(f"students * pow({DECAY}, {target_index} - index)")
        * scale_map[col("stage")]
    )

    def student_count_sql(index: int) -> str:
        return f"coalesce(sum(students) FILTER (WHERE index = {index}), 0)"

    return (
        stage_counts.filter("course_id IS NOT NULL")
        .groupBy("course_id")
        .agg(
            F.sum(when(col("index") < target_index, expected)).alias(
                "forecast_students"
            ),
            expr(student_count_sql(target_index)).alias("actual_students"),
            expr(student_count_sql(target_index - 2)).alias("year_before_students"),
            F.min("semester").alias("first_semester"),
        )
        .filter(col("first_semester") < semester)
        .drop("first_semester")
        .fillna(0.0, ["forecast_students"])
    )


def _count_students_by_stage(enrolments: DataFrame) -> DataFrame:
    """Count distinct students per course, semester and stage. A null course means all courses."""
    first_index = F.min("index").over(Window.partitionBy("student_id"))
    return (
        timetables(enrolments)
        .withColumn("index", semester_index("semester"))
        .withColumn("stage", col("index") - first_index)
        .withColumn("course_id", expr("explode(array_append(courses, NULL))"))
        .groupBy("course_id", "semester", "index", "stage")
        .agg(count("*").alias("students"))
    )


def _stage_scales(intakes: Mapping[int, int], target_index: int) -> dict[int, float]:
    """Return each stage's upcoming cohort size divided by its decay-weighted historical total."""
    scales = {0: 0.0}
    for start, size in {
        **intakes,
        target_index: _forecast_next_intake(intakes, target_index),
    }.items():
        prior_indices = [index for index in intakes if index < start]
        weighted_total = sum(
            intakes[index] * DECAY ** (start - index) for index in prior_indices
        )
        if weighted_total:
            scales[target_index - start] = size / weighted_total
    return scales


def _forecast_next_intake(intakes: Mapping[int, int], target_index: int) -> float:
    """Forecast the next intake by applying year-over-year growth to the intake a year earlier."""
    last, year_ago, *year_before = (
        intakes.get(target_index - lag, 0) for lag in (1, 2, 3, 4)
    )
    growth = (last + year_ago) / sum(year_before) if all(year_before) else 1.0
    return (year_ago or last) * growth
