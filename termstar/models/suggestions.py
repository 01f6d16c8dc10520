"""Recommend courses based on what students with the same courses took next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, explode, expr, first, row_number

from termstar.models.pathways import transitions
from termstar.operators.frames import union_all
from termstar.operators.joins import lookup_join
from termstar.operators.sizing import estimate_num_tasks
from termstar.reports.study import timetables
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch

NUM_SUGGESTIONS = 5

# Minimum association rule confidence: the share of a course's students who took the target next.
RULE_CONFIDENCE = 0.03

# Smoothing pseudo-count added to each source course's student count, so that rules supported by
# only one or two students get a low confidence.
RULE_PRIOR_STUDENTS = 20

# Upper bound on the popularity term of a score. Lower than the minimum rule confidence.
POPULARITY_WEIGHT = 0.02

# Estimated candidates scored per timetable. Affects only the task count, not the result.
_CANDIDATES_PER_TIMETABLE = 10


def recommend_courses(records: Records, semester: str, scratch: Scratch) -> DataFrame:
    """Recommend five courses each student hasn't taken, using enrolments before ``semester``.

    A course's score is the summed confidence of all rules leading to it from the student's latest
    timetable, plus a small popularity term. The result is the exact top five over the whole
    catalogue: a course with no matching rule can only qualify as one of the five most popular
    courses the student hasn't taken, and those are always candidates.
    """
    schedules = scratch.keep(
        timetables(records.enrolments.filter(col("semester") < semester))
    )
    num_tasks = estimate_num_tasks(schedules, _CANDIDATES_PER_TIMETABLE)
    students = (
        schedules.repartition(num_tasks, "student_id")
        .groupBy("student_id")
        .agg(
            expr("array_distinct(flatten(collect_list(courses))) AS taken"),
            expr("max_by(courses, semester) AS latest"),
        )
    )
    catalogue = scratch.keep(_rank_by_popularity(records.courses, students))
    candidate_lookup = scratch.keep(
        _build_candidate_lookup(transitions(schedules), catalogue)
    )

    course_keys = (
        "transform(latest, course -> struct(false AS by_place, course AS cue))"
    )
    ranks = f"sequence(1L, size(taken) + {NUM_SUGGESTIONS})"
    rank_keys = f"transform({ranks}, place -> struct(true AS by_place, place AS cue))"
    lookup_keys = students.selectExpr(
        "student_id", "taken", f"inline({course_keys} || {rank_keys})"
    )
    scores = (
        lookup_join(lookup_keys, candidate_lookup, ["by_place", "cue"], "inner")
        .filter("NOT array_contains(taken, course_id)")
        .groupBy("student_id", "course_id")
        .agg(expr("double(sum(confidence)) + max(popularity) AS score"))
    )
    score_window = Window.partitionBy("student_id").orderBy(desc("score"), "course_id")
    return (
        scores.withColumn("position", row_number().over(score_window))
        .filter(f"position <= {NUM_SUGGESTIONS}")
        .select("student_id", "position", "course_id", "score")
    )


def _rank_by_popularity(courses: DataFrame, students: DataFrame) -> DataFrame:
    """Return each catalogue course's student count, rank (``place``) and ``popularity`` score."""
    student_counts = (
        students.select(explode("taken").alias("course_id"))
        .groupBy("course_id")
        .agg(count("*").alias("students"))
    )
    popularity_window = Window.orderBy(desc("students"), "course_id")
    relative_popularity = col("students") / (
        first("students").over(popularity_window) + 1
    )
    return (
        courses.select("course_id")
        .join(student_counts, "course_id", "left")
        .fillna(0, ["students"])
        .withColumn("place", row_number().over(popularity_window))
        .withColumn("popularity", POPULARITY_WEIGHT * relative_popularity)
    )


def _build_candidate_lookup(edges: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build a lookup of candidate courses keyed by ``cue``: a source course or a popularity rank.

    Confidences are decimals so that their sum doesn't depend on the order of addition.
    """
    sources = catalogue.selectExpr("course_id AS source", "students")
    confidence = f"CAST(weight / (students + {RULE_PRIOR_STUDENTS}) AS decimal(7,6)) AS confidence"
    rules = (
        edges.join(sources, "source")
        .selectExpr(
            "false AS by_place", "source AS cue", "target AS course_id", confidence
        )
        .filter(f"confidence >= {RULE_CONFIDENCE}")
        .join(catalogue.select("course_id", "popularity"), "course_id")
    )
    popularity_candidates = catalogue.selectExpr(
        "true AS by_place",
        "bigint(place) AS cue",
        "course_id",
        "0 AS confidence",
        "popularity",
    )
    return union_all([rules, popularity_candidates])
