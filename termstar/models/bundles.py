"""Mine frequent itemsets of courses to identify the programmes students follow in practice."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from termstar.operators.itemsets import frequent_itemsets
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch

# Minimum support: a bundle must meet both a relative (1 in N students) and an absolute threshold.
BUNDLE_ONE_IN = 200
BUNDLE_MIN_STUDENTS = 5


def frequent_bundles(records: Records, scratch: Scratch) -> DataFrame:
    """Return frequent sets of two or more courses taken by the same student, across all semesters."""
    student_courses = records.enrolments.groupBy("student_id").agg(
        collect_set("course_id")
    )
    baskets = scratch.keep(student_courses.toDF("basket", "items"))
    num_students = max(baskets.count(), 1)
    min_support_count = max(
        BUNDLE_MIN_STUDENTS, math.ceil(num_students / BUNDLE_ONE_IN)
    )
    bundles = frequent_itemsets(baskets, min_support_count, scratch).filter(
        "size(items) > 1"
    )
    return bundles.selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS course_ids",
        "size(items) AS bundle_size",
        "count AS students",
        f"count / {num_students} AS support",
    )
