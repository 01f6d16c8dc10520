"""Entity resolution: find student ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from termstar.functions import cleaning
from termstar.operators.frames import select_with_pushdown_barrier
from termstar.operators.graph import connected_components
from termstar.operators.joins import lookup_join
from termstar.sources.scratch import Scratch

_IDENTITY_COLUMNS = ("first_name", "last_name", "date_of_birth")


def duplicate_groups(raw_students: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each student id in a duplicate group, with the group's minimum id and size.

    Two ids are linked if any of their rows match on first name, last name and date of birth. An id
    with two last names merges both groups, so name changes are resolved transitively. Each id is
    linked only to the minimum id for its match key, which avoids generating all pairs.
    """
    normalized = select_with_pushdown_barrier(
        raw_students,
        "student_id",
        cleaning.normalize_text("first_name").alias("first_name"),
        cleaning.normalize_text("last_name").alias("last_name"),
        cleaning.to_date("date_of_birth").alias("date_of_birth"),
    ).dropna()
    matches = (
        normalized.groupBy(*_IDENTITY_COLUMNS)
        .agg(
            F.min("student_id").alias("lowest_id"),
            F.max("student_id").alias("highest_id"),
        )
        .filter("lowest_id < highest_id")
    )
    edges = lookup_join(normalized, matches, _IDENTITY_COLUMNS, "inner").select(
        "student_id", "lowest_id"
    )
    members = connected_components(edges, scratch).toDF("student_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_id"])
