"""Build the course transition graph and rank courses by centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lead

from termstar.operators.frames import union_all
from termstar.operators.graph import page_rank
from termstar.reports.study import timetables
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch


def transitions(schedules: DataFrame) -> DataFrame:
    """Build weighted ``source`` to ``target`` course edges from timetables, excluding self-loops.

    ``weight`` is the number of distinct students who took the source in one semester and the target
    in their next. Timetable length is bounded by the catalogue size, and rows are repartitioned by
    student and source course before the targets are exploded.
    """
    next_courses = lead("courses").over(
        Window.partitionBy("student_id").orderBy("semester")
    )
    student_targets = (
        schedules.withColumn("following", next_courses)
        .filter("following IS NOT NULL")
        .select("student_id", explode("courses").alias("source"), "following")
        .repartition("student_id", "source")
        .groupBy("student_id", "source")
        .agg(expr("array_distinct(flatten(collect_list(following))) AS targets"))
    )
    return (
        student_targets.select("source", explode("targets").alias("target"))
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def pathway_rank(records: Records, scratch: Scratch) -> DataFrame:
    """Compute ``inflow``, ``outflow`` and PageRank ``score`` for each course with enrolments."""
    schedules = scratch.keep(timetables(records.enrolments))
    edges = scratch.keep(transitions(schedules))
    flow_dfs = [
        schedules.selectExpr(
            "explode(courses) AS node", "0L AS inflow", "0L AS outflow"
        ),
        edges.selectExpr("target AS node", "weight AS inflow"),
        edges.selectExpr("source AS node", "weight AS outflow"),
    ]
    flow_totals = (
        union_all(flow_dfs)
        .groupBy("node")
        .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    )
    courses = scratch.keep(flow_totals)
    ranked = courses.join(page_rank(courses, edges, scratch), "node")
    return ranked.withColumnRenamed("node", "course_id")
