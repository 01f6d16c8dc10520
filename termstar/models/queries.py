"""Entry points that run the graph analyses and models on the extracts in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termstar.models import (
    anomalies,
    bundles,
    demand,
    identity,
    pathways,
    segments,
    suggestions,
    withdrawal,
)
from termstar.quality.acceptance import read_accepted
from termstar.sources.extracts import read_extract, read_later_extract
from termstar.sources.scratch import Scratch

# The last semester of the first extract, used as the holdout period for the predictive models.
LATEST_SEMESTER = "2023S2"


def duplicate_student_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find student ids that belong to the same person across the raw rows of both extracts."""
    first = read_extract(spark, folder)
    later = read_later_extract(spark, folder)
    return identity.duplicate_groups(
        first.students.union(later.students), Scratch(spark)
    )


def course_pathway_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each course's centrality in the semester-to-semester transition graph."""
    return pathways.pathway_rank(read_accepted(spark, folder), Scratch(spark))


def frequent_course_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent course itemsets, which represent de facto programmes."""
    return bundles.frequent_bundles(read_accepted(spark, folder), Scratch(spark))


def course_recommendations(
    spark: SparkSession, folder: str, semester: str = LATEST_SEMESTER
) -> DataFrame:
    """Recommend five new courses per student based on what similar students took next."""
    return suggestions.recommend_courses(
        read_accepted(spark, folder), semester, Scratch(spark)
    )


def course_demand_forecast(
    spark: SparkSession, folder: str, semester: str = LATEST_SEMESTER
) -> DataFrame:
    """Forecast each course's student count, alongside the actual and prior-year counts."""
    return demand.forecast_demand(
        read_accepted(spark, folder), semester, Scratch(spark)
    )


def withdrawal_risk_model(
    spark: SparkSession, folder: str, semester: str = LATEST_SEMESTER
) -> DataFrame:
    """Predict the withdrawal probability of each enrolment in the semester."""
    return withdrawal.withdrawal_risk(
        read_accepted(spark, folder), semester, Scratch(spark)
    )


def student_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster students into five segments by enrolment and payment behaviour."""
    return segments.student_segments(read_accepted(spark, folder), Scratch(spark))


def payment_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each payment relative to its course and student type."""
    return anomalies.score_payments(read_accepted(spark, folder), Scratch(spark))
