"""Segment students by enrolment and payment behaviour using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from termstar import matching
from termstar.session import run_concurrently
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.tables import PAYMENTS

NUM_SEGMENTS = 5

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)

_FEATURES = ("ln(enrolments)", "double(semesters)", "withdrawn_share", "unpaid_share")


def student_profiles(records: Records) -> DataFrame:
    """Compute enrolment and semester counts and withdrawn and unpaid rates per enrolled student."""
    return (
        matching.with_unpaid_flag(records.enrolments, records.unchecked(PAYMENTS))
        .groupBy("student_id")
        .agg(
            expr("count(*) AS enrolments"),
            expr("count(DISTINCT semester) AS semesters"),
            expr("count_if(status = 'WITHDRAWN') / count(*) AS withdrawn_share"),
            expr("count_if(unpaid) / count(*) AS unpaid_share"),
        )
    )


def student_segments(records: Records, scratch: Scratch) -> DataFrame:
    """Return student profiles with a ``segment``, numbered in ascending order of enrolments.

    Many students have the same profile, so the model is fitted on distinct profiles weighted by
    student count. This gives the same centroids from far fewer rows.
    """
    profiles = scratch.keep(student_profiles(records))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(1))
    features = _standardize_features(profiles)
    points = profiles.groupBy(features.alias("position")).agg(
        count("*").alias("students")
    )
    model = _fit_best_model(
        scratch.keep(points).withColumn("features", array_to_vector("position"))
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    predictions = model.transform(
        profiles.withColumn("features", array_to_vector(features))
    )
    return predictions.select(
        *profiles.columns, segment_ids[col("prediction")].alias("segment")
    )


def _standardize_features(profiles: DataFrame) -> Column:
    """Return an array of features scaled to mean 0 and variance 1. Constant features become 0."""
    stats_template = "struct(avg({0}), stddev_pop({0}), min({0}) = max({0}))"
    stats = profiles.selectExpr(*map(stats_template.format, _FEATURES)).first()
    return array(
        *(
            lit(0.0) if is_constant else (expr(feature) - mean) / stddev
            for feature, (mean, stddev, is_constant) in zip(_FEATURES, stats)
        )
    )


def _fit_best_model(points: DataFrame) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles having fewer distinct profiles than clusters.
        return KMeans(
            k=NUM_SEGMENTS,
            seed=seed,
            weightCol="students",
            maxIter=100,
            tol=1e-2,
            solver="row",
        ).fit(points)

    models = run_concurrently(points.sparkSession, fit, SEEDS).values()
    return min(models, key=lambda model: model.summary.trainingCost)
