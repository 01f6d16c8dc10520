"""Predict enrolment withdrawals with logistic regression.

Features use only information available at the start of the enrolment's semester. Historical rates
come from strictly earlier semesters, which prevents target leakage and keeps features consistent
between training and scoring.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log

from termstar.operators.joins import lookup_join
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch

# Enrolment pseudo-counts that smooth each key's historical withdrawal rate toward the overall rate.
PRIOR_ENROLMENTS = {"student_id": 10, "department": 100}

# Bounds on the lateness and age features, so that placeholder dates can't dominate the fit.
LATENESS_DAYS = 90
AGE_RANGE = (16, 60)

_LABEL = "CASE WHEN status = 'WITHDRAWN' THEN 1D WHEN status IN ('COMPLETED', 'FAILED') THEN 0D END"

_FEATURES = (
    f"greatest(-1D, least(1D, (unix_date(enrolment_date) - usual_day) / {LATENESS_DAYS}))",
    f"if(age BETWEEN {AGE_RANGE[0]} AND {AGE_RANGE[1]}, ln(age / {AGE_RANGE[0]}), 0D)",
    f"if(age BETWEEN {AGE_RANGE[0]} AND {AGE_RANGE[1]}, 0D, 1D)",
    "ln(student_id_load)",
    "student_id_record",
    "department_record",
)


def withdrawal_risk(records: Records, semester: str, scratch: Scratch) -> DataFrame:
    """Predict withdrawal ``risk`` for each enrolment in a semester, training on earlier semesters.

    ``withdrew`` is the actual outcome, or null if it isn't known yet.
    """
    enrolments = scratch.keep(_label_enrolments(records, semester))
    num_labelled, num_withdrawn = enrolments.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    overall_rate = (num_withdrawn + 1) / (num_labelled + 2)
    if num_withdrawn in (0, num_labelled):
        scored = enrolments.withColumn("risk", lit(overall_rate))
    else:
        examples = scratch.keep(
            _build_examples(_with_features(enrolments, overall_rate, scratch))
        )
        examples = examples.withColumn("features", array_to_vector("features"))
        regression = LogisticRegression(regParam=1 / num_labelled, tol=1e-5)
        model = regression.fit(examples.filter("NOT is_target"))
        scored = model.transform(examples).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.filter("is_target").select("enrolment_id", "withdrew", "risk")


def _label_enrolments(records: Records, semester: str) -> DataFrame:
    """Return enrolments through ``semester``. Only earlier semesters get a training ``label``."""
    df = records.enrolments.filter(col("semester") <= semester)
    df = lookup_join(
        df, records.students.select("student_id", "date_of_birth"), ["student_id"]
    )
    df = lookup_join(
        df, records.courses.select("course_id", "department"), ["course_id"]
    )
    return df.withColumn("is_target", col("semester") == semester).selectExpr(
        "enrolment_id",
        "student_id",
        "department",
        "semester",
        "enrolment_date",
        "datediff(enrolment_date, date_of_birth) / 365.25D AS age",
        "is_target",
        f"if(is_target, NULL, {_LABEL}) AS label",
        f"{_LABEL} = 1 AS withdrew",
    )


def _with_features(
    enrolments: DataFrame, overall_rate: float, scratch: Scratch
) -> DataFrame:
    median_days = enrolments.groupBy("semester").agg(
        expr("median(unix_date(enrolment_date)) AS usual_day")
    )
    df = lookup_join(enrolments, scratch.keep(median_days), ["semester"])
    for key, prior in PRIOR_ENROLMENTS.items():
        rates = scratch.keep(
            _historical_withdrawal_rates(enrolments, key, prior, overall_rate)
        )
        df = lookup_join(df, rates, [key, "semester"], nulls_match=True)
    return df.withColumn("features", expr(f"array({', '.join(_FEATURES)})"))


def _build_examples(df: DataFrame) -> DataFrame:
    """Select the enrolments to score and the labelled enrolments to train on."""
    examples = df.filter("is_target OR label IS NOT NULL")
    return examples.select("enrolment_id", "is_target", "label", "withdrew", "features")


def _historical_withdrawal_rates(
    enrolments: DataFrame, key: str, prior: int, overall_rate: float
) -> DataFrame:
    """Compute enrolment count and log(smoothed past rate / overall rate) per key and semester."""
    semester_counts = enrolments.groupBy(key, "semester").agg(
        expr(f"count(*) AS {key}_load"),
        expr("count(label) AS outcomes"),
        expr("count_if(label = 1) AS withdrawals"),
    )
    window = (
        Window.partitionBy(key)
        .orderBy("semester")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    withdrawals, outcomes = (
        F.sum(name).over(window) for name in ("withdrawals", "outcomes")
    )
    log_ratio = log((withdrawals / overall_rate + prior) / (outcomes + prior))
    return semester_counts.select(
        key,
        "semester",
        f"{key}_load",
        coalesce(log_ratio, lit(0.0)).alias(f"{key}_record"),
    )
