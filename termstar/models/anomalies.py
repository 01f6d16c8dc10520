"""Score payments for anomalies in amount and timing.

A payment's *peer group* is all payments for the same course and student type: ``home`` (from the
most common country), ``international`` or ``unknown``. Amounts are bucketed relative to the peer
group median, and timing is bucketed by days since enrolment. The rarer a bucket is within the peer
group, the higher the score. Buckets suit fees better than a mean and standard deviation because the
distribution is multimodal, with separate peaks for full payments, instalments and refunds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, log10, when

from termstar import matching
from termstar.operators.joins import lookup_join
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.tables import ACCOUNT_KEY

# Smoothing pseudocount added to each peer group, following the overall bucket distribution.
PRIOR_PAYMENTS = 20

# Scores are -log10 of a relative frequency, so this threshold flags a few payments per thousand.
REVIEW_SCORE = 4.5

# Use three decimal places because the median of two amounts can end in half a cent.
_MEDIAN = "decimal(13,3)"

_PEER_GROUP_COLUMNS = ("course_id", "student_kind")

# Two buckets per doubling separate payments of a quarter, a third, a half and the full fee.
_RELATIVE_SIZE = "rint(2 * log2(abs(double(amount)) / double(usual_amount)))"

# Amount buckets are around 1000 for charges, around -1000 for refunds, and 0 for zero amounts.
# Timing bucket -1 is for payments with no matching enrolment.
_BUCKET_EXPRESSIONS = {
    "amount": f"int(coalesce(sign(amount) * (1000 + {_RELATIVE_SIZE}), 0))",
    "timing": "int(coalesce(log2(days_after_enrolment + 1), -1))",
}


def score_payments(records: Records, scratch: Scratch) -> DataFrame:
    """Return each payment with its ``anomaly_score``, both score components and input features."""
    payments = scratch.keep(_build_payment_features(records))
    with_medians = lookup_join(
        payments, scratch.keep(_median_peer_amounts(payments)), _PEER_GROUP_COLUMNS
    )
    bucket_columns = {
        f"{feature}_band": F.expr(expr) for feature, expr in _BUCKET_EXPRESSIONS.items()
    }
    bucketed = with_medians.withColumns(bucket_columns)
    group_keys = [*_PEER_GROUP_COLUMNS, *bucket_columns]
    rarity_scores = scratch.keep(
        _with_rarity_scores(bucketed.groupBy(group_keys).count()).drop("count")
    )
    return lookup_join(bucketed, rarity_scores, group_keys).selectExpr(
        *payments.columns,
        "usual_amount",
        "amount_surprise",
        "timing_surprise",
        "amount_surprise + timing_surprise AS anomaly_score",
        f"amount_surprise + timing_surprise >= {REVIEW_SCORE} AS needs_review",
    )


def _build_payment_features(records: Records) -> DataFrame:
    """Return each payment with its student type and days since the latest matching enrolment."""
    country_counts = (
        records.students.filter("country IS NOT NULL").groupBy("country").count()
    )
    home_countries = [
        row.country for row in country_counts.orderBy(desc("count"), "country").take(1)
    ]
    student_type = (
        when(isnull("country"), "unknown")
        .when(col("country").isin(home_countries), "home")
        .otherwise("international")
    )
    student_types = records.students.select(
        "student_id", student_type.alias("student_kind")
    )
    return lookup_join(
        matching.payment_matches(records), student_types, ["student_id"]
    ).selectExpr(
        "payment_id",
        *ACCOUNT_KEY,
        "payment_date",
        "amount",
        "student_kind",
        "datediff(payment_date, latest_enrolment.enrolment_date) AS days_after_enrolment",
    )


def _median_peer_amounts(payments: DataFrame) -> DataFrame:
    """Compute the exact median of non-zero absolute amounts per peer group from value counts."""
    amount_counts = (
        payments.filter("amount != 0")
        .groupBy(*_PEER_GROUP_COLUMNS, F.abs("amount").alias("size"))
        .count()
    )
    peer_window = Window.partitionBy(*_PEER_GROUP_COLUMNS)
    cumulative_counts = amount_counts.withColumns(
        {
            "reached": F.sum("count").over(peer_window.orderBy("size")),
            "total": F.sum("count").over(peer_window),
        }
    )
    lower, upper = (
        f"min(size) FILTER (WHERE 2 * reached {op} total)" for op in (">=", ">")
    )
    median = F.expr(f"CAST(({lower} + {upper}) / 2 AS {_MEDIAN}) AS usual_amount")
    return cumulative_counts.groupBy(*_PEER_GROUP_COLUMNS).agg(median)


def _with_rarity_scores(bucket_counts: DataFrame) -> DataFrame:
    """Add leave-one-out rarity scores to the payment counts per peer group and bucket.

    The input has only a few rows per course, regardless of the number of payments.
    """

    def count_payments_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*columns))

    for feature in _BUCKET_EXPRESSIONS:
        bucket_column = f"{feature}_band"
        prior = count_payments_by("student_kind", bucket_column) / count_payments_by(
            "student_kind"
        )
        smoothed_frequency = (
            count_payments_by(*_PEER_GROUP_COLUMNS, bucket_column)
            - 1
            + PRIOR_PAYMENTS * prior
        ) / (count_payments_by(*_PEER_GROUP_COLUMNS) - 1 + PRIOR_PAYMENTS)
        bucket_counts = bucket_counts.withColumn(
            f"{feature}_surprise", F.abs(log10(smoothed_frequency))
        )
    return bucket_counts
