"""Approximate aggregates based on sketches whose size doesn't grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from termstar.functions import cleaning
from termstar.operators.frames import select_with_pushdown_barrier
from termstar.operators.joins import lookup_join
from termstar.sources.extracts import Records
from termstar.tables import AMOUNT_TYPE, Table, plain_fields

# 2**14 HyperLogLog registers: at most 8 KB per sketch, with a standard error below 1%.
REGISTER_BITS = 14

PERCENTILES = (1, 25, 50, 75, 90, 99)

# A percentile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000

# A course with at least this share of the rows is a heavy hitter. The sketch tracks enough courses
# to keep each count's error below a tenth of that share, regardless of row order.
HEAVY_HITTER_SHARE = 0.005
TRACKED_COURSES = 10_000

STUDENT_SKETCHES = Table(
    "student_sketches",
    plain_fields(
        department="string", semester="string", enrolments="bigint", students="binary"
    ),
)


def build_student_sketches(records: Records) -> DataFrame:
    """Build a mergeable HLL sketch of the enrolled students for each department and semester."""
    departments_df = records.courses.select("course_id", "department")
    return (
        lookup_join(records.enrolments, departments_df, ["course_id"])
        .groupBy("department", "semester")
        .agg(
            count("*").alias("enrolments"),
            hll_sketch_agg("student_id", REGISTER_BITS).alias("students"),
        )
    )


def estimate_distinct_students(sketches_df: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct students by department, semester, both and overall."""
    scope_sql = "elt(int(grouping_id()) + 1, 'department_semester', 'department', 'semester', 'all')"
    return (
        sketches_df.cube("department", "semester")
        .agg(
            expr(scope_sql).alias("scope"),
            F.sum("enrolments").alias("enrolments"),
            hll_sketch_estimate(hll_union_agg("students")).alias("approx_students"),
        )
        .select("scope", "department", "semester", "enrolments", "approx_students")
    )


def estimate_payment_quantiles(raw_payments: DataFrame) -> DataFrame:
    """Estimate yearly percentiles of all parseable amounts, before any validation.

    Amounts are converted to integer cents, which the sketch returns without loss of precision.
    """
    parsed_df = select_with_pushdown_barrier(
        raw_payments,
        year(cleaning.to_date("payment_date")).alias("year"),
        (cleaning.to_amount("amount") * 100).cast("bigint").alias("cents"),
    ).dropna()
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    yearly_df = parsed_df.groupBy("year").agg(
        count("*").alias("payment_count"),
        percentile_approx("cents", probabilities, RANK_ACCURACY).alias("quantiles"),
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    return yearly_df.select(
        "*", explode(percentile_map).alias("percentile", "cents")
    ).selectExpr(
        "year",
        "percentile",
        "payment_count",
        f"CAST(cents * 0.01 AS {AMOUNT_TYPE}) AS approx_amount",
    )


def find_heavy_hitter_courses(raw_payments: DataFrame) -> DataFrame:
    """Find the most frequent courses in a raw payment extract, with approximate row counts.

    The threshold is 20% below ``HEAVY_HITTER_SHARE`` so count errors cannot cause false negatives.
    """
    threshold = 0.8 * HEAVY_HITTER_SHARE
    top_k_df = raw_payments.filter("course_id IS NOT NULL").selectExpr(
        "count(*) AS all_rows",
        f"approx_top_k(course_id, {round(2 / threshold)}, {TRACKED_COURSES}) AS frequent",
    )
    return (
        top_k_df.select(
            "all_rows", inline("frequent").alias("course_id", "approx_rows")
        )
        .filter(f"approx_rows >= {threshold} * all_rows")
        .drop("all_rows")
    )
