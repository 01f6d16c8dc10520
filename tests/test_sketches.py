"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from termstar.reports import queries, sketches
from tests.awkward import generate_edge_case_tables
from tests.support import query_reference_rows, collect_rows, write_extracts


@pytest.fixture(scope="module", params=["awkward", "realistic"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "realistic":
        return str(data_dir / "sf0.1")
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


def test_approx_distinct_students_is_within_five_percent(spark, folder):
    counts_sql = """SELECT
            ['department_semester', 'department', 'semester', 'all'][
                grouping(department, semester) + 1
            ],
            department,
            semester,
            count(*),
            count(DISTINCT student_id)
        FROM accepted_enrolments JOIN accepted_courses USING (course_id)
        GROUP BY CUBE (department, semester)"""
    expected = {row[:-1]: row[-1] for row in query_reference_rows(folder, counts_sql)}
    result = collect_rows(queries.approx_distinct_students(spark, folder))
    assert {row[:-1]: row[-1] for row in result} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    amounts_sql = """SELECT year(payment_date), list(amount ORDER BY amount) FROM cleaned_payments
        WHERE payment_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    amounts_by_year = dict(query_reference_rows(folder, amounts_sql))
    result = collect_rows(queries.approx_payment_quantiles(spark, folder))
    assert len(result) == len(amounts_by_year) * len(sketches.PERCENTILES)
    for year, percentile, count, amount in result:
        lower_rank = bisect_left(amounts_by_year[year], amount)
        upper_rank = bisect_right(amounts_by_year[year], amount)
        assert count == len(amounts_by_year[year]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * count - 1


def test_heavy_hitters_include_all_frequent_courses_and_exclude_rare_ones(
    spark, folder
):
    counts_sql = "SELECT course_id, count(*) FROM payments WHERE course_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(query_reference_rows(folder, counts_sql))
    total = sum(exact_counts.values())
    estimates = dict(collect_rows(queries.approx_heavy_courses(spark, folder)))
    assert {
        course for course in exact_counts if exact_counts[course] >= 0.005 * total
    } <= set(estimates)
    for course, estimate in estimates.items():
        assert exact_counts[course] >= 0.0025 * total
        assert estimate == pytest.approx(exact_counts[course], abs=0.001 * total)


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    payments_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "if(id % 200 = 0, -1, id) AS course_id"
    )
    assert dict(
        collect_rows(sketches.find_heavy_hitter_courses(payments_df))
    ) == pytest.approx({-1: 1_000}, abs=200)
