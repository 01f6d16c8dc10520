"""Tests for graph analyses and models: brute-force checks on edge cases, and holdout accuracy."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from termstar.models import anomalies, queries, suggestions
from termstar.quality.acceptance import AcceptedRecords
from tests import campus
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    query_reference_rows,
    collect_rows,
    raw_extract,
    write_extracts,
)

HOLDOUT_SEMESTER = queries.LATEST_SEMESTER


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def other_future(awkward, tmp_path_factory):
    """Write the same accepted history as ``awkward``, with different holdout data."""
    tables = dict(generate_edge_case_tables())
    tables["enrolments"] = query_reference_rows(
        awkward,
        f"""SELECT * REPLACE (
            enrolment_date::VARCHAR AS enrolment_date,
            if(semester = '{HOLDOUT_SEMESTER}', 'WITHDRAWN', status) AS status
        ) FROM accepted_enrolments
        UNION ALL SELECT 50000 + rowid, student_id, 1, '2024-03-01', '2024S1', 'WITHDRAWN'
        FROM (SELECT student_id, row_number() OVER () AS rowid FROM accepted_students)""",
    )
    return write_extracts(tmp_path_factory.mktemp("other_future"), tables)


@pytest.fixture(scope="module")
def only_past(awkward, tmp_path_factory):
    """Write the same accepted history as ``awkward``, with only pre-holdout enrolments."""
    history_sql = f"""SELECT * REPLACE (enrolment_date::VARCHAR AS enrolment_date)
        FROM accepted_enrolments WHERE semester < '{HOLDOUT_SEMESTER}'"""
    tables = {
        **generate_edge_case_tables(),
        "enrolments": query_reference_rows(awkward, history_sql),
    }
    return write_extracts(tmp_path_factory.mktemp("only_past"), tables)


@pytest.fixture(scope="module")
def realistic(data_dir):
    return str(data_dir / "sf0.1")


def load_course_histories(folder):
    """Return each student's set of courses by semester."""
    histories = defaultdict(lambda: defaultdict(set))
    enrolments_sql = "SELECT student_id, semester, course_id FROM accepted_enrolments ORDER BY semester"
    for student, semester, course in query_reference_rows(folder, enrolments_sql):
        histories[student][semester].add(course)
    return histories


def count_course_transitions(histories):
    """Count the students who moved from one course to another in their next enrolled semester."""
    weights = Counter()
    for semesters in histories.values():
        transitions = {
            edge
            for semester_pair in pairwise(semesters.values())
            for edge in product(*semester_pair)
        }
        weights.update(
            (source, target) for source, target in transitions if source != target
        )
    return weights


def test_pathway_rank_satisfies_page_rank_equations_for_transition_counts(
    spark, awkward
):
    result = (
        queries.course_pathway_rank(spark, awkward).toPandas().sort_values("course_id")
    )
    course_rows = query_reference_rows(
        awkward, "SELECT DISTINCT course_id FROM accepted_enrolments ORDER BY ALL"
    )
    courses = [course for (course,) in course_rows]
    transitions = count_course_transitions(load_course_histories(awkward))
    weights = np.array(
        [[transitions[source, target] for target in courses] for source in courses]
    )
    assert list(result.course_id) == courses
    assert list(result.inflow) == list(weights.sum(axis=0))
    assert list(result.outflow) == list(weights.sum(axis=1))
    weights[weights.sum(axis=1) == 0] = 1
    incoming_rank = result.score.to_numpy() @ (
        weights / weights.sum(axis=1, keepdims=True)
    )
    assert list(result.score) == pytest.approx(
        0.15 / len(courses) + 0.85 * incoming_rank, abs=1e-9
    )


def test_recommendations_match_brute_force_top_five(spark, awkward, only_past):
    enrolments = load_course_histories(only_past)
    histories = {
        student: set().union(*semesters.values())
        for student, semesters in enrolments.items()
    }
    student_counts = Counter(c for history in histories.values() for c in history)
    transitions = count_course_transitions(enrolments)
    catalogue = {
        course
        for (course,) in query_reference_rows(
            only_past, "SELECT course_id FROM accepted_courses"
        )
    }

    def compute_score(student, course):
        *_, latest_courses = enrolments[student].values()
        confidences = (
            transitions[c, course]
            / (student_counts[c] + suggestions.RULE_PRIOR_STUDENTS)
            for c in latest_courses
        )
        popularity = (
            suggestions.POPULARITY_WEIGHT
            * student_counts[course]
            / (max(student_counts.values()) + 1)
        )
        return popularity + sum(
            confidence
            for confidence in confidences
            if confidence >= suggestions.RULE_CONFIDENCE
        )

    result = (
        queries.course_recommendations(spark, awkward)
        .toPandas()
        .sort_values("position")
    )
    for student, history in histories.items():
        top_scores = sorted(
            (compute_score(student, course) for course in catalogue - history),
            reverse=True,
        )[:5]
        student_rows = result[result.student_id == student]
        assert list(student_rows.position) == list(range(1, len(top_scores) + 1))
        assert len(set(student_rows.course_id) - history) == len(top_scores)
        assert list(student_rows.score) == pytest.approx(top_scores, abs=1e-5)
        assert [
            compute_score(student, course) for course in student_rows.course_id
        ] == pytest.approx(top_scores, abs=1e-5)


def test_recommendations_outperform_popularity_baseline(spark, realistic):
    histories, holdout_courses = {}, {}
    for student, semesters in load_course_histories(realistic).items():
        history = {
            c
            for semester, courses in semesters.items()
            if semester < HOLDOUT_SEMESTER
            for c in courses
        }
        if history:
            histories[student], holdout_courses[student] = (
                history,
                semesters[HOLDOUT_SEMESTER] - history,
            )
    student_counts = Counter(
        course for history in histories.values() for course in history
    )
    popular_courses = sorted(
        student_counts, key=lambda course: (-student_counts[course], course)
    )
    baseline_hits = sum(
        not holdout_courses[student].isdisjoint(
            [course for course in popular_courses if course not in history][:5]
        )
        for student, history in histories.items()
        if holdout_courses[student]
    )
    recommendations = collect_rows(
        queries.course_recommendations(spark, realistic), "student_id", "course_id"
    )
    hits = {
        student
        for student, course in recommendations
        if course in holdout_courses[student]
    }
    assert len(hits) >= 1.5 * baseline_hits > 0


def test_forecast_outperforms_prior_year_baseline(spark, realistic):
    result = queries.course_demand_forecast(spark, realistic).toPandas()
    forecast_error, baseline_error = (
        (result[prediction_col] - result.actual_students).abs().sum()
        for prediction_col in ("forecast_students", "year_before_students")
    )
    assert forecast_error <= 0.98 * baseline_error


def test_forecast_has_no_holdout_leakage(spark, awkward, only_past):
    result, history_only_df = (
        queries.course_demand_forecast(spark, folder) for folder in (awkward, only_past)
    )
    forecast_cols = ("course_id", "forecast_students")
    assert to_multiset(result, *forecast_cols) == to_multiset(
        history_only_df, *forecast_cols
    )
    assert all(
        0 <= students < np.inf for _, students in collect_rows(result, *forecast_cols)
    )
    demand_sql = f"""SELECT
            course_id,
            count(DISTINCT student_id) FILTER (semester = '{HOLDOUT_SEMESTER}'),
            count(DISTINCT student_id) FILTER (semester = '2022S2')
        FROM accepted_enrolments GROUP BY course_id HAVING min(semester) < '{HOLDOUT_SEMESTER}'"""
    assert to_multiset(result.drop("forecast_students")) == to_multiset(
        query_reference_rows(awkward, demand_sql)
    )


def test_withdrawal_risk_meets_auc_and_calibration_thresholds(spark, realistic):
    result = queries.withdrawal_risk_model(spark, realistic).dropna().toPandas()
    ranks = result.risk.rank()
    withdrew = result.withdrew.astype(bool)
    area_under_curve = (ranks[withdrew].mean() - (withdrew.sum() + 1) / 2) / (
        ~withdrew
    ).sum()
    assert area_under_curve >= 0.62
    assert result.risk.mean() == pytest.approx(withdrew.mean(), abs=0.03)


def test_withdrawal_risk_has_no_holdout_leakage(spark, awkward, other_future):
    result, altered_holdout_df = (
        queries.withdrawal_risk_model(spark, folder)
        for folder in (awkward, other_future)
    )
    risks = dict(collect_rows(result, "enrolment_id", "risk"))
    assert risks == pytest.approx(
        dict(collect_rows(altered_holdout_df, "enrolment_id", "risk")), abs=1e-9
    )
    assert all(0 <= risk <= 1 for risk in risks.values())
    outcomes_sql = f"""SELECT
            enrolment_id,
            if(status IN ('WITHDRAWN', 'COMPLETED', 'FAILED'), status = 'WITHDRAWN', NULL)
        FROM accepted_enrolments WHERE semester = '{HOLDOUT_SEMESTER}'"""
    assert to_multiset(result.drop("risk")) == to_multiset(
        query_reference_rows(awkward, outcomes_sql)
    )


def compute_segment_fit_metrics(result: pd.DataFrame) -> tuple[float, float]:
    """Return the fractions of students nearest their own centroid and of variance unexplained."""
    features = result.drop(columns=["student_id", "segment"]).astype(float)
    features["enrolments"] = np.log(features.enrolments)
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(result.segment).mean()
    sq_distances = centroids.apply(
        lambda centroid: ((features - centroid) ** 2).sum(axis=1), axis=1
    )
    sq_errors = (
        (features - features.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    return (sq_errors <= sq_distances.min() + 1e-9).mean(), sq_errors.sum() / (
        features**2
    ).sum().sum()


def test_segments_have_low_within_cluster_variance(spark, realistic):
    result = queries.student_segments(spark, realistic).toPandas()
    nearest_centroid_ratio, unexplained_variance_ratio = compute_segment_fit_metrics(
        result
    )
    assert set(result.segment) == {1, 2, 3, 4, 5}
    assert nearest_centroid_ratio >= 0.95 and unexplained_variance_ratio <= 0.45


def test_segment_features_match_reference(spark, awkward):
    result = queries.student_segments(spark, awkward)
    features_sql = """SELECT
            student_id,
            count(*),
            count(DISTINCT semester),
            avg((status = 'WITHDRAWN')::INT),
            avg((enrolment_id NOT IN (SELECT enrolment_id FROM matches))::INT)
        FROM accepted_enrolments GROUP BY student_id"""
    assert to_multiset(result.drop("segment")) == to_multiset(
        query_reference_rows(awkward, features_sql)
    )
    assert compute_segment_fit_metrics(result.toPandas())[0] >= 0.95


@pytest.mark.parametrize(
    "query",
    [
        queries.course_pathway_rank,
        queries.course_demand_forecast,
        queries.withdrawal_risk_model,
        queries.student_segments,
        queries.payment_anomaly_scores,
    ],
)
def test_models_handle_single_student_and_course(spark, tmp_path, query):
    enrolments = [
        campus.ENROLMENTS[0],
        (2, 7, 50, "2023-08-01", HOLDOUT_SEMESTER, "ACTIVE"),
    ]
    tables = {
        **campus.FIRST_EXTRACT,
        "enrolments": enrolments,
        "payments": campus.PAYMENTS[:1],
    }
    (row,) = collect_rows(query(spark, write_extracts(tmp_path, tables)))
    assert np.isfinite(row[-1])


def test_injected_outliers_get_highest_anomaly_scores(spark, scratch):
    # Domestic students pay 100 and international ones 400, so each fee is an outlier only in the other group.
    countries = {student: "Peru" if student % 3 else "Norway" for student in range(600)}
    fees = {"Peru": "100.00", "Norway": "400.00"}
    outliers = [
        (901, 1, 50, "2022-03-10", "400.00", None),
        (902, 2, 50, "2022-03-10", "-100.00", None),
        (903, 3, 50, "2024-03-10", "400.00", None),
        (904, 4, 50, "2021-03-10", "0", None),
    ]
    tables = {
        "students": [
            (n, "A", "B", None, None, country) for n, country in countries.items()
        ],
        "courses": campus.COURSES,
        "enrolments": [(n, n, 50, "2022-03-01", "2022S1", "ACTIVE") for n in countries],
        "payments": [
            (n, n, 50, "2022-03-10", fees[c], None) for n, c in countries.items()
        ],
    }
    tables["payments"] += outliers
    scores = anomalies.score_payments(
        AcceptedRecords(raw_extract(spark, tables)), scratch
    ).toPandas()
    assert len(scores) == 604
    assert set(scores[scores.anomaly_score > 1].payment_id) == {901, 902, 903, 904}
    assert list(scores[scores.needs_review].payment_id) == [904]


def test_usual_amount_is_exact_median(spark, scratch):
    amounts = {
        50: ["100.00"] * 3,
        51: ["1", "10.01", "-10.02", "999", "0"],
        52: ["5", "7", "7000"],
    }
    course_fees = [
        (course, amount) for course, fees in amounts.items() for amount in fees
    ]
    payments = [
        (n, 7, course, "2022-03-10", fee, None)
        for n, (course, fee) in enumerate(course_fees)
    ]
    records = AcceptedRecords(
        raw_extract(spark, {**campus.FIRST_EXTRACT, "payments": payments})
    )
    medians = dict(
        collect_rows(
            anomalies.score_payments(records, scratch), "course_id", "usual_amount"
        )
    )
    assert medians == {50: 100, 51: Decimal("10.015"), 52: 7}
