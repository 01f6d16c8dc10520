"""Stages that buffer rows in memory scale their task count with row count without changing results."""

from __future__ import annotations

import pytest

from termstar.operators import sizing
from termstar.queries import QUERIES
from tests import campus
from tests.support import (
    assert_matches_reference,
    largest_task_share,
    task_metrics,
    write_extracts,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)


def test_repeated_charge_runs_has_bounded_task_size(spark, tmp_path):
    tables = campus.generate_large_extract(500)
    query = QUERIES["repeated_charge_runs"]
    days = ["01", "04", "08", "12", "12", "20"]
    tables["payments"] += [
        (10_000 + n, n % 250, 50, f"2020-03-{days[n // 250]}", "10", None)
        for n in range(1_500)
    ]
    input_dir = write_extracts(tmp_path, tables)
    charge_runs_df = query(spark, input_dir)
    assert_matches_reference(query, input_dir, charge_runs_df.toArrow())
    assert largest_task_share(charge_runs_df) < 0.1


def test_revenue_rollup_student_count_has_bounded_task_size(spark, tmp_path):
    tables = campus.generate_large_extract(1_000)
    query = QUERIES["department_revenue_rollup"]
    tables["enrolments"] += [
        (10_000 + n, n % 2, 53, "2020-03-01", f"202{n % 3}S1", "ACTIVE")
        for n in range(30)
    ]
    input_dir = write_extracts(tmp_path, tables)
    results = []
    rollup_df = query(spark, input_dir)
    tasks = task_metrics(
        spark, tmp_path / "log", lambda: results.append(rollup_df.toArrow())
    )
    assert_matches_reference(query, input_dir, *results)
    max_shuffle_records = max(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert max_shuffle_records <= len(tables["enrolments"])


def test_student_credit_load_has_bounded_task_size(spark, tmp_path):
    tables = campus.generate_large_extract(1_000)
    query = QUERIES["student_credit_load"]
    tables["enrolments"] += [
        (10_000 + n, *tables["enrolments"][0][1:]) for n in range(300)
    ]
    input_dir = write_extracts(tmp_path, tables)
    credit_loads_df = query(spark, input_dir)
    assert_matches_reference(query, input_dir, credit_loads_df.toArrow())
    assert largest_task_share(credit_loads_df) < 0.1


def test_course_recommendations_has_bounded_task_size(spark, tmp_path):
    input_dir = write_extracts(tmp_path, campus.generate_large_extract(200))
    recommendations_df = QUERIES["course_recommendations"](spark, input_dir)
    assert sorted(map(tuple, recommendations_df.collect())) == [
        (n, 1, 53, 0.0) for n in range(200)
    ]
    assert largest_task_share(recommendations_df) < 0.1
