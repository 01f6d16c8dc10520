"""Tests for physical plans, catching inefficiencies that results on small tables would not reveal."""

from __future__ import annotations

import re

import pytest

from termstar.audits import queries as audits
from termstar.quality import queries as quality
from termstar.reports import queries as reports
from tests import campus
from tests.support import settings, write_extracts

# Simulate production scale, where every table is too large to broadcast.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

MATCHING_QUERIES = [
    reports.enrolments_per_semester,
    reports.revenue_per_course,
    reports.average_student_load,
    reports.monthly_revenue,
    reports.top_five_courses_by_revenue,
    reports.course_rank_in_semester,
    reports.days_to_first_payment,
    audits.payment_fanout_audit,
    audits.double_counted_payments,
]


@pytest.fixture
def plan_of(spark, tmp_path, capsys):
    def explain(query):
        with settings(spark, NO_BROADCAST_CONF):
            query(spark, write_extracts(tmp_path, campus.FIRST_EXTRACT)).explain(
                "formatted"
            )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", MATCHING_QUERIES)
def test_matching_uses_one_shuffle_and_built_in_operators(plan_of, query):
    plan = plan_of(query)
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert (
        len(re.findall(r"hashpartitioning\(student_id#\w+, course_id#\w+, \d+\)", plan))
        == 1
    )
    assert len(re.findall(r"ReadSchema: struct<payment_id", plan)) == 1


def test_top_five_applies_limit_before_ranking(plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.top_five_courses_by_revenue)


def test_null_id_filters_are_pushed_down_and_birth_date_is_pruned(plan_of):
    plan = plan_of(reports.revenue_per_course)
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: struct<(\w+)", plan)
    assert len(scans) >= 4 and all(
        f"IsNotNull({key})" in pushed_filters for pushed_filters, key in scans
    )
    assert "date_of_birth" not in plan


def test_amount_is_parsed_in_one_plan_node(plan_of):
    plan_nodes = plan_of(reports.revenue_per_course).split("\n\n")
    assert sum("RLIKE(amount" in node for node in plan_nodes) == 1


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (quality.clean_amounts, "payment_id:bigint,amount:string"),
        (reports.approx_payment_quantiles, "payment_date:string,amount:string"),
        (reports.approx_heavy_courses, "course_id:bigint"),
    ],
)
def test_profiling_queries_read_only_required_columns(plan_of, query, columns):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of(query)) == [columns]
