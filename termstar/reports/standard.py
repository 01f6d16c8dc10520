"""The six standard reports, built from a stored star schema or directly from validated records.

The reports count and sum fact rows, so join fan-out affects them: an enrolment paid in instalments
is counted multiple times, as is a payment that matches several enrolments. The audits quantify this.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr, lit

from termstar import matching
from termstar.functions.calendar import date_key
from termstar.functions.money import total
from termstar.operators.frames import union_labelled
from termstar.session import run_concurrently
from termstar.sources.extracts import Records
from termstar.sources.scratch import Scratch
from termstar.sources.store import Snapshot, TableStore
from termstar.tables import DIM_COURSE, FACT_ENROLMENTS, TOTAL_TYPE, Table, plain_fields

TOP_COURSES = 5


@dataclass(frozen=True)
class Facts:
    """Input DataFrames for the standard reports.

    ``rows`` has the fact table's keys, ``semester`` and ``payment_amount``, and each row represents
    ``fact_rows`` fact table rows. ``totals`` holds the same data, but may be pre-aggregated across
    students and to monthly grain. ``courses`` maps each ``course_key`` to its code and name.
    """

    rows: DataFrame
    totals: DataFrame
    courses: DataFrame

    @classmethod
    def stored(cls, snapshot: Snapshot) -> Facts:
        fact_df = snapshot.read(FACT_ENROLMENTS).withColumn("fact_rows", lit(1))
        return cls(fact_df, fact_df, snapshot.read(DIM_COURSE))

    @classmethod
    def of(cls, records: Records) -> Facts:
        """Build facts at enrolment grain from the records, using their natural keys."""
        fact_df = (
            matching.enrolment_totals(records)
            .withColumnsRenamed(
                {"student_id": "student_key", "course_id": "course_key"}
            )
            .withColumn("date_key", date_key("enrolment_date"))
        )
        return cls(
            fact_df,
            fact_df,
            records.courses.withColumnRenamed("course_id", "course_key"),
        )

    def summed(self, scratch: Scratch) -> Facts:
        """Return a copy with ``totals`` pre-aggregated, so that several reports share one scan."""
        month_key = expr("date_key - date_key % 100 + 1 AS date_key")
        sum_exprs = [
            F.sum(name).alias(name) for name in ("fact_rows", "payment_amount")
        ]
        totals_df = self.rows.groupBy("semester", "course_key", month_key).agg(
            *sum_exprs
        )
        return replace(self, totals=scratch.keep(totals_df))


def enrolments_per_semester(facts: Facts) -> DataFrame:
    """Count the fact rows in each semester."""
    counts_df = facts.totals.groupBy("semester").agg(
        F.sum("fact_rows").alias("total_enrolments")
    )
    return counts_df.orderBy("semester")


def revenue_per_course(facts: Facts) -> DataFrame:
    """Return revenue per course in descending order."""
    return _course_revenue(facts).orderBy(desc("total_revenue"), "course_code")


def average_student_load(facts: Facts) -> DataFrame:
    """Return the mean number of fact rows per student enrolled in each semester."""
    avg_load = F.sum("fact_rows") / count_distinct("student_key")
    avg_load_df = facts.rows.groupBy("semester").agg(
        avg_load.alias("avg_courses_per_student")
    )
    return avg_load_df.orderBy("semester")


def monthly_revenue(facts: Facts) -> DataFrame:
    """Return revenue by enrolment month, derived from the date key to avoid a dimension join."""
    monthly_df = facts.totals.groupBy(
        expr("int(date_key div 10000) AS year"),
        expr("int(date_key div 100 % 100) AS month"),
    ).agg(total("payment_amount").alias("total_revenue"))
    month_name = expr("monthname(make_date(year, month, 1)) AS month_name")
    return monthly_df.select("year", "month", month_name, "total_revenue").orderBy(
        "year", "month"
    )


def top_courses_by_revenue(facts: Facts, count: int = TOP_COURSES) -> DataFrame:
    """Return the top courses by revenue, with their rank. Course code breaks ties at the cutoff.

    Ranking after the limit is safe because every course with higher revenue is also in the result.
    """
    order_by = [desc("total_revenue"), "course_code", "course_name"]
    top_courses_df = _course_revenue(facts).orderBy(*order_by).limit(count)
    rank = F.rank().over(Window.orderBy(desc("total_revenue")))
    return top_courses_df.withColumn("revenue_rank", rank).orderBy(*order_by)


def course_rank_in_semester(facts: Facts) -> DataFrame:
    """Rank all courses by revenue within each semester."""
    rank = F.rank().over(Window.partitionBy("semester").orderBy(desc("total_revenue")))
    ranked_df = _course_revenue(facts, "semester").withColumn(
        "revenue_rank_in_semester", rank
    )
    return ranked_df.orderBy("semester", "revenue_rank_in_semester", "course_code")


def _report_table(name: str, **sql_types: str) -> Table:
    return Table(name, plain_fields(**sql_types))


_COURSE_REVENUE = {
    "course_code": "string",
    "course_name": "string",
    "total_revenue": TOTAL_TYPE,
}

REPORT_SUITE: dict[Table, Callable[[Facts], DataFrame]] = {
    _report_table(
        "enrolments_per_semester", semester="string", total_enrolments="bigint"
    ): enrolments_per_semester,
    _report_table("revenue_per_course", **_COURSE_REVENUE): revenue_per_course,
    _report_table(
        "average_student_load", semester="string", avg_courses_per_student="double"
    ): average_student_load,
    _report_table(
        "monthly_revenue",
        year="int",
        month="int",
        month_name="string",
        total_revenue=TOTAL_TYPE,
    ): monthly_revenue,
    _report_table(
        "top_five_courses_by_revenue", **_COURSE_REVENUE, revenue_rank="int"
    ): top_courses_by_revenue,
    _report_table(
        "course_rank_in_semester",
        semester="string",
        **_COURSE_REVENUE,
        revenue_rank_in_semester="int",
    ): course_rank_in_semester,
}


def refresh_reports(warehouse: TableStore, report_store: TableStore) -> Snapshot:
    """Overwrite all six reports, each in its own folder, from a single warehouse snapshot."""
    snapshot = warehouse.current()
    draft = report_store.draft()
    with Scratch(draft.spark) as scratch:
        facts = Facts.stored(snapshot).summed(scratch)
        run_concurrently(
            draft.spark,
            lambda report: draft.replace(report, REPORT_SUITE[report](facts)),
            REPORT_SUITE,
        )
    return draft.publish(warehouse_version=snapshot.version)


def report_totals(snapshot: Snapshot) -> DataFrame:
    """Return control totals for each stored report: row count and, where present, revenue."""

    def compute_totals(report: Table) -> DataFrame:
        revenue_sql = (
            "sum(total_revenue)" if "total_revenue" in report.columns else "NULL"
        )
        return snapshot.read(report).selectExpr(
            "count(*) AS row_count",
            f"CAST({revenue_sql} AS {TOTAL_TYPE}) AS total_revenue",
        )

    return union_labelled(
        "report", {report.name: compute_totals(report) for report in REPORT_SUITE}
    )


def _course_revenue(facts: Facts, *group_cols: str) -> DataFrame:
    """Sum revenue by course code and name, pre-aggregating by key to reduce the join input."""
    revenue_df = facts.totals.groupBy(*group_cols, "course_key").agg(
        F.sum("payment_amount").alias("revenue")
    )
    return (
        revenue_df.join(facts.courses, "course_key")
        .groupBy(*group_cols, "course_code", "course_name")
        .agg(total("revenue").alias("total_revenue"))
    )
