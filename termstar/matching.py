"""Match payments to enrolments.

A payment *matches* every enrolment for the same student and course dated on or before the payment.
The fact table has one row per match, plus one row with amount 0 for each unmatched enrolment. Fact
rows therefore grow quadratically for accounts with many enrolments and payments. Only ``fact_rows``
produces the full join; the other functions use running aggregates and take linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termstar.functions.money import coalesce_zero
from termstar.operators.joins import lookup_join
from termstar.operators.range_join import PAIR_SLICE_ROWS, left_join_on_or_after
from termstar.operators.slicing import SlicePlan, plan_skewed_key_slices
from termstar.operators.timeline import TIMELINE_SLICE_ROWS, aggregate_as_of
from termstar.sources.extracts import Records
from termstar.tables import ACCOUNT_KEY, AMOUNT_TYPE, CHILD_TABLES, ENROLMENTS, PAYMENTS

# An aggregate function and the SQL expression it aggregates over a row's matches.
Summary = tuple[Callable[[str], Column], str]


def fact_rows(records: Records, keys: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Left join enrolments to matching payments, adding ``payment_id`` and ``payment_amount``.

    The enrolment's ``status`` is renamed to ``enrolment_status``. ``keys`` may include extra join
    columns in addition to the account key.
    """
    payments = records.unchecked(PAYMENTS).select(
        *keys, "payment_date", "payment_id", "amount"
    )
    slice_plan = _slicing(records, keys, PAIR_SLICE_ROWS)
    return (
        left_join_on_or_after(
            records.enrolments, payments, slice_plan, "enrolment_date", "payment_date"
        )
        .withColumn(
            "payment_amount", F.expr(f"CAST(coalesce(amount, 0) AS {AMOUNT_TYPE})")
        )
        .withColumnRenamed("status", "enrolment_status")
        .drop("payment_date", "amount")
    )


def enrolment_totals(records: Records) -> DataFrame:
    """Return each enrolment with its ``fact_rows`` count and total ``payment_amount``.

    ``first_payment_date`` and ``last_payment_date`` are null for unmatched enrolments.
    """
    totals = _aggregate_matching_payments(
        records,
        fact_rows=(F.sum, "1"),
        payment_amount=(F.sum, "amount"),
        first_payment_date=(F.min, "payment_date"),
        last_payment_date=(F.max, "payment_date"),
    )
    return totals.withColumns(
        {
            "fact_rows": F.expr("coalesce(fact_rows, 1)"),
            "payment_amount": coalesce_zero("payment_amount"),
        }
    )


def first_payments(records: Records) -> DataFrame:
    """Add each enrolment's earliest match as a ``first_payment`` struct, breaking ties by lowest ID."""
    payment_struct = "struct(payment_date, payment_id, payment_method)"
    return _aggregate_matching_payments(records, first_payment=(F.min, payment_struct))


def payment_matches(records: Records) -> DataFrame:
    """Return each payment with its ``enrolments_matched`` count and ``latest_enrolment`` struct.

    The struct holds the latest matching ``enrolment_date`` and the highest ``enrolment_id`` on that
    date. Both columns are null for unmatched payments.
    """
    enrolments = records.unchecked(ENROLMENTS).selectExpr(
        "*",
        "1 AS enrolments_matched",
        "struct(enrolment_date, enrolment_id) AS latest_enrolment",
    )
    return aggregate_as_of(
        records.payments,
        enrolments,
        _slicing(records, ACCOUNT_KEY, TIMELINE_SLICE_ROWS),
        "payment_date",
        "enrolment_date",
        {"enrolments_matched": F.sum, "latest_enrolment": F.max},
        later=False,
    )


def with_unpaid_flag(enrolments: DataFrame, payments: DataFrame) -> DataFrame:
    """Add an ``unpaid`` flag that is true for enrolments with no matching payment."""
    last_payment_dates = payments.groupBy(*ACCOUNT_KEY).agg(
        F.max("payment_date").alias("last_paid")
    )
    return (
        lookup_join(enrolments, last_payment_dates, ACCOUNT_KEY)
        .withColumn("unpaid", F.expr("last_paid IS NULL OR last_paid < enrolment_date"))
        .drop("last_paid")
    )


def _aggregate_matching_payments(
    records: Records, **aggregations: Summary
) -> DataFrame:
    value_exprs = [f"{expr} AS {name}" for name, (_, expr) in aggregations.items()]
    return aggregate_as_of(
        records.enrolments,
        records.unchecked(PAYMENTS).selectExpr("*", *value_exprs),
        _slicing(records, ACCOUNT_KEY, TIMELINE_SLICE_ROWS),
        "enrolment_date",
        "payment_date",
        {name: agg_func for name, (agg_func, _) in aggregations.items()},
        later=True,
    )


def _slicing(records: Records, keys: Sequence[str], slice_rows: int) -> SlicePlan:
    """Plan slices for skewed accounts from the source tables, where IDs may still be strings."""
    id_casts = {name: F.expr(f"try_cast({name} AS bigint)") for name in ACCOUNT_KEY}
    enrolments, payments = (
        records.source[table].withColumns(id_casts) for table in CHILD_TABLES
    )
    return plan_skewed_key_slices(enrolments, payments, keys, slice_rows)
