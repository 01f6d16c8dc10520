"""Tests for matching on an account too large to materialise its enrolment-payment pairs."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest

from termstar import matching
from termstar.quality.acceptance import AcceptedRecords
from termstar.sources.extracts import Records
from tests import campus
from tests.support import to_multiset, raw_extract

SIZE = 20_000

_RNG = Random(3)

# Sorted (date, id) tuples. Each payment's amount equals its id.
ENROLLED, PAID = (
    sorted(
        (start + timedelta(_RNG.randrange(400)), record_id) for record_id in range(SIZE)
    )
    for start in (date(2022, 1, 20), date(2022, 1, 1))
)


@pytest.fixture(scope="module")
def records(spark):
    """Build the large account with string ids, plus as many payments with a null student id."""
    payments = [(n, 7, 50, str(day), str(n), None) for day, n in PAID]
    tables = {
        **campus.FIRST_EXTRACT,
        "enrolments": [(n, 7, 50, str(day), "2022S1", "ACTIVE") for day, n in ENROLLED],
        "payments": payments + [(n + SIZE, None, *rest) for n, _, *rest in payments],
    }
    raw = raw_extract(spark, tables)

    def read_as_strings(table):
        return raw[table].selectExpr(
            *(f"nvl(string({c}), 'NA') AS {c}" for c in table.columns)
        )

    return AcceptedRecords(Records(read_as_strings))


def test_enrolment_totals_aggregate_payments_on_or_after_enrolment_date(records):
    prefix_sums = list(accumulate((amount for _, amount in PAID), initial=0))
    expected = []
    for day, enrolment_id in ENROLLED:
        start = bisect_left(PAID, (day,))
        date_range = (PAID[start][0], PAID[-1][0]) if start < SIZE else (None, None)
        expected.append(
            (
                enrolment_id,
                max(SIZE - start, 1),
                prefix_sums[-1] - prefix_sums[start],
                *date_range,
            )
        )
    columns = ("fact_rows", "payment_amount", "first_payment_date", "last_payment_date")
    assert to_multiset(
        matching.enrolment_totals(records), "enrolment_id", *columns
    ) == to_multiset(expected)


def test_first_payment_is_lowest_id_on_earliest_date(records):
    payment_ids = [payment_id for _, payment_id in PAID] + [None]
    expected = [
        (enrolment_id, payment_ids[bisect_left(PAID, (day,))])
        for day, enrolment_id in ENROLLED
    ]
    first_payments_df = matching.first_payments(records)
    assert to_multiset(
        first_payments_df, "enrolment_id", "first_payment.payment_id"
    ) == to_multiset(expected)


def test_payment_matches_count_enrolments_on_or_before_payment_date(records):
    expected = []
    for day, payment_id in PAID:
        count = bisect_right(ENROLLED, (day, SIZE))
        expected.append(
            (payment_id, count, ENROLLED[count - 1][1])
            if count
            else (payment_id, None, None)
        )
    columns = ("payment_id", "enrolments_matched", "latest_enrolment.enrolment_id")
    assert to_multiset(matching.payment_matches(records), *columns) == to_multiset(
        expected
    )
