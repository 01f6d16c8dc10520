"""Tests for the number of rows the load jobs shuffle, measured on a large synthetic dataset."""

from __future__ import annotations

import pytest
from termstar.plans import ingest, normalised
from termstar.sources.csv_delivery import read_delivery
from termstar.streaming import jobs, star
from termstar.tables import PAYMENTS, Table
from tests import campus, support
from tests.support import rows_shuffled, values

CROWDED_DATASET = campus.generate_large_extract(1_000)
PAYMENT_ROW_COUNT = len(CROWDED_DATASET["payments"])


@pytest.fixture
def shuffled(spark, tmp_path):
    return lambda job: rows_shuffled(spark, tmp_path / "log", job)


def test_load_shuffles_each_payment_once(spark, store, shuffled):
    extract = support.raw_extract(spark, CROWDED_DATASET)
    assert (
        shuffled(lambda: normalised.load_normalised(store, extract, [PAYMENTS]))
        < 2 * PAYMENT_ROW_COUNT
    )
    assert values(store.current().read(PAYMENTS), "payment_id") == list(
        range(PAYMENT_ROW_COUNT)
    )


def test_multiline_csv_parsing_shuffles_each_line_once(spark, tmp_path, shuffled):
    location = support.write_csv_delivery(tmp_path / "in", CROWDED_DATASET)
    delivery = read_delivery(spark, location, multiline=True)
    assert shuffled(lambda: delivery.payments) < 1.1 * PAYMENT_ROW_COUNT
    assert delivery.payments.count() == PAYMENT_ROW_COUNT + 1


def test_stage_delivery_does_not_shuffle_records(store, tmp_path, shuffled):
    draft = store.draft()
    location = support.write_csv_delivery(tmp_path / "in", CROWDED_DATASET)
    assert (
        shuffled(
            lambda: ingest.stage_delivery(draft, location, normalised.LoadOptions())
        )
        < 100
    )
    assert ingest.read_staged_delivery(draft).payments.count() == PAYMENT_ROW_COUNT


def test_streaming_join_output_is_written_without_extra_shuffle(
    store, tmp_path, shuffled
):
    for name in ("enrolments", "payments"):
        support.write_rows(
            tmp_path / "in" / name / "0.parquet", name, CROWDED_DATASET[name]
        )
    feed = jobs.Feed(str(tmp_path / "in"), store)
    assert (
        shuffled(lambda: jobs.JOBS["fact"](feed).awaitTermination())
        < 3.5 * PAYMENT_ROW_COUNT
    )
    assert values(star.read_streamed_fact(store.current()), "payment_id") == list(
        range(PAYMENT_ROW_COUNT)
    )
