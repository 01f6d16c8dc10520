from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from termstar.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_rows, largest_task_share, settings


def draw_matrix(spark, row_counts: list[int], shards: int) -> np.ndarray:
    senders_df = table(spark, "sender long, count long", enumerate(row_counts))
    matrix_df = communication_matrix(senders_df, shards, seed=1)
    return np.array([quotas for _, quotas in sorted(matrix_df.collect())])


@pytest.mark.parametrize("count, shards", [(1000, 24), (3, 24), (50, 1)])
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, count, shards):
    rows = [(i % 7 or None, EDGE_CASE_TEXTS[i % 5]) for i in range(count)]
    input_df = with_conflicting_columns(
        documents(spark, rows), "row key rank Shard slot"
    )
    sharded_df = shuffle_into_shards(input_df, shards)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "key",
        "rank",
        "a.b c",
        "shard",
        "slot",
    ]
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assignments = sorted((row.slot, row.shard) for row in sharded_rows)
    assert assignments == [divmod(i, shards) for i in range(count)]


def test_shuffle_is_deterministic_and_uncorrelated_with_input_order(spark):
    df = spark.range(0, 6000, numPartitions=5)
    baseline, same_seed, other_seed = (
        np.array(sorted(collect_rows(shuffle_into_shards(df, 6, seed))))
        for seed in (1, 1, 2)
    )
    assert (baseline == same_seed).all()
    assert (baseline[:, 1] == other_seed[:, 1]).mean() == pytest.approx(1 / 6, abs=0.03)
    assert (baseline[1:, 1] == baseline[:-1, 1]).mean() == pytest.approx(
        1 / 6, abs=0.03
    )
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.06


def test_matrix_follows_hypergeometric_distribution(spark):
    matrix = draw_matrix(spark, [6] * 1500, shards=3)
    assert (matrix.sum(axis=0) == 3000).all() and (matrix.sum(axis=1) == 6).all()
    pmf = [
        math.comb(3000, k) * math.comb(6000, 6 - k) / math.comb(9000, 6)
        for k in range(7)
    ]
    for column in matrix.T:
        expected = 1500 * np.array(pmf)
        assert (
            (np.bincount(column, minlength=7) - expected) ** 2 / expected
        ).sum() < 25


def test_matrix_is_exact_for_billions_of_rows(spark):
    row_counts = [3 * 10**9, 1, 2 * 10**9]
    matrix = draw_matrix(spark, row_counts, shards=2)
    assert matrix.sum(axis=1).tolist() == row_counts
    assert matrix.sum(axis=0).tolist() == [2_500_000_001, 2_500_000_000]
    assert 0 < abs(matrix[0, 0] - 1_500_000_000) < 100_000


def test_single_shard_of_duplicates_avoids_task_skew(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = shuffle_into_shards(documents(spark, [(1, "same")] * 3000), 1)
        assert largest_task_share(sharded_df) < 0.3


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(20), 3)
    write_shards(sharded_df, str(tmp_path / "out"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out")), "id", "shard", "slot"
    ) == to_multiset(sharded_df)
    assert len(list((tmp_path / "out").glob("shard=*"))) == 3


def test_handles_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 24).isEmpty()
