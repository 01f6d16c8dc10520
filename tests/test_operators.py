"""Brute-force checks of the operators on skewed data, where one key has at least a third of the rows."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from termstar.operators import slicing
from termstar.operators.changes import find_new_rows
from termstar.operators.cooccurrence import count_cooccurrences, explode_pairs
from termstar.operators.dedupe import is_skewed, keep_first_per_key, flag_first_per_key
from termstar.operators.graph import connected_components, page_rank
from termstar.operators.itemsets import frequent_itemsets
from termstar.operators.joins import (
    anti_join,
    lookup_join,
    filter_by_key_ranges,
    semi_join,
)
from termstar.operators.numbering import (
    add_row_numbers,
    rank_descending,
    add_row_number_and_lag,
)
from termstar.operators.slicing import SlicePlan, plan_skewed_key_slices
from termstar.operators.timeline import aggregate_as_of
from tests.support import (
    to_multiset,
    create_df,
    collect_rows,
    largest_task_share,
    settings,
    values,
)

# Makes Spark treat a few thousand rows as it would treat a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def generate_skewed_rows(seed, count, days=range(30)):
    """Generate (key, day, row id) tuples. About half have key 0 and a tenth have key 1."""
    rng = Random(seed)
    keys = rng.choices(range(202), [250, 50, *[1] * 200], k=count)
    return [(key, rng.choice(days), row_id) for row_id, key in enumerate(keys)]


@pytest.fixture(params=["whole", "sliced", "only the largest sliced"])
def sides(request, spark, monkeypatch):
    """Return both sides of a join as lists and as DataFrames, plus a slice plan."""
    left = generate_skewed_rows(1, 400, range(35))
    right = generate_skewed_rows(2, 500)
    left, right = left + left[:20], right + right[:20]
    dfs = create_df(spark, "key opened a", left), create_df(spark, "key paid b", right)
    if request.param == "whole":
        return left, right, dfs, SlicePlan(["key"])
    if request.param != "sliced":
        monkeypatch.setattr(slicing, "MAX_SLICED_KEYS", 1)
    plan = plan_skewed_key_slices(*dfs, ["key"], slice_rows=16)
    assert values(plan.counts, "key") == ([0, 1] if request.param == "sliced" else [0])
    return left, right, dfs, plan


@pytest.mark.parametrize("later", [True, False])
def test_aggregate_as_of_matches_brute_force_join(sides, later):
    left, right, (probes_df, events_df), plan = sides
    expected = []
    for key, day, a in left:
        matches = [
            b
            for k, event_day, b in right
            if k == key and (event_day >= day if later else event_day <= day)
        ]
        expected.append(
            (key, day, a, *((sum(matches), max(matches)) if matches else (None, None)))
        )
    events_df = events_df.withColumn("top", col("b"))
    aggregates = {"b": F.sum, "top": F.max}
    totals_df = aggregate_as_of(
        probes_df, events_df, plan, "opened", "paid", aggregates, later=later
    )
    assert to_multiset(totals_df) == to_multiset(expected)


def test_lookup_join_distributes_skewed_key_across_tasks(spark):
    df = spark.range(0, 20_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "hash(id) AS v"
    )
    with settings(spark, LARGE_DATA_CONF):
        assert (
            largest_task_share(lookup_join(df, df.groupBy("key").count(), ["key"]))
            < 0.15
        )


def test_joins_preserve_duplicates_and_support_null_safe_matching(spark):
    df = create_df(spark, "key v", [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    lookup_df = create_df(spark, "key w", [(1, 10), (None, 30)])
    assert values(lookup_join(df, lookup_df, ["key"]), "coalesce(w, 0)") == [
        0,
        0,
        10,
        10,
    ]
    assert values(
        lookup_join(df, lookup_df, ["key"], "inner", nulls_match=True), "w"
    ) == [10, 10, 30]
    assert values(semi_join(df, lookup_df.union(lookup_df), ["key"]), "v") == ["a", "a"]
    assert values(anti_join(df, lookup_df, ["key"]), "v") == ["b", "c"]
    assert values(find_new_rows(df.dropna().distinct(), lookup_df, "key"), "v") == ["b"]


def test_keep_first_per_key_orders_by_code_point_with_nulls_last(spark):
    rows = [
        (1, None, 0),
        (1, "\U0001d504", 0),
        (1, "\uff21", None),
        (1, "\uff21", 5),
        (2, None, 1),
    ]
    deduplicated_df = keep_first_per_key(
        create_df(spark, "key text n", rows), ["key"], ["text", "n"]
    )
    assert to_multiset(deduplicated_df) == to_multiset([(1, "\uff21", 5), (2, None, 1)])


@pytest.mark.parametrize("lopsided", [True, False])
def test_flags_exactly_one_eligible_row_per_key(spark, lopsided):
    rows = [(key, day) for key, day, _ in generate_skewed_rows(3, 900)]
    df = create_df(spark, "key day", rows).repartition(5)
    flagged_df = flag_first_per_key(
        df, "key", ["day"], expr("day > 3"), "least", lopsided
    )
    min_day_by_key = {key: day for key, day in sorted(rows, reverse=True) if day > 3}
    assert to_multiset(flagged_df.drop("least")) == to_multiset(rows)
    assert to_multiset(flagged_df.filter("least").drop("least")) == to_multiset(
        min_day_by_key.items()
    )


def test_is_skewed_detects_hot_key_and_ignores_nulls(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS hot", "if(id % 3 = 0, NULL, id) AS holed"
    )
    assert [is_skewed(df, column) for column in df.columns] == [False, True, False]


def test_row_numbers_are_contiguous_with_empty_partitions(spark, scratch):
    df = spark.range(0, 1_000, 1, 10).filter("id BETWEEN 250 AND 420 OR id > 870")
    assert values(add_row_numbers(df, "n", scratch, after=2**33), "n") == [
        2**33 + row_number for row_number in range(1, 301)
    ]


def test_rank_descending_ranks_ties_equally_and_leaves_gaps(spark, scratch):
    rows = [
        (None if key > 1 else key, max(day, 15), n)
        for key, day, n in generate_skewed_rows(4, 600)
    ]
    expected = [
        (group, value, n, 1 + sum(g == group and v > value for g, v, _ in rows))
        for group, value, n in rows
    ]
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = rank_descending(
            create_df(spark, "g value n", rows), "value", "rank", scratch, ["g"]
        )
        assert to_multiset(ranked_df) == to_multiset(expected)


def test_row_number_and_lag_continue_across_partitions(spark, scratch):
    rows = generate_skewed_rows(5, 600)
    row_counts = Counter()
    previous_by_key = {}
    expected = []
    for key, _, n in sorted(rows):
        row_counts[key] += 1
        expected.append((n, row_counts[key], previous_by_key.get(key)))
        previous_by_key[key] = n
    with settings(spark, LARGE_DATA_CONF):
        df = create_df(spark, "key day n", rows)
        numbered_df = add_row_number_and_lag(
            df, ["key"], ["day", "n"], "place", scratch
        )
        assert to_multiset(numbered_df, "n", "place", "previous.n") == to_multiset(
            expected
        )


def test_counts_cooccurrences_in_small_and_large_baskets(spark):
    rng = Random(6)
    sizes = [1, 2, 2, 3, 16, 17, 18, 40]
    baskets = [(n % 2, rng.sample(range(40), rng.choice(sizes))) for n in range(80)]
    item_counts = Counter((group, item) for group, items in baskets for item in items)
    pair_counts = Counter(
        (group, *pair)
        for group, items in baskets
        for pair in combinations(sorted(items), 2)
    )
    expected = [
        (g, a, b, count, item_counts[g, a], item_counts[g, b])
        for (g, a, b), count in pair_counts.items()
    ]
    counts_df = count_cooccurrences(
        create_df(spark, "g items", baskets), "items", ["g"]
    )
    assert to_multiset(
        counts_df, "g", "item_a", "item_b", "together", "with_a", "with_b"
    ) == to_multiset(expected)


def test_finds_frequent_itemsets_of_every_size(spark, scratch):
    rng = Random(8)
    baskets = [[-1, *rng.sample(range(9), rng.randint(0, 6))] for _ in range(150)]
    baskets += [[10, 2, -1, 5, 7]] * 12 + [list(range(-1, 13))]
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    itemsets_df = frequent_itemsets(
        create_df(spark, "basket items", list(enumerate(baskets))), 13, scratch
    )
    assert to_multiset(
        (tuple(items), count) for items, count in collect_rows(itemsets_df)
    ) == to_multiset(
        (subset, count) for subset, count in support_counts.items() if count >= 13
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, scratch):
    chain = Random(7).sample(range(-20, 44), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (70, 70),
    ]
    edges += [(80, 81), (81, 80), (81, 82), (82, 80)]
    components = [chain, [900, *range(100, 400)], [80, 81, 82]]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert to_multiset(
        connected_components(create_df(spark, "a b", edges), scratch)
    ) == to_multiset(expected)


def test_page_rank_matches_exact_solution(spark, scratch):
    # Nodes 3 and 4 link only to each other, 5 is a dangling node and 6 is isolated.
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 2, 2),
        (1, 5, 1),
        (2, 0, 1),
        (2, 3, 1),
        (3, 4, 1),
        (4, 3, 9),
    ]
    weights = np.zeros((7, 7))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(7) - 0.85 * transition_matrix.T, np.full(7, 0.15 / 7)
    )
    nodes_df = spark.range(7).toDF("node")
    scores_df = page_rank(
        nodes_df, create_df(spark, "source target weight", edges), scratch
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        dict(enumerate(expected)), abs=1e-9
    )


def test_explode_pairs_distributes_large_basket_across_tasks(spark):
    basket_df = spark.sql("SELECT sequence(1, 500) AS items")
    assert largest_task_share(explode_pairs(basket_df, "items")) < 0.35


@pytest.mark.parametrize(
    "keys", [[5], [-(2**63), 0, 2**63 - 1], [*range(0, 3_000, 7), 9_000]]
)
def test_key_range_filter_keeps_all_keys_with_bounded_false_positives(spark, keys):
    stored_df = create_df(spark, "key", [(key,) for key in {*keys, *range(10_000)}])
    keys_df = create_df(spark, "key", [(key,) for key in [*keys, None]])
    candidate_keys = values(filter_by_key_ranges(stored_df, keys_df, "key"), "key")
    assert set(keys) <= set(candidate_keys) and len(candidate_keys) <= 7 * len(keys)
