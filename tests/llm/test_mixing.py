from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pytest

from termstar.llm.mixing import MixConfig, allocate_words, mix_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(weights=(3, 1, 2), total=1.5, max_epochs=2)


@cache
def corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "B", "é", "😀", "\uffff", None]
    rows = [
        (
            doc_id,
            " \n".join(generate_words(rng, rng.randrange(1, 60))),
            rng.choice(sources),
        )
        for doc_id in range(400)
    ]
    edge_case_rows = [(1000 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_case_rows,
        (None, "no id", "B"),
        (7, "id used twice", "B"),
        (2000, "", "wordless"),
    ]


def allocate_budget(sizes: dict, weights: dict, budget: float, epochs: int) -> dict:
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: epochs * sizes[s]
            for s, target in targets.items()
            if target > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def words_by_source(rows) -> Counter:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


@pytest.fixture(scope="module")
def allotted(spark):
    return allocate_words(table(spark, SCHEMA, corpus()), RECIPE).collect()


def test_allocation_matches_target_for_each_source(allotted):
    sizes = words_by_source(corpus())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = allocate_budget(sizes, weights, 1.5 * sizes.total(), epochs=2)
    assert len(allotted) == len(corpus())
    for source, target in targets.items():
        rows = [row for row in allotted if row.source == source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        assert all(0 <= row.taken <= 2 * row.size for row in rows)
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1


def test_mix_matches_allocation_regardless_of_partitioning(spark, allotted):
    docs_df = with_conflicting_columns(
        table(spark, SCHEMA, corpus()[::-1]), "size key taken epoch document"
    )
    mixed_df = mix_documents(docs_df.repartition(7), RECIPE)
    assert mixed_df.columns == docs_df.columns
    actual_counts = Counter()
    expected_counts = Counter()
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert any(
            text.startswith(row.text)
            for doc_id, text, _ in corpus()
            if doc_id == row.doc_id
        )
    for row in allotted:
        expected_counts[row.doc_id] += row.taken
    assert actual_counts == expected_counts


def test_named_weights_and_duplicates_at_budget_cutoff(spark):
    rows = [(1, " a b c d", "copies")] * 10 + [(2, "e f", "unnamed"), (3, "g h", None)]
    config = MixConfig({"copies": 1, None: 1}, total=0.5)
    mixed_df = mix_documents(table(spark, SCHEMA, rows), config)
    assert to_multiset(mixed_df) == {(1, " a b", "copies"): 10, (3, "g h", None): 1}


def test_empty_input(spark):
    assert mix_documents(table(spark, SCHEMA, []), RECIPE).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
