from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from termstar.llm import order_minhash
from termstar.llm.alignment import is_within_edit_distance
from termstar.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from termstar.llm.prefix_filter import rare_kmer_buckets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    table,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

SEQUENCES = st.lists(st.integers(0, 2), max_size=30)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


def classes_by_brute_force(rows: list[tuple]) -> list[tuple]:
    words_by_doc = [split_words((text or "").lower()) for _, text in rows]
    kmers = [word_ngrams(words, 5) or [tuple(words)] for words in words_by_doc]
    kmer_counts, labels = list(map(Counter, kmers)), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        max_length = max(len(kmers[i]), len(kmers[j]))
        if (
            labels[i] == labels[j]
            or 5 * (kmer_counts[i] & kmer_counts[j]).total() < 4 * max_length
        ):
            continue
        if 5 * edit_distance(kmers[i], kmers[j]) <= max_length:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return [
        (doc_id, min_id_by_label.get(label)) for label, (doc_id, _) in zip(labels, rows)
    ]


def labelled_kmers(*texts: str) -> tuple[np.ndarray, np.ndarray]:
    kmers, counts = order_minhash.word_kmers(pa.array(texts), 5)
    return order_minhash.label_occurrences(kmers, counts), counts


def find_candidate_pairs(
    spark, kmers: list[list[int]], components: list[int]
) -> set[tuple[int, int]]:
    rows = zip(range(len(kmers)), components, map(len, kmers), kmers)
    texts_df = table(
        spark, "node long, component long, length long, kmers array<long>", rows
    )
    buckets = defaultdict(list)
    for row in rare_kmer_buckets(
        texts_df, texts_df.drop("kmers"), expr("0.8 * length")
    ).collect():
        buckets[row.bucket].append(row.node)
    return {
        pair for nodes in buckets.values() for pair in combinations(sorted(nodes), 2)
    }


@given(SEQUENCES, SEQUENCES, st.integers(0, 30))
def test_banded_alignment_matches_full_edit_distance(left, right, max_distance):
    actual = is_within_edit_distance(
        np.array(left, np.uint32), np.array(right, np.uint32), max_distance
    )
    assert actual == (edit_distance(left, right) <= max_distance)


def test_alignment_band_widens_for_large_offset():
    left = np.arange(3000, dtype=np.uint32)
    right = np.arange(200, 3200, dtype=np.uint32)
    assert is_within_edit_distance(left, right, 400)
    assert not is_within_edit_distance(left, right, 399)


@given(*[st.lists(SEQUENCES, min_size=1, max_size=4)] * 2)
def test_counts_shared_kmers_with_multiplicity(rows, columns):
    sides = ([np.array(kmers, np.uint32) for kmers in side] for side in (rows, columns))
    expected = [
        [(Counter(row) & Counter(column)).total() for column in columns] for row in rows
    ]
    assert order_minhash.count_shared_kmers(*sides).tolist() == expected


def test_sketches_are_sensitive_to_order_and_repetition():
    first, second = (
        " ".join(generate_words(random.Random(seed), 500)) for seed in (1, 2)
    )
    texts = (
        f"{first} {second}",
        f"{first}\n{second}".upper(),
        f"{second} {first}",
        f"{first} {second} " * 2,
    )
    sketches = order_minhash.compute_sketches(
        *labelled_kmers(*texts), sketches=2000, picks=3
    )
    assert (sketches == sketches[0]).mean(axis=1) == pytest.approx(
        [1, 1, 1 / 4, 1 / 8], abs=0.04
    )


def test_prefix_filter_finds_all_pairs_meeting_overlap_threshold(spark):
    rng = random.Random(7)
    kmers = [rng.sample(range(16), rng.randint(1, 15)) for _ in range(150)]
    kmers = [
        [*doc_kmers, *range(100 * n, 100 * n + n % 4)]
        for n, doc_kmers in enumerate(kmers, 1)
    ]
    components = [rng.randrange(60) for _ in kmers]
    overlapping_pairs = {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(map(set, kmers)), 2)
        if components[i] != components[j]
        and 5 * len(left & right) >= 4 * max(len(left), len(right))
    }
    assert overlapping_pairs and overlapping_pairs <= find_candidate_pairs(
        spark, kmers, components
    )


def test_shared_boilerplate_alone_yields_no_candidate_pairs(spark):
    kmers = [[*range(70), *range(100 * n, 100 * n + 30)] for n in range(1, 1001)]
    kmers.append(kmers[7][:-5])
    assert find_candidate_pairs(spark, kmers, list(range(len(kmers)))) == {(7, 1000)}


@pytest.mark.parametrize("tile", [4, 512])
def test_clusters_match_brute_force_alignment(spark, tile):
    rng = random.Random(5)
    hot_doc = generate_words(rng, 90)
    boilerplate = generate_words(rng, 60)
    edit_chain = [generate_words(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    boilerplate_docs = [
        boilerplate + generate_words(rng, rng.randrange(5, 40)) for _ in range(40)
    ]
    texts = [
        *edit_chain,
        *boilerplate_docs,
        *(apply_random_edits(rng, words, 2) for words in boilerplate_docs[:15]),
    ]
    texts += [apply_random_edits(rng, hot_doc, rng.randrange(9)) for _ in range(100)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "ONE ",
        "a " * 300,
        "a " * 260,
        "a " * 100,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], "another text"),
        (None, texts[2]),
        (None, "only this one"),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile=tile)
    )
    assert to_multiset(clusters_df, "doc_id", "class_id") == Counter(
        classes_by_brute_force(rows)
    )


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(6)
    long_doc = generate_words(rng, 60_000)
    rows = [(1, "twice"), (2, " ".join(long_doc)), (2, "same id"), (None, "no id")]
    duplicates = [
        rows[0],
        (3, "twice"),
        (4, " ".join(apply_random_edits(rng, long_doc, 300))),
        (None, "same id"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows + duplicates), "node digest doc_key class_id"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(rows)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
