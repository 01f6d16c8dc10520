from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from termstar.llm import corpus, substring_dedup
from termstar.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_shuffled, settings, task_metrics, values


def deduplicate_by_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    min_doc_ids: dict = {}
    for doc_id, text in rows:
        for window in (
            word_ngrams(split_words(text), width) if doc_id is not None else []
        ):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removed_mask = [False] * len(words)
        for start, window in enumerate(word_ngrams(words, width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_mask[start : start + width] = [True] * width
        runs = groupby(range(len(words)), removed_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        kept_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        spans = tuple((run[0], run[-1] + 1) for run in removed_runs)
        results.append((doc_id, len(words), spans, sum(removed_mask), kept_text))
    return results


@pytest.mark.parametrize("width", [1, 13])
def test_deduplication_matches_brute_force(spark, width):
    rng = random.Random(4)
    passage = generate_words(rng, 60)
    texts = [" ".join(generate_words(rng, rng.randrange(120), 2)) for _ in range(60)]
    texts += [
        "\n".join(
            generate_words(rng, 5)
            + passage[rng.randrange(40) : rng.randrange(61)]
            + generate_words(rng, 9)
        )
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 70_000,
        "a " * 13,
        " ".join(generate_words(rng, 70_000) + passage),
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    rows += [
        rows[70],
        (rows[71][0], texts[72]),
        (None, " ".join(passage)),
        (2**62, texts[-1]),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "words variant removed document starts"
    )
    result_rows = remove_duplicate_substrings(input_df.repartition(5), width).collect()
    actual = [
        (r.doc_id, r.n_words, tuple(r.removed), r.n_removed, r.kept_text)
        for r in result_rows
    ]
    assert Counter(actual) == Counter(deduplicate_by_brute_force(rows, width))
    assert {(row.words, row["a.b c"]) for row in result_rows} == {("extra", "extra")}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert values(remove_duplicate_substrings(documents(spark, rows)), "n_removed") == [
        0
    ] * len(rows)


def generate_texts_with_common_suffix(num_docs: int, num_words: int) -> list[tuple]:
    """Generate (doc_id, text) rows of ``num_words`` words that share a 20-word suffix."""
    rng = random.Random(5)
    suffix = generate_words(rng, 20)
    return [
        (doc_id, " ".join(generate_words(rng, num_words - 20) + suffix))
        for doc_id in range(num_docs)
    ]


def test_window_hashes_are_shuffled_in_batches(spark, tmp_path, monkeypatch):
    original_keep = corpus.Workspace.keep
    shuffle_bytes = []

    def instrumented_keep(workspace, df):
        results = []
        log_dir = tmp_path / str(len(shuffle_bytes))
        tasks = task_metrics(
            spark, log_dir, lambda: results.append(original_keep(workspace, df))
        )
        shuffle_bytes.append(
            sum(t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks)
        )
        return results[0]

    monkeypatch.setattr(corpus.Workspace, "keep", instrumented_keep)
    rows = generate_texts_with_common_suffix(100, 2012)
    result_rows = remove_duplicate_substrings(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, r.n_words, tuple(r.removed), r.n_removed, r.kept_text)
        for r in result_rows
    ]
    assert sorted(actual) == deduplicate_by_brute_force(rows, 13)
    total_hash_bytes = 100 * 2000 * 8
    assert max(shuffle_bytes) < total_hash_bytes / 2


@pytest.mark.parametrize("small", [True, False])
def test_texts_are_shuffled_only_when_intervals_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, small
):
    if not small:
        monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rows = generate_texts_with_common_suffix(50, 40)
    result_rows = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_duplicate_substrings(documents(spark, rows))
        num_shuffled = rows_shuffled(
            spark, tmp_path / "log", lambda: result_rows.extend(result_df.collect())
        )
    actual = [
        (r.doc_id, r.n_words, tuple(r.removed), r.n_removed, r.kept_text)
        for r in result_rows
    ]
    assert sorted(actual) == deduplicate_by_brute_force(rows, 13)
    assert dict(result_df.dtypes)["removed"] == "array<struct<start:int,end:int>>"
    assert (num_shuffled == 0) == small


def test_small_chunks_are_coalesced_to_target_size(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_GATHERED_WINDOWS", 5)
    chunks = [(chunk, -chunk) for chunk in np.split(np.arange(13), [0, 3, 6, 6, 11])]
    first_columns, second_columns = zip(*substring_dedup._coalesce_chunks(chunks))
    assert [len(column) for column in first_columns] == [6, 5, 2]
    assert (
        np.concatenate(first_columns).tolist()
        == (-np.concatenate(second_columns)).tolist()
        == list(range(13))
    )
