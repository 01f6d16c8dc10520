from __future__ import annotations

import random
from collections import Counter

import pytest

from termstar.llm import quality_rules as quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, values

CLEAN_WORDS = generate_words(random.Random(1), 120)

# Synthetic texts that each violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(CLEAN_WORDS[:9]),
    "repeated_phrases": " ".join(CLEAN_WORDS + CLEAN_WORDS[:30]),
    "symbol_heavy": " ".join(f"{word}#" for word in CLEAN_WORDS),
    "repeated_lines": "\nhome\nmore\n".join(
        " ".join(CLEAN_WORDS[i : i + 6]) for i in range(0, 120, 6)
    ),
    "odd_word_length": " ".join(word * 4 for word in CLEAN_WORDS),
    "few_letters": " ".join(str(1000 + number) for number in range(120)),
    "shouting": " ".join(CLEAN_WORDS).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_WORDS),
    "insulting": " ".join(["Idiot,", *CLEAN_WORDS, "morons!"]),
}


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def samples(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        " ".join(CLEAN_WORDS),
        " ".join(CLEAN_WORDS[:20]),
    ]
    return with_conflicting_columns(
        documents(spark, enumerate(texts)), "words lines doc_key failure_bits"
    )


@pytest.fixture(scope="module")
def ledger(samples, tmp_path_factory):
    return quality.build_ledger(
        samples, str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é",
        "😀",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<|>",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 100_000,
        "x" * 300_000,
        " ".join(generate_words(rng, 50_000, 12)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1]), (1, "id used again")]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = to_multiset(quality.build_ledger(documents(spark, rows)), *columns)
    assert actual == Counter(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_violation_sets_its_own_bit(ledger):
    failure_masks = dict(ledger.select("doc_id", quality.STANDARD.broken()).collect())
    assert failure_masks == dict(
        enumerate(
            [*(quality.build_rule_mask([rule]) for rule in LOW_QUALITY_TEXTS), 0, 0]
        )
    )


def test_applies_policies_to_persisted_ledger(samples, ledger):
    filtered_df = quality.filter_documents(samples, ledger)
    assert filtered_df.columns == samples.columns
    assert values(filtered_df, "doc_id") == [9, 10]
    strict_df = quality.apply_policy(ledger, quality.STRICT).filter("kept")
    assert to_multiset(strict_df, "doc_id", "policy") == {(9, "strict-1"): 1}


def test_ablations_match_applying_each_policy_variant(ledger):
    rows = ledger.collect()

    def get_passing_rows(rules: set[str]) -> set:
        return {
            row for row in rows if not row.failure_bits & quality.build_rule_mask(rules)
        }

    rules = set(quality.STANDARD.rules)
    for (
        rule,
        in_policy,
        num_failing,
        num_affected_docs,
        num_affected_words,
    ) in quality.ablations(ledger).collect():
        affected_rows = get_passing_rows(rules - {rule}) - get_passing_rows(
            rules | {rule}
        )
        assert (num_affected_docs, num_affected_words) == (
            len(affected_rows),
            sum(row.n_words for row in affected_rows),
        )
        assert (in_policy, num_failing) == (
            rule in rules,
            len(rows) - len(get_passing_rows({rule})),
        )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert quality.filter_documents(empty_df, quality.build_ledger(empty_df)).isEmpty()
