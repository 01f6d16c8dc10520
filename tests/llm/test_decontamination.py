from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from termstar.llm import corpus
from termstar.llm.decontamination import (
    PositionalIndex,
    check_contamination,
    drop_contaminated,
    find_matches,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import to_multiset, values

ITEMS_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def search(text: str | None, items: list[tuple]) -> tuple:
    words = extract_terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if ngram_size := min(len(extract_terms(item_text)), 10):
            item_ngrams = set(word_ngrams(extract_terms(item_text), ngram_size))
            for start, ngram in enumerate(word_ngrams(words, ngram_size)):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(matched_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, -1])
def test_hits_match_brute_force_search(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    passages = [generate_words(rng, length, 2) for length in (3, 9, 10, 11, 25)] + [
        generate_words(rng, 30)
    ]
    items = [(10 - i, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        items[0],
        (20, items[2][1]),
        (None, "ONE"),
        (21, "Été"),
        (22, None),
        (23, "?!"),
    ]
    texts = [" ".join(generate_words(rng, rng.randrange(200), 2)) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        "été",
        "ÉTé",
        "x_" + ", ".join(passages[-1][4:17]).upper(),
        "ala " * 9000,
    ]
    rows = [*enumerate(texts), (None, texts[3]), (5, texts[5]), (5, "one more")]
    report = check_contamination(
        documents(spark, rows), table(spark, ITEMS_SCHEMA, items)
    ).collect()
    actual = [
        (r.doc_id, r.n_words, tuple(r.hit_positions), tuple(r.item_ids)) for r in report
    ]
    assert Counter(actual) == Counter(
        (doc_id, *search(text, items)) for doc_id, text in rows
    )


def test_finds_proximity_matches_in_persisted_index(spark, tmp_path):
    texts = [f"{prefix} b c rare d e" for prefix in ("a", "a x", "a x x", "")] + [
        "a a b c d e"
    ]
    PositionalIndex.build(documents(spark, enumerate(texts)), str(tmp_path))
    index = PositionalIndex.open(spark, str(tmp_path))
    matches_df = find_matches(
        index, table(spark, ITEMS_SCHEMA, [(7, texts[0])]), slop=1
    )
    actual = to_multiset(
        matches_df.join(index.documents, "doc_key"),
        "doc_id",
        "item_id",
        "start",
        "distance",
    )
    assert actual == {(0, 7, 0, 0): 1, (1, 7, 1, 1): 1}


def test_drops_only_contaminated_documents(spark):
    rows = [
        (1, "so The answer is 42."),
        (1, "the answer is 43"),
        (None, "answer is 42"),
        (3, None),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "term position doc_key word document"
    )
    clean_df = drop_contaminated(
        input_df, table(spark, ITEMS_SCHEMA, [(0, "answer is 42")])
    )
    assert clean_df.columns == input_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == {rows[1]: 1, rows[3]: 1}


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = table(spark, ITEMS_SCHEMA, [(1, "a b")])
    assert values(
        drop_contaminated(docs_df, table(spark, ITEMS_SCHEMA, [])), "doc_id"
    ) == [1]
    assert check_contamination(documents(spark, []), items_df).isEmpty()
