from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import tokenizers

from termstar.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens_unchunked(name: str, texts: list[str]) -> list[int]:
    if name.endswith(".model"):
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(name)
        )
        return [len(tokenizer.encode(text)) for text in texts]
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@pytest.mark.parametrize("sizes", [(), (1, 500)])
def test_chunked_token_counts_match_unchunked(spark, name, sizes):
    rng = random.Random(7)
    fragments = [
        *"aé日😀1▁ﬁ\u0301_.\n\r\t",
        " ",
        " ",
        " ",
        "the",
        "'s",
        "<s>",
        "</s>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 30_000)),
        "日本" * 3000,
        " " * 3000,
        "one",
    ]
    input_df = with_conflicting_columns(documents(spark, enumerate(texts)), "n_tokens")
    counts_df = count_tokens(input_df, tokenizer_file(name), *sizes)
    expected = count_tokens_unchunked(name, [text or "" for text in texts])
    assert to_multiset(counts_df, "doc_id", "n_tokens") == to_multiset(
        enumerate(expected)
    )


def test_handles_empty_input(spark):
    assert count_tokens(
        documents(spark, []), tokenizer_file("piece_bpe_32k.model")
    ).isEmpty()


def test_rejects_non_tokenizer_file(spark):
    with pytest.raises(ValueError, match="not a tokenizer"):
        count_tokens(documents(spark, []), tokenizer_file("README.md"))
